"""Copies synced part by part."""

import os

from stratum.sources.parts import read_parts, sync_parts

SCHEMA = "k string, v int, w int"


def _rows(df):
    return sorted(map(str, df.collect()))


def test_only_parts_that_differ_are_written(spark, scratch):
    first = spark.createDataFrame([("a", 1, None), ("a", 1, None), ("b", 2, 2), ("", 3, 3), (None, 4, 4), ("d", 5, 5)], SCHEMA)
    second = spark.createDataFrame([("a", None, 1), ("a", None, 1), ("b", 2, 2), ("", 3, 3), (None, 4, 4), (None, 4, 4), ("e", 6, 6)], SCHEMA)
    assert {r.action for r in sync_parts(first, scratch, "k").collect()} == {"added"}
    assert _rows(read_parts(spark, scratch)) == _rows(first)
    before = set(os.listdir(f"{scratch}/data"))
    done = {r.k: (r.action, r.rows) for r in sync_parts(second, scratch, "k").collect()}
    assert done == {"a": ("rewritten", 2), "b": ("kept", 1), "": ("kept", 1), None: ("rewritten", 2), "d": ("removed", 0), "e": ("added", 1)}
    assert _rows(read_parts(spark, scratch)) == _rows(second)
    new, = set(os.listdir(f"{scratch}/data")) - before
    assert len([x for x in os.listdir(f"{scratch}/data/{new}") if x.startswith("part=")]) == 3
    assert {r.action for r in sync_parts(second, scratch, "k").collect()} == {"kept"}
    assert _rows(read_parts(spark, scratch)) == _rows(second)
