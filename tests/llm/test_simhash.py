"""Fingerprints and links against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from stratum.llm import simhash
from stratum.llm.components import least_reachable
from stratum.llm.simhash import fingerprint, near_duplicates, near_links


def test_fingerprint_counts_bits_of_spark_hashes(spark):
    text = "The quick brown fox jumps over the lazy dog and the quick brown fox"
    words = text.lower().split()
    shingles = [(" ".join(words[i:i + 3]),) for i in range(len(words) - 2)]
    hashes = [r[0] & (2**64 - 1) for r in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) == want
    assert fingerprint(b" \n") == 0


def _roots(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("distance", [0, 2])
def test_links_reach_all_within_distance(spark, scratch, distance):
    pick, marks = random.Random(1), [0]
    for _ in range(120):
        marks.append(random.Random(pick.random()).getrandbits(64) if pick.random() < 0.2 else pick.choice(marks) ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)))
    marks = sorted(set(marks))
    rows = [(m - (m >> 63 << 64), i) for i, m in enumerate(marks)]
    roots = least_reachable(near_links(spark.createDataFrame(rows, "fp long, node long"), distance), scratch)
    want = _roots(range(len(marks)), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= distance)
    assert {r.a: r.b for r in roots.collect()} == {a: b for a, b in want.items() if a != b}


def test_long_chain_is_one_component(spark, scratch):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.b for r in least_reachable(chain, scratch).collect()} == {0}


def test_odd_rows(odd_docs, scratch):
    got = {r.doc_id: r for r in near_duplicates(odd_docs, scratch).collect()}
    assert got[4].fingerprint == "0" * 16 and got[4].component_id == got[5].component_id == got[13].component_id == 4
    assert got[9].component_id == got[2].component_id == got[None].component_id == 1
    assert near_duplicates(odd_docs, scratch + "/again").count() == odd_docs.count()
    assert near_duplicates(odd_docs.limit(0), scratch + "/none").count() == 0


def test_a_row_without_an_id_links_others(spark, scratch, monkeypatch):
    """Made-up fingerprints: the first and the last differ in four bits, and in two from the one between them."""
    marks = spark.createDataFrame([(5, 0), (None, 3), (9, 15), (7, 1 << 40 | 7 << 50), (None, -1)], "doc_id long, fp long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: marks)
    got = sorted((r.fingerprint, r.component_id) for r in near_duplicates(marks, scratch).collect())
    assert [c for _, c in got] == [5, 5, 5, 7, None]
