import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.functions.json import parse_json, unreadable_fields
from stratum.functions.dates import (
    OTHER_DATE_DEFAULT,
    batch_timestamp,
    date_key,
    ordinal_to_date,
    ordinal_to_date_key,
    ordinal_to_date_text,
)
from stratum.functions.hashing import row_hash, salt, salted_key
from stratum.functions.keys import normalize_key_list, trimmed_int

# (ordinal, true date, key date with the 2999 default, other date with the 1900 default)
ORDINAL_CASES = [
    (2024001, dt.date(2024, 1, 1), 20240102, 20240102),
    (2024000, None, 20240101, 20240101),
    (2023365, dt.date(2023, 12, 31), 20240101, 20240101),
    (2023366, None, 20240102, 20240102),
    (1996365, dt.date(1996, 12, 30), 29990101, 19000101),
    (1996366, dt.date(1996, 12, 31), 19970101, 19970101),
    (2049364, dt.date(2049, 12, 30), 20491231, 20491231),
    (2049365, dt.date(2049, 12, 31), 29990101, 19000101),
    (0, None, 29990101, 19000101),
    (24001, None, 29990101, 19000101),
    (None, None, 29990101, 19000101),
    (-5, None, 29990101, 19000101),
    (99999999, None, 29990101, 19000101),
]


def test_ordinal_decodings(spark):
    df = spark.createDataFrame([(c[0],) for c in ORDINAL_CASES], "v int")
    got = df.select("v", ordinal_to_date("v").alias("d"), ordinal_to_date_key("v").alias("k"),
                    ordinal_to_date_key("v", OTHER_DATE_DEFAULT).alias("o")).collect()
    assert {(r.v, r.d, r.k, r.o) for r in got} == set(ORDINAL_CASES)


def test_true_date_offset_and_text(spark):
    df = spark.createDataFrame([(2024001,), (2024060,), (2023366,)], "v int")
    rows = df.select(ordinal_to_date_key("v", day_offset=-1).alias("k"), ordinal_to_date_text("v").alias("t")).collect()
    assert [(r.k, r.t) for r in rows] == [(20240101, "20240101"), (20240229, "20240229"), (20240101, None)]


def test_date_key_extremes(spark):
    df = spark.createDataFrame([(dt.date(1, 1, 1),), (dt.date(9999, 12, 31),)], "d date")
    assert [r[0] for r in df.select(date_key("d")).collect()] == [10101, 99991231]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_batch_stamp_rounding_and_dst(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        micros = [
            ("2026-07-01T15:29:59Z", dt.datetime(2026, 7, 1, 10, 0)),
            ("2026-07-01T15:30:00Z", dt.datetime(2026, 7, 1, 11, 0)),
            ("2026-03-08T08:29:59Z", dt.datetime(2026, 3, 8, 3, 0)),   # first hour of daylight time
            ("2026-11-01T06:10:00Z", dt.datetime(2026, 11, 1, 1, 0)),  # repeated autumn hour, first pass
            ("2026-11-01T07:10:00Z", dt.datetime(2026, 11, 1, 1, 0)),  # repeated autumn hour, second pass
        ]
        df = spark.createDataFrame([(m[0],) for m in micros], "s string").select(F.col("s").cast("timestamp").alias("t"))
        got = [r[0] for r in df.select(batch_timestamp("t")).collect()]
        assert got == [m[1] for m in micros]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_key_lists_and_trimmed_int(spark):
    df = spark.createDataFrame([(" A , B ",), ("A,,B",), (None,), ("PO_NBR, PO_LEVEL",)], "k string")
    assert [r[0] for r in df.select(normalize_key_list("k")).collect()] == [
        ["A", "B"], ["A", "", "B"], None, ["PO_NBR", "PO_LEVEL"]]
    nums = spark.createDataFrame([(" 00123 ",), ("12A",), (None,), ("",)], "s string")
    assert [r[0] for r in nums.select(trimmed_int("s")).collect()] == [123, None, None, None]


def test_row_hash_laws(spark):
    rows = [("a", None, 1), (None, "a", 1), ("a", None, 1), ("A", None, 1), ("a ", None, 1), ("a", "", 1)]
    hashes = [r[0] for r in spark.createDataFrame(rows, "x string, y string, z int")
              .select(row_hash("x", "y", "z")).collect()]
    assert all(len(h) == 64 and h == h.lower() for h in hashes)
    assert hashes[0] == hashes[2]
    assert len({hashes[0], hashes[1], hashes[3], hashes[4], hashes[5]}) == 5


def test_salt_is_deterministic(spark):
    df = spark.range(1000).select(F.col("id").alias("k"))
    a = df.select("k", salt(7, "k").alias("s")).collect()
    b = df.repartition(5).select("k", salt(7, "k").alias("s")).collect()
    assert sorted(a) == sorted(b)
    assert {r.s for r in a} == set(range(7))
    assert spark.createDataFrame([(1729, 3), (None, 1)], "k int, s int").select(
        salted_key("k", "s")).collect()[0][0] == "1729_3"


def test_json_takes_one_object_and_values_of_the_right_type(spark):
    # Made-up bodies, some malformed on purpose.
    bodies = {'{"a": 1, "s": "x"}': (1.0, "x"), '{"a": "q", "s": "x"}': (None, "x"), '{"a": 1, "s": 12}': (1.0, None),
              '{"a": 1} tail': (None, None), '{"a": 1}{"a": 2}': (None, None), '{"a": 1}, {"a": 2}': (None, None),
              '{"a": 1}] tail': (None, None), '{"a": 1}] {"a": 2}': (None, None), '{"a": 1}} {': (None, None), '{"a": 1, "s": "}]"}': (1.0, "}]"),
              "{'a': 1}": (None, None), "": (None, None), "7": (None, None), ' {"a": 1, "s": null} ': (1.0, None)}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: (r.a, r.s) for r in df.select("body", parse_json("body", "a double, s string").alias("p")).select("body", "p.*").collect()} == bodies


def test_json_names_the_fields_it_cannot_read(spark):
    # Made-up bodies, some malformed on purpose.
    bodies = {'{"s": 1, "a": "1", "x": 2}': ["a", "s"], '{"a": null}': [], "{}": [], '{"a": 2.5, "s": "x"}': ["a"], '{"a": 3000000000}': ["a"],
              "null": None, "": None, None: None, '{"a": 1': None, "[{}]": None, '{"A": "x"}': []}
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", unreadable_fields("body", "s string, a int").alias("bad"))
    assert {r.body: r.bad for r in df.collect()} == bodies
