"""Spans of overlapping versions and repaired histories, against plain lookups."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from stratum.operators.history import repair_history, valid_spans
from stratum.operators.integrity import history_violations
from stratum.operators.reconcile import compare_rows
from stratum.plans import reports, weather_jobs

SCHEMA = "SID long, K int, EFFECTIVE_START_DATE timestamp, EFFECTIVE_END_DATE timestamp, IS_CURRENT boolean, V int"
DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _histories(spark, seed):
    """Made-up versions of 60 keys that overlap, tie, and end before they start."""
    pick, rows = random.Random(seed), []
    for sid in range(400):
        start = pick.randint(0, 12)
        rows.append((sid, pick.choice([None, *range(60)]), start, start + pick.randint(-1, 9), pick.random() < 0.5, sid))
    return rows, spark.createDataFrame([(s, k, DAY + dt.timedelta(days=a), DAY + dt.timedelta(days=b), c, v) for s, k, a, b, c, v in rows], SCHEMA)


def test_spans_hold_the_version_that_a_lookup_finds(spark):
    rows, history = _histories(spark, 1)
    want = Counter()
    for key in range(60):
        for day in range(25):
            if found := [(a, s) for s, k, a, b, _, _ in rows if k == key and a <= day < b]:
                want[key, day, max(found)[1]] += 1
    got = Counter()
    for r in valid_spans(history, ["K"], "SID").where("K is not null").collect():
        first, last = (int((x - DAY.replace(tzinfo=None)).days) for x in (r.valid_from, r.valid_to))
        got.update((r.K, day, r.SID) for day in range(first, last))
    assert got == want


def test_repaired_history_is_sound_and_stays_as_it_is(spark):
    _, history = _histories(spark, 2)
    repaired = repair_history(history, ["K"], "SID")
    kept = repaired.where("not set_aside").drop("set_aside")
    assert repaired.count() == history.count() and history_violations(kept, "t", ["K"]).isEmpty()
    again = repair_history(kept, ["K"], "SID")
    assert again.where("set_aside").isEmpty() and again.drop("set_aside").exceptAll(kept).isEmpty()
    assert repaired.where("set_aside").drop("set_aside").exceptAll(history).isEmpty()


def test_repair_of_the_stored_tables(spark, small, scratch):
    found = reports.curated_history_repair(spark, small, scratch)
    for table, keys in reports.HISTORY_KEYS.items():
        stored = spark.read.parquet(f"{scratch}/{table}")
        assert stored.count() == found.where(F.col("table_name") == table).count() == spark.read.parquet(f"{small}/{table}.parquet").count()
        assert history_violations(spark.read.parquet(f"{scratch}/{table}/set_aside=false"), table, keys).isEmpty()


def test_comparison_counts_repeats_and_nulls(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "x"), (None, None)], "g int, v string")
    right = spark.createDataFrame([("a", 1), ("b", 1), (None, 1), ("x", 2), (None, None), (None, None), ("n", 3)], "v string, g int")
    found = {r[0]: tuple(r)[1:] for r in compare_rows(left, right, ["g"]).collect()}
    assert found == {1: (3, 3, 1, 1), 2: (1, 1, 0, 0), None: (1, 2, 0, 1), 3: (0, 1, 0, 1)}


def test_rejects_resume_without_loss_or_repeats(spark, small, scratch):
    whole = weather_jobs.rejects(spark, small, f"{scratch}/whole")
    messages, root = spark.read.parquet(f"{small}/weather_messages.parquet"), f"{scratch}/in"
    half = F.col("sequence_number") % 2 == 0
    messages.where(half).repartition(3).write.parquet(f"{root}/weather_messages.parquet")
    weather_jobs.rejects(spark, root, f"{scratch}/parts", max_files_per_trigger=1)
    messages.where(~half).write.mode("append").parquet(f"{root}/weather_messages.parquet")
    parts = weather_jobs.rejects(spark, root, f"{scratch}/parts")
    assert whole.count() > 0 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_silences_do_not_depend_on_order_or_batches(spark, small, scratch):
    whole = weather_jobs.station_silence(spark, small, f"{scratch}/whole")
    messages, root = spark.read.parquet(f"{small}/weather_messages.parquet"), f"{scratch}/in"
    late = F.xxhash64("sequence_number") % 3 == 0
    messages.where(~late).repartition(3).write.parquet(f"{root}/weather_messages.parquet")
    early = weather_jobs.station_silence(spark, root, f"{scratch}/parts", max_files_per_trigger=1)
    assert not early.exceptAll(whole).isEmpty()
    messages.where(late).write.mode("append").parquet(f"{root}/weather_messages.parquet")
    parts = weather_jobs.station_silence(spark, root, f"{scratch}/parts")
    assert whole.count() > 0 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
