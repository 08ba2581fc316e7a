import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import spark_rows
from stratum.operators import merge as M

KEYS = ["k"]
VALUES = ["v"]
T0, T1, T2 = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2), dt.datetime(2026, 2, 3)


def _history(spark, rows):
    return spark.createDataFrame(
        rows, "HISTORY_SID bigint, k int, v string, LAST_LOADED_TS timestamp_ntz, "
              "EFFECTIVE_START_DATE timestamp_ntz, EFFECTIVE_END_DATE timestamp_ntz, IS_CURRENT boolean")


def _batch(spark, rows, ts=None):
    # Made-up landed rows for the test.
    return spark.createDataFrame([(k, v, ts) for k, v in rows], "k int, v string, LAST_LOADED_TS timestamp_ntz")


def _current(df):
    return {(r.k, r.v) for r in df.filter("IS_CURRENT").collect()}


def test_scd2_full_and_incremental(spark):
    hist = M.empty_history(_batch(spark, []), KEYS, VALUES)
    first = M.scd2_merge(hist, _batch(spark, [(1, "a"), (2, "a"), (3, "a")]), KEYS, VALUES, T0)
    h1 = spark.createDataFrame(first.table.collect(), first.table.schema)
    src = _batch(spark, [(1, "a"), (2, "b"), (4, "a")])
    full = M.scd2_merge(h1, src, KEYS, VALUES, T1, full=True)
    rows = full.table.collect()
    assert len(rows) == 5 and _current(full.table) == {(1, "a"), (2, "b"), (4, "a")}
    assert full.counts() == {"new_records": 1, "updated_records": 1, "unchanged_records": 1, "expired_records": 1}
    inc = M.scd2_merge(h1, src, KEYS, VALUES, T1, full=False)
    assert len(inc.table.collect()) == 5 and len(_current(inc.table)) == 4
    assert inc.counts()["expired_records"] == 0
    closed = [r for r in rows if not r.IS_CURRENT]
    assert all(r.EFFECTIVE_END_DATE == T1 for r in closed)


def test_scd2_change_to_null_returning_key_and_replay(spark):
    hist = M.empty_history(_batch(spark, []), KEYS, VALUES)
    steps = [[(1, "a"), (2, "x")], [(1, None)], [(2, None)], [(1, None), (2, "x")]]
    for i, rows in enumerate(steps):
        ts = dt.datetime(2026, 2, 1 + i)
        res = M.scd2_merge(hist, _batch(spark, rows), KEYS, VALUES, ts, full=(i == 2))
        hist = spark.createDataFrame(res.table.collect(), res.table.schema)
    assert _current(hist) == {(1, None), (2, "x")}
    assert hist.filter("k = 2").count() == 3
    again = M.scd2_merge(hist, _batch(spark, steps[-1]), KEYS, VALUES, dt.datetime(2026, 2, 9))
    assert spark_rows(again.table) == spark_rows(hist)


def test_quarantine_null_keys_and_conflicts(spark):
    batch = _batch(spark, [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "z"), (3, None)], T0)
    cleaned = M.clean_batch(batch, KEYS, VALUES)
    assert {(r.k, r.v) for r in cleaned.rows.collect()} == {(1, "a"), (3, None)}
    assert sorted(r.reason for r in cleaned.quarantined.collect()) == ["conflict", "conflict", "null_key"]


def test_upserts_separate_on_one_input(spark):
    schema = "k int, v string, start date, cur boolean"
    t0, t1 = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    target = spark.createDataFrame([(1, "a", t0, True), (2, "a", t0, True), (3, "a", t0, True), (4, "a", t0, True)], schema)
    source = spark.createDataFrame([(1, "b", t0, False), (2, "b", t0, True), (3, "b", t1, False), (5, "b", t1, True)], schema)
    m3 = {tuple(r) for r in M.sync_history(target, source, ["k"], flag="cur").table.collect()}
    assert m3 == {(1, "b", t0, False), (2, "a", t0, True), (3, "b", t1, False), (4, "a", t0, True), (5, "b", t1, True)}
    m4 = {tuple(r) for r in M.insert_missing(target, source, ["k"]).collect()}
    assert m4 == {(1, "a", t0, True), (2, "a", t0, True), (3, "a", t0, True), (4, "a", t0, True), (5, "b", t1, True)}
    m5 = {tuple(r) for r in M.upsert_dimension(target, source, "k", "start", update_cols=("cur",), flag="cur").collect()}
    assert m5 == {(1, "a", t0, False), (2, "a", t0, True), (3, "a", t0, True), (4, "a", t0, True), (5, "b", t1, True)}


def test_sync_matches_by_whole_key_and_rejects_double_updates(spark):
    schema = "k int, v string, cur boolean"
    target = spark.createDataFrame([(1, "a", True)], schema)
    dup = spark.createDataFrame([(1, "b", False), (1, "c", False)], schema)
    with pytest.raises(Exception, match="merge conflict"):
        M.sync_history(target, dup, ["k"], flag="cur").table.collect()
    empty = target.limit(0)
    assert M.sync_history(empty, dup, ["k"], flag="cur").table.count() == 2


def test_dimension_upsert_rejects_double_updates(spark):
    schema = "k int, start date, end date, cur boolean"
    d = dt.date(2026, 1, 1)
    target = spark.createDataFrame([(1, d, dt.date(9999, 12, 31), True)], schema)
    staging = spark.createDataFrame([(1, d, d, False), (1, d, dt.date(2026, 1, 2), False)], schema)
    with pytest.raises(Exception, match="merge conflict"):
        M.upsert_dimension(target, staging, "k", "start", update_cols=("end", "cur"), flag="cur").collect()
    one = spark.createDataFrame([(1, d, d, False), (1, d, d, True)], schema)
    assert M.upsert_dimension(target, one, "k", "start", update_cols=("end", "cur"), flag="cur").first().cur is False


def test_raw_merge_keeps_unchanged_stamps(spark):
    empty = _batch(spark, []).limit(0)
    r1 = M.merge_raw(empty, _batch(spark, [(1, "a"), (2, "a")]), KEYS, VALUES, T0)
    t1 = spark.createDataFrame(r1.table.collect(), r1.table.schema)
    r2 = M.merge_raw(t1, _batch(spark, [(1, "a"), (2, "b"), (3, None)]), KEYS, VALUES, T1)
    got = {(r.k, r.v, r.LAST_LOADED_TS) for r in r2.table.collect()}
    assert got == {(1, "a", T0), (2, "b", T1), (3, None, T1)}
    assert r2.counts() == {"new_records": 1, "updated_records": 1, "unchanged_records": 1, "expired_records": 0}
    full = M.merge_raw(t1, _batch(spark, [(2, "a")]), KEYS, VALUES, T2, full=True)
    assert {(r.k, r.v) for r in full.table.collect()} == {(2, "a")}


batches = st.lists(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from([None, "a", "b", "A", "a "])),
             max_size=6),
    min_size=1, max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches)
def test_batch_by_batch_equals_one_pass(spark, landed_batches):
    rows = []
    for i, b in enumerate(landed_batches):
        ts = dt.datetime(2026, 2, 1, i)
        rows += [(k, v, ts) for k, v in b]
    landed = spark.createDataFrame(rows, "k int, v string, LAST_LOADED_TS timestamp_ntz")
    hist = M.empty_history(landed, KEYS, VALUES)
    raw = landed.select("k", "v", "LAST_LOADED_TS").limit(0)
    per_batch_counts = []
    for i in range(len(landed_batches)):
        ts = dt.datetime(2026, 2, 1, i)
        batch = landed.filter(F.col("LAST_LOADED_TS") == F.lit(ts))
        res = M.scd2_merge(hist, batch, KEYS, VALUES, ts)
        hist = spark.createDataFrame(res.table.collect(), res.table.schema)
        per_batch_counts.append((ts, res.counts()))
        rr = M.merge_raw(raw, batch, KEYS, VALUES, ts)
        raw = spark.createDataFrame(rr.table.collect(), rr.table.schema)
    assert spark_rows(hist) == spark_rows(M.history_from_batches(landed, KEYS, VALUES))
    assert spark_rows(raw) == spark_rows(M.latest_from_batches(landed, KEYS, VALUES))
    current = hist.filter("IS_CURRENT").groupBy("k").count().filter("count > 1").count()
    assert current == 0
    counts = {r.batch_ts: r for r in M.counts_from_batches(landed, KEYS, VALUES).collect()}
    for ts, c in per_batch_counts:
        if ts in counts:
            assert counts[ts].new_records == c["new_records"]
            assert counts[ts].updated_records == c["updated_records"]
            assert counts[ts].unchanged_records == c["unchanged_records"]


def test_snapshot_upsert_batches(spark):
    rows = [(1, "a", T0), (2, "a", T0), (1, "b", T1), (2, "x", T1), (2, "y", T1), (3, "c", T2)]
    landed = spark.createDataFrame(rows, "k int, v string, LAST_LOADED_TS timestamp_ntz")
    snap = {tuple(r) for r in M.snapshot_from_batches(landed, KEYS, VALUES).collect()}
    assert snap == {(1, "b"), (2, "a"), (3, "c")}
    target = spark.createDataFrame([(1, "a"), (2, "a")], "k int, v string")
    staged, quarantined = M.upsert_snapshot(target, landed.filter(F.col("LAST_LOADED_TS") == F.lit(T1)), KEYS, VALUES)
    assert {tuple(r) for r in staged.collect()} == {(1, "b"), (2, "a")}
    assert quarantined.count() == 2


def test_change_before_current_start_fails(spark):
    hist = M.empty_history(_batch(spark, []), KEYS, VALUES)
    res = M.scd2_merge(hist, _batch(spark, [(1, "a")]), KEYS, VALUES, T1)
    h1 = spark.createDataFrame(res.table.collect(), res.table.schema)
    with pytest.raises(Exception, match="history order"):
        M.scd2_merge(h1, _batch(spark, [(1, "b")]), KEYS, VALUES, T0).table.collect()
    same = M.scd2_merge(h1, _batch(spark, [(1, "a")]), KEYS, VALUES, T0)
    assert spark_rows(same.table) == spark_rows(h1)


def test_incremental_merge_keeps_untouched_current_rows(spark):
    hist = M.empty_history(_batch(spark, []), KEYS, VALUES)
    res = M.scd2_merge(hist, _batch(spark, [(i, "a") for i in range(20)]), KEYS, VALUES, T0)
    h1 = spark.createDataFrame(res.table.collect(), res.table.schema)
    res2 = M.scd2_merge(h1, _batch(spark, [(3, "b"), (30, "c")]), KEYS, VALUES, T1)
    rows = res2.table.collect()
    assert len(rows) == 22 and sum(r.IS_CURRENT for r in rows) == 21
    assert res2.counts() == {"new_records": 1, "updated_records": 1, "unchanged_records": 0, "expired_records": 0}


def test_replaying_an_older_raw_batch_keeps_later_values(spark):
    table = spark.createDataFrame([], "k int, v string, LAST_LOADED_TS timestamp_ntz")
    for ts, rows in ((T0, [(1, "a")]), (T1, [(1, "b")]), (T0, [(1, "a")])):
        merged = M.merge_raw(table, _batch(spark, rows), KEYS, VALUES, ts).table
        table = spark.createDataFrame(merged.collect(), merged.schema)
    assert [tuple(r) for r in table.collect()] == [(1, "b", T1)]


def test_expired_versions_end_with_the_batch_where_rows_bring_their_own_start(spark):
    def batch(rows):
        return spark.createDataFrame(rows, "k int, v string, since timestamp_ntz")

    history = M.empty_history(batch([]), KEYS, VALUES)
    first = M.scd2_merge(history, batch([(1, "a", T0), (2, "a", T0)]), KEYS, VALUES, T1, full=True, start_col="since").table
    stored = spark.createDataFrame(first.collect(), first.schema)
    second = M.scd2_merge(stored, batch([(1, "a", T0)]), KEYS, VALUES, T2, full=True, start_col="since").table
    assert [(r.k, r.EFFECTIVE_END_DATE) for r in second.filter("not IS_CURRENT").collect()] == [(2, T2)]


def test_dimension_conflicts_fail_whatever_is_read(spark):
    schema = "id int, START_DT string, END_DT string, IS_CURRENT boolean"
    target = spark.createDataFrame([(1, "s", "open", True)], schema)
    staging = spark.createDataFrame([(1, "s", "x", False), (1, "s", "y", False)], schema)
    with pytest.raises(Exception, match="source rows"):
        M.upsert_dimension(target, staging, "id", "START_DT").count()


@pytest.mark.parametrize("full", [False, True])
def test_replaying_any_history_batch_changes_nothing(spark, full):
    history = M.empty_history(_batch(spark, []), KEYS, VALUES)
    batches = [(T0, [(1, "a"), (2, "a")]), (T1, [(1, "b"), (2, "a")]), (T2, [(1, None), (3, "a")])]
    for ts, rows in batches:
        merged = M.scd2_merge(history, _batch(spark, rows), KEYS, VALUES, ts, full=full).table
        history = spark.createDataFrame(merged.collect(), merged.schema)
    for ts, rows in batches:
        again = M.scd2_merge(history, _batch(spark, rows), KEYS, VALUES, ts, full=full)
        assert spark_rows(again.table) == spark_rows(history)
    with pytest.raises(Exception, match="history order"):
        M.scd2_merge(history, _batch(spark, [(1, "other")]), KEYS, VALUES, T0).table.collect()
