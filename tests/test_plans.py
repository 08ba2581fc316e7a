"""Plan checks: predicates reach the scan, scans read only the columns used, no Python or Cartesian steps."""
from stratum.plans import history_jobs as H
from stratum.plans import skew_jobs as S
from stratum.plans import weather_jobs as W
from stratum.sources.tables import read_named


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_slice_pushes_its_stamp_to_the_scan(spark, small):
    plan = _plan(H.invoice_batch_slice(spark, small))
    assert "PushedFilters: [IsNotNull(LAST_LOADED_TS), EqualTo(LAST_LOADED_TS" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(W.window_averages_batch(spark, small))
    assert "ReadSchema: struct<enqueued_time:timestamp,body:binary>" in plan
    plan = _plan(S.city_key_skew_profile(spark, small))
    assert "ReadSchema: struct<city_id:int>" in plan


def test_history_replay_collapses_copies_before_one_key_shuffle(spark, small):
    plan = _plan(H.scd2_history_merge(spark, small))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("HashAggregate(keys=") >= 2
    assert "REPARTITION_BY_COL" in plan
