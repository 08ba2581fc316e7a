"""Every library query that has reference SQL agrees with it on the stored tables."""

import pytest

from oracle import compare, duck_connection
from stratum.plans import history_jobs as H
from stratum.plans import warehouse_jobs as J

TABLES = ["transactions", "cities", "weather_messages", "po_header", "po_detail", "item_stock",
          "stock_distribution", "invoice_lines", "weekly_item_history", "divisions", "calendar_days", "load_control",
          "vendor_extract"]


@pytest.fixture(scope="module")
def medium_con(medium):
    return duck_connection(medium, TABLES)


def test_one_pass_history_equals_batch_by_batch_on_a_slice(spark, small, scratch):
    from pyspark.sql import functions as F

    from oracle import spark_rows
    from stratum.operators import merge as M
    from stratum.sources.tables import read_named

    inv = read_named(spark, small, "invoice_lines")
    stamps = H.batch_stamps(inv)[:5]
    landed = inv.filter(F.col("LAST_LOADED_TS").isin(stamps))
    replayed = H.replay_history(spark, landed, J.INVOICE_KEYS, J.INVOICE_VALUES, scratch)
    assert spark_rows(replayed) == spark_rows(M.history_from_batches(landed, J.INVOICE_KEYS, J.INVOICE_VALUES))
    log = spark.read.parquet(f"{scratch}/curated_log").orderBy("last_loaded_ts").collect()
    counts = {r.batch_ts: r for r in M.counts_from_batches(landed, J.INVOICE_KEYS, J.INVOICE_VALUES).collect()}
    assert [r.last_loaded_ts for r in log] == stamps
    for r in log:
        assert (r.new_records, r.updated_records) == (counts[r.last_loaded_ts].new_records,
                                                      counts[r.last_loaded_ts].updated_records)
    calendar = read_named(spark, small, "calendar_days")
    one = H.load_invoices_curated(spark, landed, calendar, f"{scratch}/one")
    many = H.load_invoices_curated(spark, landed, calendar, f"{scratch}/many", per_batch=True)
    assert spark_rows(one) == spark_rows(many)


def test_replay_resumes_after_a_stop(spark, small, scratch):
    from pyspark.sql import functions as F

    from oracle import spark_rows
    from stratum.operators import merge as M
    from stratum.sources.tables import read_named

    inv = read_named(spark, small, "invoice_lines")
    stamps = H.batch_stamps(inv)[:6]
    landed = inv.filter(F.col("LAST_LOADED_TS").isin(stamps))
    H.replay_history(spark, landed.filter(F.col("LAST_LOADED_TS").isin(stamps[:3])), J.INVOICE_KEYS,
                     J.INVOICE_VALUES, scratch)
    resumed = H.replay_history(spark, landed, J.INVOICE_KEYS, J.INVOICE_VALUES, scratch)
    assert spark_rows(resumed) == spark_rows(M.history_from_batches(landed, J.INVOICE_KEYS, J.INVOICE_VALUES))
    log = spark.read.parquet(f"{scratch}/curated_log")
    assert log.count() == 6 and log.select("last_loaded_ts").distinct().count() == 6


def test_replay_writes_each_version_when_it_opens_and_when_it_closes(spark, small, scratch):
    from pyspark.sql import functions as F

    from stratum.sources.tables import read_named

    inv = read_named(spark, small, "invoice_lines")
    landed = inv.filter(F.col("LAST_LOADED_TS").isin(H.batch_stamps(inv)[:5]))
    history = H.replay_history(spark, landed, J.INVOICE_KEYS, J.INVOICE_VALUES, scratch)
    closed = history.filter("not IS_CURRENT").count()
    assert spark.read.parquet(f"{scratch}/history").count() == history.count() + closed


def test_replay_goes_on_from_a_copy_of_the_current_versions(spark, small, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from oracle import spark_rows
    from stratum.operators import merge as M
    from stratum.sources.tables import read_named

    monkeypatch.setattr(H, "STEPS_PER_COPY", 2)
    inv = read_named(spark, small, "invoice_lines")
    landed = inv.filter(F.col("LAST_LOADED_TS").isin(H.batch_stamps(inv)[:6]))
    replayed = H.replay_history(spark, landed, J.INVOICE_KEYS, J.INVOICE_VALUES, scratch)
    assert spark_rows(replayed) == spark_rows(M.history_from_batches(landed, J.INVOICE_KEYS, J.INVOICE_VALUES))
