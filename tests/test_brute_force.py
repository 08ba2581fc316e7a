"""Queries without reference SQL, checked against brute-force versions or exact round trips."""

from collections import Counter

from pyspark.sql import functions as F

from oracle import spark_rows
from stratum.operators import merge as M
from stratum.plans import history_jobs as H
from stratum.plans import skew_jobs as S
from stratum.plans import warehouse_jobs as J
from stratum.sources.tables import read_named


def test_fingerprints_separate_exactly_the_distinct_values(spark, small):
    inv = read_named(spark, small, "invoice_lines")
    fp = J.row_change_fingerprint(spark, small)
    assert fp.count() == inv.count()
    values = [tuple(r) for r in inv.select(*J.INVOICE_VALUES).collect()]
    prints = [r.fingerprint for r in inv.select(*J.INVOICE_VALUES).withColumn(
        "fingerprint", F.sha2(F.to_json(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(J.INVOICE_VALUES)])), 256))
        .collect()]
    by_value = {}
    for v, p in zip(values, prints):
        by_value.setdefault(v, set()).add(p)
    assert all(len(p) == 1 for p in by_value.values())
    assert len({next(iter(p)) for p in by_value.values()}) == len(by_value)
    assert Counter(r.fingerprint for r in fp.collect()) == Counter(prints)


def test_item_dedupe_keeps_one_row_per_sid(spark, small):
    items = read_named(spark, small, "item_stock")
    out = J.item_dim_dedupe(spark, small)
    assert out.count() == items.select("DCSFITM_SID").distinct().count()
    assert out.columns == items.columns
    assert not (spark_rows(out) - spark_rows(items))


def test_salt_factor_search_rows_agree(spark, small):
    out = S.salt_factor_search(spark, small, factors=(1, 3))
    rows = out.collect()
    assert {r.factor for r in rows} == {1, 3}
    assert len({r.rows for r in rows}) == 1
    assert rows[0].rows == S.skew_join_baseline(spark, small).count()


def test_curated_invoice_load_equals_history_of_rekeyed_lines(spark, small, scratch):
    out = H.curated_invoice_load(spark, small, out=scratch)
    rekeyed = J.invoice_date_rekey(spark, small)
    assert spark_rows(out) == spark_rows(M.history_from_batches(rekeyed, J.INVOICE_KEYS, J.INVOICE_VALUES))
    log = spark.read.parquet(f"{scratch}/curated_log")
    assert log.count() == rekeyed.select("LAST_LOADED_TS").distinct().count()


def test_raw_replay_equals_one_pass(spark, small, scratch):
    inv = read_named(spark, small, "invoice_lines")
    stamps = H.batch_stamps(inv)[:4]
    landed = inv.filter(F.col("LAST_LOADED_TS").isin(stamps))
    replayed = H.replay_raw(spark, landed, J.INVOICE_KEYS, J.INVOICE_VALUES, scratch)
    assert spark_rows(replayed) == spark_rows(M.latest_from_batches(landed, J.INVOICE_KEYS, J.INVOICE_VALUES))
    assert spark.read.parquet(f"{scratch}/raw_log").count() == 4
