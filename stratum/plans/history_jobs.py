"""Invoice history jobs over the stored ``invoice_lines`` landing table.

``invoice_lines`` holds one row per line per batch that sent it, stamped with
the batch in ``LAST_LOADED_TS``. The batch-by-batch jobs apply each batch in
stamp order as an incremental load, write what it changed after every batch
(each step to its own location, so no step reads what it overwrites and lineage
stays one batch long), and append one audit-log entry per batch after the
write. The one-pass jobs derive the same results with a single shuffle on the
key, for backfills.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.dates import wall_clock
from stratum.operators import merge as M
from stratum.operators.audit import LOG_SCHEMA, as_log_entries, ensure_table
from stratum.operators.control import incremental_slice
from stratum.operators.transforms import latest_per_key
from stratum.plans.warehouse_jobs import INVOICE_KEYS, INVOICE_VALUES, rekey_invoice_dates
from stratum.session import run_dir
from stratum.sources.tables import read_named, table_exists, write_append, write_overwrite

STAMP = "LAST_LOADED_TS"
# The keys of a batch are sent to every executor up to this number, so that the stored history is not shuffled for each batch.
MOST_BROADCAST_KEYS = 1 << 20
# Every so many steps, all current versions are written again, so that a batch has few folders to read.
STEPS_PER_COPY = 32


def _stored_history(spark: SparkSession, path: str, steps: range, like: DataFrame, keys: list[str],
                    touched: DataFrame | None = None) -> DataFrame:
    """The versions written by ``steps``, as the last of these left them, with the columns of ``like``; just the keys in ``touched``, if given.

    A version that a later step closed is stored open and closed; the closed one holds.
    """
    if not steps:
        return like
    rows = spark.read.schema(like.schema).parquet(*[f"{path}/_step={k}" for k in steps])
    if touched is not None:
        rows = rows.join(touched, keys, "left_semi")
    return latest_per_key(rows, [*keys, M.START], [F.col(M.CURRENT)]).select(*like.columns)


def _apply_batch(spark: SparkSession, path: str, step: int, batch: DataFrame, like: DataFrame, keys: list[str],
                 values: list[str], stamp: datetime) -> dict:
    """Merges one batch into the stored history and returns its counts.

    Its step folder takes the versions it opened or closed, and now and then all other current ones; a folder
    written before (and not logged) is replaced.
    """
    batch = batch.persist()
    whole = step > 0 and step % STEPS_PER_COPY == 0
    touched = None if whole else batch.select(*keys)
    if touched is not None and batch.count() <= MOST_BROADCAST_KEYS:
        touched = F.broadcast(touched)
    since = max(0, step - 1) // STEPS_PER_COPY * STEPS_PER_COPY
    current = _stored_history(spark, path, range(since, step), like, keys, touched)
    current = current.filter(F.col(M.CURRENT)).persist()
    try:
        result = M.scd2_merge(current, batch, keys, values, stamp)
        at = wall_clock(stamp)
        changed = (F.col(M.START) == at) | F.coalesce(F.col(M.END) == at, F.lit(False))
        write_overwrite(result.table if whole else result.table.filter(changed), f"{path}/_step={step}")
        return result.counts()
    finally:
        current.unpersist()
        batch.unpersist()


def logged_batches(spark: SparkSession, log_path: str, stamps: list) -> int:
    """How many leading batches of ``stamps`` the log already records as successful."""
    if not table_exists(spark, log_path):
        return 0
    done = {r[0] for r in spark.read.parquet(log_path).filter(F.col("is_successful_flag"))
            .select("last_loaded_ts").distinct().collect()}
    n = 0
    while n < len(stamps) and stamps[n] in done:
        n += 1
    return n


def batch_stamps(landed: DataFrame, stamp_col: str = STAMP) -> list[datetime]:
    """Distinct batch stamps in ascending order (one value per batch)."""
    return [r[0] for r in landed.select(stamp_col).distinct().orderBy(stamp_col).collect()]


def _log_entry(spark: SparkSession, log_path: str, source: str, schema: str, table: str, ts,
               counts: dict | None, error: str | None = None) -> None:
    ok = error is None
    row = {
        "source": source, "schema": schema, "table": table, "last_loaded_ts": ts, "is_successful_flag": ok,
        "expired_records": counts.get("expired_records") if ok else None,
        "new_records": counts.get("new_records") if ok else None,
        "updated_records": counts.get("updated_records") if ok else None,
        "unchanged_records": counts.get("unchanged_records") if ok else None,
        "error": error, "target_destination_workspace": None, "target_destination_lakehouse": None,
    }
    write_append(as_log_entries(spark.createDataFrame([row], LOG_SCHEMA)), log_path)


def replay_raw(spark: SparkSession, landed: DataFrame, keys: list[str], values: list[str], out: str,
               table: str = "invoice_lines", schema: str = "edw_core", source: str = "SQL") -> DataFrame:
    """Keyed raw table after applying every landed batch in order, rewritten after each batch.

    Per batch: merge, write the next state to its own step folder, then log the
    counts. NULL-key and conflicting rows go to ``<out>/quarantine``. Rerun on
    the same ``out`` after a failure, it resumes after the last logged batch.
    """
    log_path = f"{out}/raw_log"
    stamps = batch_stamps(landed)
    done = logged_batches(spark, log_path, stamps)
    ensure_table(spark, log_path, LOG_SCHEMA)
    current = landed.select(*keys, *values, STAMP).limit(0)
    if done:
        current = spark.read.parquet(f"{out}/raw/step={done - 1:05d}")
    for i, b in enumerate(stamps):
        if i < done:
            continue
        result = M.merge_raw(current, landed.filter(F.col(STAMP) == wall_clock(b)), keys, values, b)
        path = f"{out}/raw/step={i:05d}"
        write_overwrite(result.table, path)
        _log_entry(spark, log_path, source, schema, table, b, result.counts())
        current = spark.read.parquet(path)
    write_overwrite(M.clean_batch(landed, keys, values, STAMP).quarantined, f"{out}/quarantine")
    return current


def replay_history(spark: SparkSession, landed: DataFrame, keys: list[str], values: list[str], out: str,
                   table: str = "invoice_lines", schema: str = "edw_core", source: str = "SQL") -> DataFrame:
    """Type-2 history after applying every landed batch in order, written after each batch.

    History is stored by step: each batch adds the versions it opened and those it
    closed, and reads just the versions of its own keys, so most batches write and
    shuffle no more than their own size. The log entry of a batch is appended after its history is written;
    rerun on the same ``out`` after a failure, the replay resumes after the last
    logged batch, rewriting any step that was written but not logged.
    """
    hist_path = f"{out}/history"
    log_path = f"{out}/curated_log"
    stamps = batch_stamps(landed)
    done = logged_batches(spark, log_path, stamps)
    ensure_table(spark, log_path, LOG_SCHEMA)
    history = M.empty_history(landed, keys, values)
    for i, b in enumerate(stamps):
        if i < done:
            continue
        counts = _apply_batch(spark, hist_path, i, landed.filter(F.col(STAMP) == wall_clock(b)), history, keys, values, b)
        _log_entry(spark, log_path, source, schema, table, b, counts)
    write_overwrite(M.clean_batch(landed, keys, values, STAMP).quarantined, f"{out}/quarantine")
    return _stored_history(spark, hist_path, range(len(stamps)), history, keys)


def _invoices(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "invoice_lines")


def raw_keyed_merge(spark: SparkSession, root: str) -> DataFrame:
    """Keyed raw invoice table after every landed batch, derived in one pass.

    Equal to :func:`replay_raw` (which rewrites the table after each batch); the
    one-pass form costs one shuffle on the key however many batches landed.
    """
    return M.latest_from_batches(_invoices(spark, root), INVOICE_KEYS, INVOICE_VALUES)


def scd2_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 invoice history after every landed batch, derived in one pass.

    Equal to :func:`replay_history` applied batch by batch from empty history.
    """
    return M.history_from_batches(_invoices(spark, root), INVOICE_KEYS, INVOICE_VALUES)


def scd2_history_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Type-2 invoice history built batch by batch, written and logged after each batch."""
    return replay_history(spark, _invoices(spark, root), INVOICE_KEYS, INVOICE_VALUES,
                          out or run_dir(spark, "scd2_replay"))


def merge_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per batch of the history replay: new, updated, unchanged, expired and quarantined counts."""
    return M.counts_from_batches(_invoices(spark, root), INVOICE_KEYS, INVOICE_VALUES)


def invoice_batch_slice(spark: SparkSession, root: str, load_type: str = "Incremental", newest=None,
                        since=None) -> DataFrame:
    """Rows of the newest batch for an incremental load, or every row for a full load."""
    inv = _invoices(spark, root)
    if newest is None:
        newest = inv.agg(F.max(STAMP)).first()[0]
    return incremental_slice(inv, load_type, newest, since)


def load_invoices_curated(spark: SparkSession, invoices: DataFrame, calendar: DataFrame, out: str,
                          per_batch: bool = False) -> DataFrame:
    """Raw-to-curated invoice load: slice each batch, re-key its dates, merge it into history.

    Each batch is the incremental slice of its stamp; its date keys are replaced
    by ``yyyyMMdd`` keys (lines with unknown keys are dropped); the result is
    merged into type-2 history keyed on the new date key. Quarantined rows are
    kept aside and the curated log gets one entry per batch.

    By default all landed batches are applied in one pass: one shuffle on the
    key, the history stored partitioned by the batch that opened each version,
    and the per-batch log entries written once. ``per_batch=True`` runs the
    operational loop instead: merge, write and log each batch in turn.
    """
    if not per_batch:
        return _load_invoices_one_pass(spark, invoices, calendar, out)
    hist_path = f"{out}/history"
    log_path = f"{out}/curated_log"
    stamps = batch_stamps(invoices)
    done = logged_batches(spark, log_path, stamps)
    ensure_table(spark, log_path, LOG_SCHEMA)
    history = M.empty_history(invoices, INVOICE_KEYS, INVOICE_VALUES)
    for i, b in enumerate(stamps):
        if i < done:
            continue
        batch = rekey_invoice_dates(incremental_slice(invoices, "Incremental", b), calendar)
        counts = _apply_batch(spark, hist_path, i, batch, history, INVOICE_KEYS, INVOICE_VALUES, b)
        _log_entry(spark, log_path, "SQL", "edw_core", "invoice_lines", b, counts)
    rekeyed = rekey_invoice_dates(invoices, calendar)
    write_overwrite(M.clean_batch(rekeyed, INVOICE_KEYS, INVOICE_VALUES, STAMP).quarantined, f"{out}/quarantine")
    return _stored_history(spark, hist_path, range(len(stamps)), history, INVOICE_KEYS)


def _load_invoices_one_pass(spark: SparkSession, invoices: DataFrame, calendar: DataFrame, out: str) -> DataFrame:
    rekeyed = rekey_invoice_dates(invoices, calendar)
    history = M.history_from_batches(rekeyed, INVOICE_KEYS, INVOICE_VALUES)
    cols = history.columns
    batch_part = F.date_format(F.col("EFFECTIVE_START_DATE"), "yyyyMMddHH").alias("_batch")
    write_overwrite(history.select("*", batch_part), f"{out}/history", partition_by=["_batch"])
    write_overwrite(M.clean_batch(rekeyed, INVOICE_KEYS, INVOICE_VALUES, STAMP).quarantined, f"{out}/quarantine")
    counts = M.counts_from_batches(rekeyed, INVOICE_KEYS, INVOICE_VALUES)
    entries = counts.select(
        F.lit("SQL").alias("source"), F.lit("edw_core").alias("schema"), F.lit("invoice_lines").alias("table"),
        F.col("batch_ts").alias("last_loaded_ts"), F.lit(True).alias("is_successful_flag"),
        "expired_records", "new_records", "updated_records", "unchanged_records")
    write_overwrite(as_log_entries(entries), f"{out}/curated_log")
    stored = spark.read.parquet(f"{out}/history")
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in history.schema.fields
                           if f.name in cols])


def curated_invoice_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return load_invoices_curated(spark, _invoices(spark, root), read_named(spark, root, "calendar_days"),
                                 out or run_dir(spark, "curated_invoices"))


def _replay_sql(keys: list[str], values: list[str], stamp: str = STAMP) -> str:
    """DuckDB text classifying every clean (key, batch) row against the key's previous batch."""
    k = ", ".join(keys)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    lags = ", ".join(f"lag({v}) OVER w AS _p_{v}" for v in values)
    differs = " OR ".join(f"_p_{v} IS DISTINCT FROM {v}" for v in values)
    return f"""
WITH keyed AS (SELECT DISTINCT {k}, {', '.join(values)}, {stamp} FROM invoice_lines WHERE {not_null}),
clean AS (
  SELECT * EXCLUDE (_n) FROM (SELECT *, count(*) OVER (PARTITION BY {k}, {stamp}) AS _n FROM keyed) WHERE _n = 1
),
flagged AS (
  SELECT *, lag({stamp}) OVER w IS NULL AS _first, {lags}
  FROM clean WINDOW w AS (PARTITION BY {k} ORDER BY {stamp})
),
classified AS (SELECT *, _first OR {differs} AS _changed FROM flagged)"""


# Reference SQL (DuckDB) for the keyed raw table after every landed batch.
RAW_KEYED_MERGE_SQL = _replay_sql(INVOICE_KEYS, INVOICE_VALUES) + f"""
SELECT {', '.join(INVOICE_KEYS + INVOICE_VALUES)}, {STAMP} FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(INVOICE_KEYS)} ORDER BY {STAMP} DESC) AS _rn
  FROM classified WHERE _changed
) WHERE _rn = 1
"""

# Reference SQL (DuckDB) for the per-batch change counts of the history replay.
MERGE_CHANGE_COUNTS_SQL = _replay_sql(INVOICE_KEYS, INVOICE_VALUES) + f""",
counted AS (
  SELECT {STAMP} AS batch_ts, sum(CASE WHEN _first THEN 1 ELSE 0 END) AS n,
         sum(CASE WHEN _changed AND NOT _first THEN 1 ELSE 0 END) AS u,
         sum(CASE WHEN NOT _changed THEN 1 ELSE 0 END) AS c
  FROM classified GROUP BY 1
),
quarantined AS (
  SELECT l.{STAMP} AS batch_ts, count(*) AS q FROM invoice_lines l
  WHERE {' OR '.join(f'l.{c} IS NULL' for c in INVOICE_KEYS)}
     OR ({' AND '.join(f'l.{c} IS NOT NULL' for c in INVOICE_KEYS)} AND (
        SELECT count(DISTINCT ({', '.join(INVOICE_VALUES)})) FROM invoice_lines x
        WHERE {' AND '.join(f'x.{c} = l.{c}' for c in INVOICE_KEYS + [STAMP])}) > 1)
  GROUP BY 1
),
batches AS (SELECT DISTINCT {STAMP} AS batch_ts FROM invoice_lines)
SELECT b.batch_ts, coalesce(n, 0)::INTEGER AS new_records, coalesce(u, 0)::INTEGER AS updated_records,
       coalesce(c, 0)::INTEGER AS unchanged_records, 0 AS expired_records,
       coalesce(q, 0)::INTEGER AS quarantined_records
FROM batches b LEFT JOIN counted USING (batch_ts) LEFT JOIN quarantined USING (batch_ts)
"""

# Reference SQL (DuckDB) for the newest batch of the landing table.
INVOICE_BATCH_SLICE_SQL = f"SELECT * FROM invoice_lines WHERE {STAMP} = (SELECT max({STAMP}) FROM invoice_lines)"
