"""Keyed merges, type-2 history and upserts, as pure DataFrame transformations.

Each merge takes the current table state and a batch and returns the next
state (plus change counts); writing the state is the caller's job, so the
merges work on any storage format. Matches are detected with presence markers
from one full outer join on the key, never with ``coalesce`` of the two sides,
which would lose updates to NULL.

Batches are first cleaned: rows with a NULL key part are quarantined, exact
repeats count once, and a key with two different rows in one batch has all its
rows quarantined (it keeps its prior state).

Two ways to apply many landed batches give the same history:

* :func:`scd2_merge` applied batch after batch (the operational load), and
* :func:`history_from_batches`, which derives the whole history in one pass:
  one shuffle on the key, then per key the batches in order, a version opening
  wherever the values differ from the previous batch's.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from stratum.functions.dates import wall_clock
from stratum.functions.hashing import surrogate_key
from stratum.functions.keys import null_safe_equal

START = "EFFECTIVE_START_DATE"
END = "EFFECTIVE_END_DATE"
CURRENT = "IS_CURRENT"
LOADED = "LAST_LOADED_TS"


# Raised inside the plan when several source rows would update one target row.
CONFLICT_MESSAGE = "merge conflict: several source rows match one target row"
# Raised inside the plan when a change would start at or before the version it replaces.
ORDER_MESSAGE = "history order: a change starts at or before the current version's start"


@dataclass
class CleanBatch:
    rows: DataFrame
    """One row per key: the batch's non-quarantined rows, exact repeats collapsed."""
    quarantined: DataFrame
    """Input rows set aside, repeats included, with a ``reason`` column."""


@dataclass
class MergeResult:
    """Next table state, the quarantined input rows, and change counts.

    The counts are gathered while the table is computed (``observe``), so
    writing the table yields them without a second pass: call :meth:`counts`
    after an action on ``table``. :meth:`count_frame` computes them separately.
    """

    table: DataFrame
    quarantined: DataFrame
    observation: Observation
    classified: DataFrame

    def counts(self) -> dict[str, int]:
        return {k: int(v) for k, v in self.observation.get.items()}

    def count_frame(self) -> DataFrame:
        return change_counts(self.classified)


def _observe(j: DataFrame, action_col: str = "_action") -> tuple[DataFrame, Observation]:
    obs = Observation()
    a = F.col(action_col)
    observed = j.observe(
        obs,
        F.count_if(a == "new").alias("new_records"),
        F.count_if(a == "updated").alias("updated_records"),
        F.count_if(a == "unchanged").alias("unchanged_records"),
        F.count_if(a == "expired").alias("expired_records"),
    )
    return observed, obs


def _ts_literal(value) -> str:
    """A timestamp_ntz SQL literal (NULL for None)."""
    if value is None:
        return "CAST(NULL AS TIMESTAMP_NTZ)"
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return f"TIMESTAMP_NTZ '{text}'"


def _sql_struct(fields: dict[str, str], schema) -> str:
    parts = [f"'{f.name}', CAST({fields[f.name]} AS {f.dataType.simpleString()})" for f in schema.fields]
    return "named_struct(" + ", ".join(parts) + ")"


def _differs(left: list[Column], right: list[Column]) -> Column:
    return ~null_safe_equal(left, right)


def _collapse_copies(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """Distinct rows with their number of copies, then clustered on the key.

    Copies are collapsed by an aggregation that runs partly in each task before
    its shuffle, so a group of copies holding much of the input never lands
    whole in one task; the distinct rows are then shuffled once on the key,
    which every later per-key window reuses.
    """
    grouped = df.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    return grouped.repartition(*keys)


def clean_batch(batch: DataFrame, keys: list[str], values: list[str], batch_col: str | None = None) -> CleanBatch:
    """Quarantines NULL keys and conflicting rows, collapsing exact repeats.

    With ``batch_col`` the rules apply per (key, batch), so many landed batches
    are cleaned in one pass. Copies collapse before the shuffle on the key.
    """
    group = keys + ([batch_col] if batch_col else [])
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    keyed = batch.filter(~has_null)
    null_rows = batch.filter(has_null).withColumn("reason", F.lit("null_key"))
    cols = group + [v for v in values if v not in group]
    distinct = _collapse_copies(keyed, cols, keys)
    counted = distinct.withColumn("_variants", F.count(F.lit(1)).over(Window.partitionBy(*group)))
    clean = counted.filter(F.col("_variants") == 1).drop("_variants", "_rows")
    conflict_keys = counted.filter(F.col("_variants") > 1).select(*group).distinct()
    conflicts = keyed.join(conflict_keys, on=group, how="left_semi").withColumn("reason", F.lit("conflict"))
    return CleanBatch(clean, null_rows.unionByName(conflicts))


# --- keyed raw merge -----------------------------------------------------------

def merge_raw(target: DataFrame, batch: DataFrame, keys: list[str], values: list[str], batch_ts,
              full: bool = False, stamp_col: str = LOADED) -> MergeResult:
    """Keyed load of a landed batch into the raw table (one row per key).

    New keys are inserted and changed keys take the new values, both stamped
    ``batch_ts``; unchanged keys keep their stamp, and so do rows that a later batch
    wrote, so replaying an older batch changes nothing in them. Keys missing from the batch
    stay, unless ``full``, in which case they are removed and counted as expired.
    An incremental batch joins only the table rows of its own keys.
    Counts: ``new_records, updated_records, unchanged_records, expired_records``.
    """
    cleaned = clean_batch(batch, keys, values)
    src = cleaned.rows.select(*keys, *[F.col(v).alias(f"_s_{v}") for v in values]).withColumn("_src", F.lit(True))
    untouched = None
    if not full:
        batch_keys = src.select(*keys)
        untouched = target.join(batch_keys, on=keys, how="left_anti")
        target_part = target.join(batch_keys, on=keys, how="left_semi")
    else:
        target_part = target
    tgt = target_part.select(*keys, *[F.col(v).alias(f"_t_{v}") for v in values],
                             F.col(stamp_col).alias("_t_stamp")).withColumn("_tgt", F.lit(True))
    j = tgt.join(src, on=keys, how="full_outer")
    in_src, in_tgt = F.col("_src").isNotNull(), F.col("_tgt").isNotNull()
    changed = _differs([F.col(f"_s_{v}") for v in values], [F.col(f"_t_{v}") for v in values])
    later = F.coalesce(F.col("_t_stamp").cast("timestamp_ntz") > wall_clock(batch_ts), F.lit(False))
    action = (F.when(in_src & ~in_tgt, F.lit("new"))
              .when(in_src & in_tgt & changed & ~later, F.lit("updated"))
              .when(in_src & in_tgt, F.lit("unchanged"))
              .when(F.lit(full) & ~later, F.lit("expired"))
              .otherwise(F.lit("kept")))
    classified = j.withColumn("_action", action)
    j, obs = _observe(classified)
    take_src = F.col("_action").isin("new", "updated")
    out = j.filter(F.col("_action") != "expired").select(
        *keys,
        *[F.when(take_src, F.col(f"_s_{v}")).otherwise(F.col(f"_t_{v}")).alias(v) for v in values],
        F.when(take_src, wall_clock(batch_ts)).otherwise(F.col("_t_stamp")).alias(stamp_col),
    )
    out = out.select(*target.columns)
    if untouched is not None:
        out = untouched.select(*target.columns).unionByName(out)
    return MergeResult(out, cleaned.quarantined, obs, classified)


def change_counts(classified: DataFrame, action_col: str = "_action") -> DataFrame:
    """One row of disjoint counts of new, updated, unchanged and expired keys."""
    a = F.col(action_col)
    return classified.agg(
        F.count_if(a == "new").cast("int").alias("new_records"),
        F.count_if(a == "updated").cast("int").alias("updated_records"),
        F.count_if(a == "unchanged").cast("int").alias("unchanged_records"),
        F.count_if(a == "expired").cast("int").alias("expired_records"),
    )


# --- type-2 history ------------------------------------------------------------

def _history_columns(keys: list[str], values: list[str], sid: str | None) -> list[str]:
    return ([sid] if sid else []) + keys + values + [LOADED, START, END, CURRENT]


def _with_past_version(src: DataFrame, closed: DataFrame, keys: list[str], values: list[str], at: Column) -> DataFrame:
    """Batch rows with ``_as_then``: whether they equal the closed version in force at their time (NULL: none was).

    A new batch is later than every end, so the filter on the ends leaves the scan of closed versions nothing to read.
    """
    past = closed.select(*[F.col(k).alias(f"_p_{k}") for k in keys], *[F.col(v).alias(f"_p_{v}") for v in values],
                         F.col(START).cast("timestamp_ntz").alias("_p_start"), F.col(END).cast("timestamp_ntz").alias("_p_end"))
    match = (F.col("_p_start") <= at) & (at < F.col("_p_end"))
    for k in keys:
        match = match & (F.col(k) == F.col(f"_p_{k}"))
    same = null_safe_equal([F.col(f"_s_{v}") for v in values], [F.col(f"_p_{v}") for v in values])
    return src.join(past, match, "left").select(*src.columns, F.when(F.col("_p_start").isNotNull(), same).alias("_as_then"))


def scd2_merge(history: DataFrame, batch: DataFrame, keys: list[str], values: list[str], batch_ts,
               full: bool = False, start_col: str | None = None, sid: str | None = "HISTORY_SID",
               open_end=None) -> MergeResult:
    """Applies one batch to type-2 history.

    Against a key's current version, a source row opens a first version (new),
    closes it and opens another when a value differs, NULL equal to NULL
    (updated), or changes nothing (unchanged). A key missing from a full load is
    closed (expired); from an incremental load it stays open. Versions open at
    ``batch_ts`` (or the row's ``start_col``) with ``open_end`` as end and close at
    the same instant, so intervals are half-open and never overlap. Closed
    versions pass through untouched. ``sid`` is a stable hash of key and start.

    An incremental batch only touches current versions of its own keys: those
    are split off with a semi join on the batch's keys (and the rest kept with
    the matching anti join), so the full outer join covers the batch, not the
    whole current history. Replaying an older batch changes nothing: its rows
    are compared with the closed versions that were in force then, and versions opened
    later never expire. A row that differs from the version in force at its time, or would open a version at
    or before the start of the one it closes, makes the job fail.
    """
    cleaned = clean_batch(batch, keys, values + ([start_col] if start_col else []))
    ts = wall_clock(batch_ts)
    current = history.filter(F.col(CURRENT) == F.lit(True))
    closed = history.filter(~F.coalesce(F.col(CURRENT), F.lit(False)))
    src_start = F.col(f"_s_{start_col}").cast("timestamp_ntz") if start_col else ts
    src = cleaned.rows.select(*keys, *[F.col(v).alias(f"_s_{v}") for v in values + ([start_col] if start_col else [])]) \
        .withColumn("_src", F.lit(True))
    src = _with_past_version(src, closed, keys, values, src_start)
    schema = history.schema
    hist_cols = [f.name for f in schema.fields]
    keep = [c for c in hist_cols if c not in keys]
    untouched = None
    if not full:
        batch_keys = src.select(*keys)
        untouched = current.join(batch_keys, on=keys, how="left_anti")
        current = current.join(batch_keys, on=keys, how="left_semi")
    tgt = current.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in keep]).withColumn("_tgt", F.lit(True))
    j = tgt.join(src, on=keys, how="full_outer")
    in_src, in_tgt = F.col("_src").isNotNull(), F.col("_tgt").isNotNull()
    changed = _differs([F.col(f"_s_{v}") for v in values], [F.col(f"_t_{v}") for v in values])
    replayed = F.coalesce(F.col("_as_then"), F.lit(False))
    backwards = in_src & ~replayed & (F.col("_as_then").isNotNull() | (
        in_tgt & changed & (src_start <= F.col(f"_t_{START}").cast("timestamp_ntz"))))
    later = F.coalesce(F.col(f"_t_{START}").cast("timestamp_ntz") > ts, F.lit(False))
    action = (F.when(backwards, F.raise_error(F.lit(ORDER_MESSAGE)))
              .when(replayed, F.lit("unchanged"))
              .when(in_src & ~in_tgt, F.lit("new"))
              .when(in_src & in_tgt & changed, F.lit("updated"))
              .when(in_src & in_tgt, F.lit("unchanged"))
              .when(F.lit(full) & ~later, F.lit("expired"))
              .otherwise(F.lit("kept")))
    classified = j.withColumn("_action", action)
    j, obs = _observe(classified)
    ts_sql = _ts_literal(batch_ts)
    start_sql = f"CAST(`_s_{start_col}` AS TIMESTAMP_NTZ)" if start_col else ts_sql
    closing = "_action IN ('updated', 'expired')"
    old_fields, new_fields = {}, {}
    for c in hist_cols:
        if c in keys:
            old_fields[c] = new_fields[c] = f"`{c}`"
            continue
        old_fields[c] = f"`_t_{c}`"
        if c in values:
            new_fields[c] = f"`_s_{c}`"
        elif c == START:
            new_fields[c] = start_sql
        elif c == END:
            new_fields[c] = _ts_literal(open_end)
        elif c == CURRENT:
            new_fields[c] = "TRUE"
        elif c == LOADED:
            new_fields[c] = ts_sql
        elif c == sid:
            new_fields[c] = "xxhash64(" + ", ".join(f"`{k}`" for k in keys) + f", {start_sql})"
        else:
            new_fields[c] = "NULL"
    # A key that the source no longer has brings no start of its own: it ends with the batch.
    old_fields[END] = f"CASE _action WHEN 'updated' THEN {start_sql} WHEN 'expired' THEN {ts_sql} ELSE `_t_{END}` END"
    old_fields[CURRENT] = f"CASE WHEN {closing} THEN FALSE ELSE `_t_{CURRENT}` END"
    old_v, new_v = _sql_struct(old_fields, schema), _sql_struct(new_fields, schema)
    versions = (f"CASE WHEN _action = 'new' THEN array({new_v}) "
                f"WHEN _action = 'updated' THEN array({old_v}, {new_v}) ELSE array({old_v}) END")
    # A replayed row of a key that has ended since has no current version to carry on.
    out = j.filter("_tgt OR _action = 'new'").selectExpr(f"explode({versions}) AS _v").select("_v.*")
    nxt = closed.unionByName(out) if untouched is None else closed.unionByName(untouched).unionByName(out)
    return MergeResult(nxt, cleaned.quarantined, obs, classified)


def empty_history(batch: DataFrame, keys: list[str], values: list[str], sid: str | None = "HISTORY_SID") -> DataFrame:
    """An empty history table for a batch's key and value columns."""
    fields = ([F.lit(None).cast("bigint").alias(sid)] if sid else []) + [F.col(c) for c in keys + values] + [
        F.lit(None).cast("timestamp_ntz").alias(LOADED), F.lit(None).cast("timestamp_ntz").alias(START),
        F.lit(None).cast("timestamp_ntz").alias(END), F.lit(None).cast("boolean").alias(CURRENT)]
    return batch.select(*fields).limit(0)


def _classified_batches(landed: DataFrame, keys: list[str], values: list[str], batch_col: str) -> tuple[DataFrame, DataFrame]:
    """Clean rows of every batch with each key's change flags against its previous batch."""
    cleaned = clean_batch(landed, keys, values, batch_col)
    w = Window.partitionBy(*keys).orderBy(batch_col)
    prev = [F.lag(v).over(w) for v in values]
    first = F.lag(F.col(batch_col)).over(w).isNull()
    flagged = cleaned.rows.withColumn("_first", first).withColumn(
        "_changed", first | _differs([F.col(v) for v in values], prev))
    return flagged, cleaned.quarantined


def history_from_batches(landed: DataFrame, keys: list[str], values: list[str], batch_col: str = LOADED,
                         sid: str | None = "HISTORY_SID", open_end=None) -> DataFrame:
    """Type-2 history after applying every landed batch in order as an incremental load.

    Equal to :func:`scd2_merge` applied batch by batch from an empty history,
    computed with one shuffle on the key: per key, a version opens at every
    batch whose values differ from the previous batch's, and ends where the next
    one opens.
    """
    flagged, _ = _classified_batches(landed, keys, values, batch_col)
    opened = flagged.filter(F.col("_changed"))
    w = Window.partitionBy(*keys).orderBy(batch_col)
    start = F.col(batch_col).cast("timestamp_ntz")
    nxt = F.lead(start).over(w)
    end = F.coalesce(nxt, wall_clock(open_end))
    cols = ([surrogate_key(*[F.col(k) for k in keys], start).alias(sid)] if sid else []) + \
        [F.col(c) for c in keys + values] + [
            start.alias(LOADED), start.alias(START), end.alias(END), nxt.isNull().alias(CURRENT)]
    return opened.select(*cols)


def latest_from_batches(landed: DataFrame, keys: list[str], values: list[str], batch_col: str = LOADED) -> DataFrame:
    """Keyed raw table after every landed batch: each key's latest values and the stamp of their last change."""
    history = history_from_batches(landed, keys, values, batch_col, sid=None)
    return history.filter(F.col(CURRENT)).select(*keys, *values, F.col(LOADED).alias(batch_col))


def counts_from_batches(landed: DataFrame, keys: list[str], values: list[str], batch_col: str = LOADED) -> DataFrame:
    """Per batch: new, updated, unchanged, expired (0, incremental) and quarantined counts.

    Input rows are counted per (key, values, batch) group while copies are
    collapsed, so quarantined rows (NULL key parts, or several different rows
    of a key in one batch) are counted without reading the input again.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    cols = keys + [batch_col] + [v for v in values if v not in keys + [batch_col]]
    groups = _collapse_copies(landed, cols, keys)
    per_batch_key = Window.partitionBy(*keys, batch_col)
    clean = ~has_null & (F.count(F.lit(1)).over(per_batch_key) == 1)
    groups = groups.withColumn("_clean", clean)
    before = Window.partitionBy(*keys).orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(F.col("_clean"), F.struct(*[F.col(v).alias(v) for v in values])), ignorenulls=True)
    groups = groups.withColumn("_prev", prev.over(before))
    first = F.col("_prev").isNull()
    changed = first | _differs([F.col(v) for v in values], [F.col("_prev")[v] for v in values])
    is_clean = F.col("_clean")
    return groups.groupBy(F.col(batch_col).alias("batch_ts")).agg(
        F.count_if(is_clean & first).cast("int").alias("new_records"),
        F.count_if(is_clean & changed & ~first).cast("int").alias("updated_records"),
        F.count_if(is_clean & ~changed).cast("int").alias("unchanged_records"),
        F.lit(0).alias("expired_records"),
        F.coalesce(F.sum(F.when(~is_clean, F.col("_rows"))), F.lit(0)).cast("int").alias("quarantined_records"),
    )


# --- semantic sync and warehouse upserts --------------------------------------

def _no_conflict(conflict: Column) -> Column:
    """A filter that keeps every row and makes the job fail on a conflict."""
    return F.when(conflict, F.raise_error(F.lit(CONFLICT_MESSAGE)).cast("boolean")).otherwise(F.lit(True))


def sync_history(target: DataFrame, source: DataFrame, keys: list[str], flag: str = CURRENT) -> MergeResult:
    """Syncs a semantic copy: a match whose current flag differs takes the whole source row.

    Source rows without a match are inserted; every other target row stays as it
    is, even when other columns differ. Nothing is deleted; a NULL flag is no
    change. The target must already have every source column (see
    :func:`stratum.operators.transforms.evolve_schema`). Several source rows for
    one target row make the job fail; the check is a window on the key that
    reuses the join's shuffle. With an empty target every source row is
    inserted, repeated keys included.
    """
    s_cols = [c for c in source.columns if c not in keys]
    t_cols = [c for c in target.columns if c not in keys]
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in s_cols]).withColumn("_src", F.lit(True)) \
        .withColumn("_src_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in t_cols]).withColumn("_tgt", F.lit(True))
    j = t.join(s, on=keys, how="full_outer")
    in_src, in_tgt = F.col("_src").isNotNull(), F.col("_tgt").isNotNull()
    flag_changed = F.coalesce(F.col(f"_t_{flag}") != F.col(f"_s_{flag}"), F.lit(False))
    action = (F.when(in_src & ~in_tgt, F.lit("new"))
              .when(in_src & in_tgt & flag_changed, F.lit("updated"))
              .when(in_src & in_tgt, F.lit("unchanged"))
              .otherwise(F.lit("kept")))
    conflict = in_src & in_tgt & (F.col("_src_rows") > 1)
    classified = j.filter(_no_conflict(conflict)).withColumn("_action", action)
    j, obs = _observe(classified)
    take = F.col("_action").isin("new", "updated")
    t_schema = target.schema
    out = j.select(*[
        F.col(f.name) if f.name in keys else
        F.when(take, F.col(f"_s_{f.name}") if f.name in s_cols else F.lit(None)).otherwise(F.col(f"_t_{f.name}"))
        .cast(f.dataType).alias(f.name)
        for f in t_schema.fields])
    return MergeResult(out, source.limit(0), obs, classified)


def _right_keys(df: DataFrame, keys: list[str], prefix: str = "_r_") -> DataFrame:
    """The key columns of ``df`` under new names, so joins never confuse the two sides."""
    return df.select(*[F.col(k).alias(prefix + k) for k in keys])


def insert_missing(target: DataFrame, staging: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows unchanged plus every staging row whose key matches no target key.

    A NULL key part never matches, so such rows are inserted; all rows of a new
    key are inserted, repeats included. Nothing is updated or deleted.
    """
    t = _right_keys(target, keys)
    cond = [staging[k] == t["_r_" + k] for k in keys]
    new = staging.join(t, on=cond, how="left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_dimension(target: DataFrame, staging: DataFrame, key: str, start_col: str,
                     update_cols: tuple[str, ...] = ("END_DT", CURRENT), flag: str = CURRENT) -> DataFrame:
    """Closes dimension versions whose flag changed, then inserts never-seen keys.

    A target row with a staging row of equal key and start whose flag differs
    takes only ``update_cols`` from it; several such staging rows for one target
    row make the job fail (checked inside the plan, with a window on the join
    key that reuses the join's shuffle). Staging rows whose key appears in no
    target row are inserted. A known key with a new start is neither applied
    nor inserted.
    """
    match_keys = [key, start_col]
    per_start = Window.partitionBy(*match_keys)
    s = staging.select(*[F.col(k).alias(f"_k_{k}") for k in match_keys],
                       *[F.col(c).alias(f"_s_{c}") for c in update_cols],
                       *([] if flag in update_cols else [F.col(flag).alias(f"_s_{flag}")]),
                       F.count_if(F.col(flag) == F.lit(True)).over(per_start).alias("_n_true"),
                       F.count_if(F.col(flag) == F.lit(False)).over(per_start).alias("_n_false"))
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns])
    cond = [t[f"_t_{k}"] == s[f"_k_{k}"] for k in match_keys] + [t[f"_t_{flag}"] != s[f"_s_{flag}"]]
    matched = t.join(s, on=cond, how="left")
    hit = F.col(f"_k_{key}").isNotNull()
    competing = F.when(F.col(f"_t_{flag}"), F.col("_n_false")).otherwise(F.col("_n_true"))
    # In a filter the check runs whichever columns the caller reads.
    updated = matched.filter(_no_conflict(hit & (competing > 1))).select(*[
        (F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")) if c in update_cols else
         F.col(f"_t_{c}")).cast(target.schema[c].dataType).alias(c)
        for c in target.columns])
    known = _right_keys(target, [key])
    inserts = staging.join(known, staging[key] == known["_r_" + key], how="left_anti")
    return updated.unionByName(inserts.select(*target.columns))


def upsert_snapshot(target: DataFrame, staging: DataFrame, keys: list[str], values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Keyed upsert: matching target rows take the staging values, other staging rows are inserted.

    The staging batch is cleaned first (conflicting rows of one key are
    quarantined). Returns ``(next_target, quarantined)``.
    """
    cleaned = clean_batch(staging, keys, values)
    src = cleaned.rows.select(*keys, *[F.col(v).alias(f"_s_{v}") for v in values]).withColumn("_src", F.lit(True))
    j = target.join(src, on=keys, how="full_outer")
    take = F.col("_src").isNotNull()
    out = j.select(*keys, *[F.when(take, F.col(f"_s_{v}")).otherwise(F.col(v)).alias(v) for v in values])
    return out.select(*target.columns), cleaned.quarantined


def snapshot_from_batches(landed: DataFrame, keys: list[str], values: list[str], batch_col: str = LOADED) -> DataFrame:
    """The keyed snapshot after upserting every landed batch in order: each key's last clean row."""
    cleaned = clean_batch(landed, keys, values, batch_col)
    w = Window.partitionBy(*keys).orderBy(F.col(batch_col).desc())
    latest = cleaned.rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return latest.select(*keys, *values)


def upsert_subtype_dimension(target: DataFrame, codes: DataFrame, predicate: Column,
                             mapping: dict[str, str], key: str, start_col: str,
                             update_cols: tuple[str, ...], flag: str = CURRENT) -> DataFrame:
    """Upserts a dimension from one subtype of a shared code table.

    The code rows matching ``predicate`` are projected through ``mapping``
    (dimension column -> code-table column), then applied with
    :func:`upsert_dimension`: changed flags close versions, new codes are added.
    """
    staging = codes.filter(predicate).select(*[F.col(src).alias(dst) for dst, src in mapping.items()])
    return upsert_dimension(target, staging.select(*target.columns), key, start_col, update_cols, flag)
