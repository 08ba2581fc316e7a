"""Row-level and per-key table operators shared by the loads and fact builders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.functions.dates import date_key

HISTORY_COLUMNS = ["LAST_LOADED_TS", "EFFECTIVE_START_DATE", "EFFECTIVE_END_DATE", "IS_CURRENT"]
# Start dates at or after this instant are placeholders, never a load time.
PLACEHOLDER_START = "2400-01-01T00:00:00Z"


def current_rows(history: DataFrame, flag: str = "IS_CURRENT") -> DataFrame:
    """Current versions only (a NULL flag is not current)."""
    return history.filter(F.coalesce(F.col(flag), F.lit(False)))


def latest_load_ts(history: DataFrame, start_col: str = "EFFECTIVE_START_DATE",
                   ceiling: str = PLACEHOLDER_START):
    """Greatest version start strictly before ``ceiling``, as a Python scalar (one aggregate)."""
    limit = F.lit(ceiling).cast("timestamp")
    return history.filter(F.col(start_col) < limit).agg(F.max(start_col)).first()[0]


def latest_changes(history: DataFrame, ts, start_col: str = "EFFECTIVE_START_DATE",
                   end_col: str = "EFFECTIVE_END_DATE") -> DataFrame:
    """Versions opened or closed at ``ts``; both predicates reach the scan."""
    return history.filter((F.col(start_col) == F.lit(ts)) | (F.col(end_col) == F.lit(ts)))


def filter_codes(df: DataFrame, col: str, values: list, negate: bool = False) -> DataFrame:
    """Keeps rows whose code is (or with ``negate`` is not) in ``values``; NULL never passes."""
    cond = F.col(col).isin(list(values))
    return df.filter(~cond if negate else cond)


def project(df: DataFrame, columns: list[str | Column], renames: dict[str, str] | None = None) -> DataFrame:
    """One select: pick and order columns, then rename."""
    out = df.select(*columns)
    return out.withColumnsRenamed(renames) if renames else out


def stamp_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Sets columns to literal values, keeping each column's type and position."""
    cols = []
    for f in df.schema.fields:
        if f.name in values:
            cols.append(F.lit(values[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    extra = [F.lit(v).alias(k) for k, v in values.items() if k not in df.columns]
    return df.select(*cols, *extra)


def evolve_schema(target: DataFrame, source_schema: StructType,
                  audit_cols: list[str] | None = None) -> DataFrame:
    """The target in a schema that also takes the source's columns.

    Target non-audit columns keep their order, source-only columns follow as
    typed NULLs, and the audit columns come last. Names match case-insensitively;
    no value changes and no row is added or removed.
    """
    audit_cols = audit_cols if audit_cols is not None else HISTORY_COLUMNS
    audit_lower = {a.lower() for a in audit_cols}
    tgt_lower = {c.lower(): c for c in target.columns}
    body = [F.col(c) for c in target.columns if c.lower() not in audit_lower]
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in source_schema.fields
             if f.name.lower() not in tgt_lower and f.name.lower() not in audit_lower]
    audit = []
    for a in audit_cols:
        if a.lower() in tgt_lower:
            audit.append(F.col(tgt_lower[a.lower()]))
        else:
            src = [f for f in source_schema.fields if f.name.lower() == a.lower()]
            if src:
                audit.append(F.lit(None).cast(src[0].dataType).alias(src[0].name))
    return target.select(*body, *added, *audit)


def cast_by_mapping(df: DataFrame, mapping: list[tuple[str, int, str]]) -> DataFrame:
    """Types a text extract: each mapped field trimmed and cast, in mapping order.

    ``mapping`` holds ``(field, order, spark_type)`` rows for one file. A value
    that does not parse gives NULL. Unmapped columns follow unchanged; a mapped
    field missing from the extract is an error.
    """
    ordered = sorted(mapping, key=lambda m: m[1])
    lower = {c.lower(): c for c in df.columns}
    missing = [m[0] for m in ordered if m[0].lower() not in lower]
    if missing:
        raise ValueError(f"mapped fields missing from the extract: {missing}")
    mapped = {m[0].lower() for m in ordered}
    typed = [F.trim(F.col(lower[m[0].lower()]).cast("string")).try_cast(m[2]).alias(m[0]) for m in ordered]
    rest = [F.col(c) for c in df.columns if c.lower() not in mapped]
    return df.select(*typed, *rest)


def rekey_date_dim(df: DataFrame, key: str = "DT_SID", date_col: str = "DT", old_key: str = "OLD_DT_SID") -> DataFrame:
    """Keeps the legacy key as ``old_key`` (added last); the key becomes ``yyyyMMdd`` of the date."""
    cols = [date_key(date_col).alias(key) if c == key else F.col(c) for c in df.columns]
    return df.select(*cols, F.col(key).alias(old_key))


def distinct_keys(df: DataFrame, key: str, exclude: list | None = None) -> DataFrame:
    """Distinct non-NULL key values outside ``exclude``."""
    keys = df.select(key).filter(F.col(key).isNotNull())
    if exclude:
        keys = keys.filter(~F.col(key).isin(list(exclude)))
    return keys.distinct()


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """One row per key: the first by ``order_by``, which should be a total order.

    ``row_number() == 1`` lets Spark keep only the top row per key in each task
    before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedupe_by_key(df: DataFrame, keys: list[str], order_by: list[Column] | None = None) -> DataFrame:
    """One row per key with a repeatable survivor: ``order_by`` first, then all values."""
    ties = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    return latest_per_key(df, keys, list(order_by or []) + ties)


def top_rows(df: DataFrame, order_by: list[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, planned without a full sort)."""
    return df.orderBy(*order_by).limit(n)


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Bag union aligned by column name."""
    return target.unionByName(rows.select(*target.columns))


def apply_table_transform(df: DataFrame, schema: str, table: str,
                          transforms: dict[tuple[str, str], Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Applies the user transform registered for ``(schema, table)``, if any."""
    fn = transforms.get((schema, table))
    return df.transform(fn) if fn else df
