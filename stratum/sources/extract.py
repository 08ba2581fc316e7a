"""Source extraction as a control row describes it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.dates import wall_clock
from stratum.sources.tables import list_tables, read_named


class ExtractError(RuntimeError):
    """The control row names a source that cannot be read as described."""


def extract_source(spark: SparkSession, row: dict, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Reads the source table of a control row: custom SQL, or columns and a where clause.

    ``SourceCustomSQL`` runs as Spark SQL with every stored table under ``root``
    visible by name. Otherwise ``ColumnList`` (``*`` or a comma list) and
    ``WhereClause`` apply to ``SourceTable``. With ``LoadByDateColumnName`` and
    ``LoadNumberOfDays`` only rows whose date column lies within that many days
    before ``as_of`` are kept (``as_of`` defaults to the newest value of the
    column, so a replay of old data still gets its trailing window). All
    predicates are plain Column expressions, so they reach the scan.
    """
    table = row.get("SourceTable")
    sql = row.get("SourceCustomSQL")
    if sql:
        try:
            for name in list_tables(spark, root):
                read_named(spark, root, name).createOrReplaceTempView(name)
            df = spark.sql(sql)
        except Exception as exc:
            raise ExtractError(f"custom SQL failed: {exc}") from exc
    else:
        if not table:
            raise ExtractError("control row names no source table")
        try:
            df = read_named(spark, root, table)
        except Exception as exc:
            raise ExtractError(f"source table {table} cannot be read: {exc}") from exc
        cols = (row.get("ColumnList") or "*").strip()
        if cols != "*":
            df = df.select(*[c.strip() for c in cols.split(",") if c.strip()])
        if row.get("WhereClause"):
            df = df.filter(F.expr(row["WhereClause"]))
    date_col, days = row.get("LoadByDateColumnName"), row.get("LoadNumberOfDays")
    if date_col and days is not None:
        lower = {c.lower(): c for c in df.columns}
        if date_col.lower() not in lower:
            raise ExtractError(f"load-by-date column {date_col} is missing")
        c = F.col(lower[date_col.lower()])
        if as_of is None:
            as_of = df.agg(F.max(c)).first()[0]
        if as_of is not None:
            zoneless = df.schema[lower[date_col.lower()]].dataType.simpleString() == "timestamp_ntz"
            df = df.filter(c >= (wall_clock(as_of) if zoneless else F.lit(as_of)) - F.make_dt_interval(F.lit(int(days))))
    return df
