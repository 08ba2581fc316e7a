"""Storage jobs: table layout, calendars of old dates and full refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import run_dir
from stratum.sources.tables import copy_table, read_legacy_dates, repartition_table, table_path, write_overwrite


# Reference SQL (DuckDB): each of these jobs returns its source table unchanged.
INVOICE_REPARTITION_BY_DATE_SQL = "SELECT * FROM invoice_lines"
LEGACY_DATE_READ_SQL = "SELECT * FROM calendar_days"
SEMANTIC_COPY_REFRESH_SQL = "SELECT * FROM divisions"


def _in_order(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])


def invoice_repartition_by_date(spark: SparkSession, root: str, wanted: tuple[str, ...] = ("DT_SID",)) -> DataFrame:
    """The invoice table stored partitioned by the wanted columns (rewritten only when needed)."""
    src = table_path(root, "invoice_lines")
    location = repartition_table(spark, src, f"{run_dir(spark, 'repartition')}/invoice_lines", list(wanted))
    like = spark.read.parquet(src)
    # With the source's types, text in partition folders stays as it is written, zeros in front included.
    return _in_order(spark.read.schema(like.schema).parquet(location), like)


def legacy_date_read(spark: SparkSession, root: str, mode: str = "CORRECTED") -> DataFrame:
    """Reads the calendar under the chosen calendar mode and writes it back in the proleptic calendar."""
    src = table_path(root, "calendar_days")
    df = read_legacy_dates(spark, src, int96_mode=mode, datetime_mode=mode)
    out = f"{run_dir(spark, 'legacy_dates')}/calendar_days"
    write_overwrite(df, out)
    return read_legacy_dates(spark, out)


def semantic_copy_refresh(spark: SparkSession, root: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Fully refreshes the division dimension from its curated table (run twice: same result)."""
    dst = f"{run_dir(spark, 'copy_refresh')}/division_dim"
    copy_table(spark, table_path(root, "divisions"), dst, renames)
    return copy_table(spark, table_path(root, "divisions"), dst, renames)
