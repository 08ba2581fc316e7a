"""Batch scans and sinks: tables by path or name, layer schemas and safe rewrites.

A table reference is either a path (anything containing ``/`` or ``:``) read
with a format, or a catalog name. Writes never target a location the same
plan reads: rewrites go to a new location, so a failed write loses nothing.
"""

from __future__ import annotations

import time
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratum.operators.transforms import distinct_keys

DEFAULT_FORMAT = "parquet"


def is_path(ref: str) -> bool:
    return "/" in ref or ":" in ref


def table_path(root: str, name: str) -> str:
    """Location of a named table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, ref: str, fmt: str = DEFAULT_FORMAT, **options: str) -> DataFrame:
    """Batch scan of a table by path or catalog name."""
    if is_path(ref):
        return spark.read.format(fmt).options(**options).load(ref)
    return spark.table(ref)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | str, table: str | None = None) -> DataFrame:
    """Header CSV with a fixed schema; saved as ``table`` the first time it is read."""
    df = spark.read.csv(path, header=True, schema=schema)
    if table is not None and not spark.catalog.tableExists(table):
        df.write.mode("ignore").saveAsTable(table)
        return spark.table(table)
    return df


def read_legacy_dates(
    spark: SparkSession, path: str, int96_mode: str = "CORRECTED", datetime_mode: str = "CORRECTED"
) -> DataFrame:
    """Reads Parquet holding very old dates and timestamps under a chosen calendar.

    ``CORRECTED`` reads values as stored (proleptic Gregorian); ``LEGACY`` rebases
    values written by old hybrid-calendar writers. Writes of this session are set
    to the corrected calendar, so everything written back is proleptic Gregorian.
    """
    spark.conf.set("spark.sql.parquet.datetimeRebaseModeInWrite", "CORRECTED")
    spark.conf.set("spark.sql.parquet.int96RebaseModeInWrite", "CORRECTED")
    return (
        spark.read.option("int96RebaseMode", int96_mode)
        .option("datetimeRebaseMode", datetime_mode)
        .parquet(path)
    )


def hadoop_path(spark: SparkSession, ref: str):
    """The file system that holds ``ref``, and its path there."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(ref)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, ref: str) -> bool:
    fs, hpath = hadoop_path(spark, ref)
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, ref: str) -> bool:
    if is_path(ref):
        return path_exists(spark, ref)
    return spark.catalog.tableExists(ref)


def stored_partition_columns(spark: SparkSession, ref: str) -> list[str]:
    """Partition columns of a stored table: catalog metadata, or ``col=value`` folders."""
    if not is_path(ref):
        return [c.name for c in spark.catalog.listColumns(ref) if c.isPartition]
    fs, hpath = hadoop_path(spark, ref)
    cols: list[str] = []
    while True:
        if not fs.getFileStatus(hpath).isDirectory():
            return cols
        subdirs = [s for s in fs.listStatus(hpath) if s.isDirectory() and "=" in s.getPath().getName()]
        if not subdirs:
            return cols
        cols.append(subdirs[0].getPath().getName().split("=", 1)[0])
        hpath = subdirs[0].getPath()


def _qualified(spark: SparkSession, ref: str) -> str:
    fs, hpath = hadoop_path(spark, ref)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def _plain_uri(uri: str) -> str:
    """A URI without an empty authority: ``file:///a`` and ``file:/a`` are the same."""
    return uri.replace(":///", ":/", 1)


def reads_from(spark: SparkSession, df: DataFrame, ref: str) -> bool:
    """True when any input file of the plan lies inside ``ref``.

    The plan names its files in full, so they are compared as text.
    """
    target = _plain_uri(_qualified(spark, ref))
    return any(f == target or f.startswith(target + "/") for f in map(_plain_uri, map(unquote, df.inputFiles())))


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables stored under ``root`` as ``<name>.parquet``."""
    fs, hpath = hadoop_path(spark, root)
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n[: -len(".parquet")] for n in names if n.endswith(".parquet"))


def write_overwrite(
    df: DataFrame,
    ref: str,
    partition_by: list[str] | None = None,
    fmt: str = DEFAULT_FORMAT,
    overwrite_schema: bool = True,
) -> None:
    """Replaces a table's rows (and its schema) with ``df``.

    Refuses to overwrite a location the plan itself reads, since that would
    delete the input before it is read.
    """
    if is_path(ref) and path_exists(df.sparkSession, ref) and reads_from(df.sparkSession, df, ref):
        raise ValueError(f"refusing to overwrite {ref}: the plan reads from it; write elsewhere")
    writer = df.write.mode("overwrite").format(fmt)
    if overwrite_schema:
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_path(ref):
        writer.save(ref)
    else:
        writer.saveAsTable(ref)


def write_append(df: DataFrame, ref: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None) -> None:
    """Appends the rows of ``df`` to a table."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_path(ref):
        writer.save(ref)
    else:
        writer.saveAsTable(ref)


def ensure_table(spark: SparkSession, ref: str, schema: StructType, fmt: str = DEFAULT_FORMAT) -> bool:
    """Creates an empty table with ``schema`` unless one exists. Returns True if created."""
    if table_exists(spark, ref):
        return False
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("ignore").format(fmt)
    if is_path(ref):
        writer.save(ref)
    else:
        writer.saveAsTable(ref)
    return True


def repartition_table(
    spark: SparkSession, src: str, dst: str, wanted: list[str], fmt: str = DEFAULT_FORMAT
) -> str:
    """Rewrites ``src`` to ``dst`` partitioned by ``wanted`` unless it already is.

    Returns the location that now holds the table in the wanted layout: ``src``
    when nothing had to change, otherwise ``dst``. The source is never touched,
    so a failed rewrite loses no data. The rows are clustered on the wanted
    columns first (a rebalance, which adaptive execution splits where one value
    holds too many rows), so each task writes few partition folders.
    """
    if stored_partition_columns(spark, src) == list(wanted):
        return src
    df = read_table(spark, src, fmt)
    write_overwrite(df.hint("rebalance", *wanted), dst, partition_by=list(wanted), fmt=fmt)
    return dst


def copy_table(
    spark: SparkSession, src: str, dst: str, renames: dict[str, str] | None = None, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Full refresh of ``dst`` from ``src``: every row, columns in order under new names."""
    df = read_table(spark, src, fmt)
    if renames:
        df = df.withColumnsRenamed(renames)
    write_overwrite(df, dst, fmt=fmt, overwrite_schema=True)
    return read_table(spark, dst, fmt)


def copy_by_key(
    spark: SparkSession,
    source: DataFrame,
    dst: str,
    key: str,
    exclude: list | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> None:
    """Resumable backfill: appends the rows of every key not yet present in ``dst``.

    Keys in ``exclude`` and NULL keys are never copied; all rows of a copied key
    are appended in one job, repeats kept. Rerunning copies nothing new.
    """
    rows = source.filter(source[key].isNotNull())
    if exclude:
        rows = rows.filter(~rows[key].isin(list(exclude)))
    if table_exists(spark, dst):
        present = distinct_keys(read_table(spark, dst, fmt), key)
        rows = rows.join(present, on=key, how="left_anti")
    write_append(rows.select(*source.columns), dst, fmt=fmt)


def ensure_layers(spark: SparkSession, names: list[str], location: str | None = None) -> None:
    """Creates each layer schema (database) if it does not exist.

    With ``location`` each layer's tables live under ``<location>/<name>.db``
    rather than under the session's default warehouse folder.
    """
    for name in names:
        where = f" LOCATION '{location.rstrip('/')}/{name}.db'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def materialize(df: DataFrame) -> float:
    """Computes every row and discards it; returns the elapsed seconds."""
    start = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start
