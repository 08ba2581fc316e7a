"""Publishing helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.session import run_dir
from stratum.sources.tables import write_overwrite


def publish(spark: SparkSession, df: DataFrame, job: str, name: str,
            partition_by: list[str] | None = None, out: str | None = None) -> DataFrame:
    """Overwrites the table ``name`` (schema included) under this run's folder and reads it back.

    The rows are rebalanced first, so adaptive execution sizes the output files
    (splitting skewed partitions, merging small ones).
    """
    path = f"{out or run_dir(spark, job)}/{name}"
    balanced = df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")
    write_overwrite(balanced, path, partition_by=partition_by)
    return spark.read.parquet(path)
