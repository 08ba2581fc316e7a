"""Comparison of two tables that should hold the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_rows(source: DataFrame, copy: DataFrame, by: list[str]) -> DataFrame:
    """For each value of ``by``: ``source_rows``, ``copy_rows``, and the ``missing_rows`` and ``extra_rows`` of the copy.

    Rows are equal when all columns of ``source`` are, NULL counting as a value; repeats count each. Both tables go through
    one aggregation, in which repeated rows are added up before the shuffle, so neither is joined with the other.
    """
    marked = [df.select(*source.columns, F.lit(s).alias("_source"), F.lit(1 - s).alias("_copy")) for df, s in ((source, 1), (copy, 0))]
    counted = marked[0].union(marked[1]).groupBy(*source.columns).agg(F.sum("_source").alias("_source"), F.sum("_copy").alias("_copy"))
    surplus = F.col("_copy") - F.col("_source")
    return counted.groupBy(*by).agg(
        F.sum("_source").alias("source_rows"), F.sum("_copy").alias("copy_rows"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("missing_rows"), F.sum(F.greatest(surplus, F.lit(0))).alias("extra_rows"))
