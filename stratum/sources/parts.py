"""Copies that are brought level with their source part by part.

A copy keeps a list of its parts, each with the number of its rows and a digest of them. A sync
takes the same digests of the source in one pass and rewrites only the parts that differ. The copy itself isn't
read for this, and parts without a difference stay untouched in storage. The list is a published
table, so readers see the copy before a sync or after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.joins import existing_rows
from stratum.sources.published import publish_table, read_published


def _name(part: Column) -> Column:
    """A folder name for any value, empty text and NULL included."""
    return F.coalesce(F.concat(F.lit("v"), F.hex(part.cast("string"))), F.lit("none"))


def part_digests(rows: DataFrame, by: str) -> DataFrame:
    """For each value of ``by``: ``part``, ``value``, the number of ``rows``, and two sums of row hashes, which depend neither on order nor on how rows are stored."""
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rows.columns])  # a hash alone passes over NULLs
    sums = [F.sum(h.cast("decimal(20,0)")) for h in (F.xxhash64(*rows.columns, missing), F.xxhash64(missing, F.lit(1), *rows.columns))]
    return (rows.groupBy(F.col(by).alias("value")).agg(F.count("*").alias("rows"), sums[0].alias("first_sum"), sums[1].alias("second_sum"))
            .select(_name(F.col("value")).alias("part"), "value", "rows", "first_sum", "second_sum"))


def sync_parts(source: DataFrame, ref: str, by: str) -> DataFrame:
    """Makes the copy at ``ref`` equal to ``source`` as a bag of rows; returns ``by``, ``action`` and ``rows`` for each part.

    ``action`` is ``added``, ``removed``, ``rewritten`` or ``kept``; ``rows`` counts what the copy then holds. Folders of parts
    that are no longer listed may be deleted by the owner of the copy once nobody reads them.
    """
    spark, sync = source.sparkSession, uuid.uuid4().hex
    now, known = part_digests(source, by), read_published(spark, f"{ref}/parts")
    if known is None:
        known = now.withColumn("sync", F.lit("")).limit(0)
    same = [F.col(f"now.{c}") == F.col(f"known.{c}") for c in ("rows", "first_sum", "second_sum")]
    action = (F.when(F.col("known.part").isNull(), "added").when(F.col("now.part").isNull(), "removed")
              .when(same[0] & same[1] & same[2], "kept").otherwise("rewritten"))
    merged = now.alias("now").join(known.alias("known"), F.col("now.part") == F.col("known.part"), "full").select(
        *[F.coalesce(f"now.{c}", f"known.{c}").alias(c) for c in ("part", "value")], action.alias("action"),
        *[F.when(F.col("now.part").isNotNull(), F.col(f"now.{c}")).alias(c) for c in ("rows", "first_sum", "second_sum")], F.col("known.sync").alias("sync"))
    plan = publish_table(merged, f"{ref}/plan")
    named = source.withColumn("part", _name(F.col(by)))
    changed = existing_rows(named, plan.where("action in ('added', 'rewritten')"), ["part"])
    changed.hint("rebalance", "part").write.partitionBy("part").parquet(f"{ref}/data/sync={sync}")
    left = plan.where("action <> 'removed'").withColumn("sync", F.when(F.col("action") == "kept", F.col("sync")).otherwise(sync))
    publish_table(left.drop("action"), f"{ref}/parts")
    return plan.select(F.col("value").alias(by), "action", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))


def read_parts(spark: SparkSession, ref: str) -> DataFrame:
    """The rows of the copy at ``ref``."""
    listed = read_published(spark, f"{ref}/parts").select("sync", "part")
    return spark.read.parquet(f"{ref}/data").join(listed, ["sync", "part"], "left_semi").drop("sync", "part")
