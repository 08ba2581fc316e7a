"""From raw documents to packed training sequences, stage by stage.

``run(spark, root)`` applies every stage to ``<root>/documents.parquet``. A stage
takes the documents that the one before it kept; its result is written to the
cluster's shared folder and read again, so a lost executor never repeats earlier stages.
The first stage gives every row a key of its own, written with its result. Later stages
decide by that key, as ids may be null or repeat.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import exact_dedup, mixing, packing, quality, simhash
from stratum.llm.common import documents, saved
from stratum.session import run_dir

KEY = "__row"


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts, each row with its key."""
    good = quality.good_documents(docs, quality.fit(docs, quality.training_labels(spark, root)))
    return good.withColumn(KEY, F.monotonically_increasing_id())


def _one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The row of ``docs`` with the smallest id in each group (a null id comes last); ``groups`` has every row's ``key`` and ``group``."""
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")
    first = docs.select("doc_id", F.col(KEY).alias("key")).join(groups, "key").groupBy("group").agg(F.min(order)["key"].alias("key"))
    return docs.join(first, docs[KEY] == first["key"], "left_semi")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    found = exact_dedup.equal_texts(docs, run_dir(spark, "pipeline_exact_dedup"), id_col=KEY)
    return _one_of_each(docs, found.select(F.col("doc_id").alias("key"), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    found = simhash.near_duplicates(docs, run_dir(spark, "pipeline_simhash"), id_col=KEY)
    return _one_of_each(docs, found.select(F.col("doc_id").alias("key"), F.col("component_id").alias("group")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the numbers that bring each source to its share of the mix; a repeated document comes as several rows."""
    found = mixing.mix(docs, run_dir(spark, "pipeline_mixing"), id_col=KEY).where("copies > 0").select(F.col("doc_id").alias("key"), "copies")
    taken = docs.join(found, docs[KEY] == found["key"])
    return taken.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), found["copies"])).alias("__copy")).drop("__copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences for training."""
    return packing.pack_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs, folder = documents(spark, root), run_dir(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, root), f"{folder}/stage-{k}")
    return docs
