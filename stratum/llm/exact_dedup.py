"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. Sorting the distinct blocks gives each
an integer name; then adjacent pairs of names are named in the same way, until
every document has one name. Two documents share it only if their texts are
equal: hashes route blocks to tasks but never decide equality.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import SPACE_RUN, documents, saved
from stratum.session import run_dir


def _block_names(blocks: DataFrame, folder: str) -> DataFrame:
    """Rows of ``blocks`` with ``name`` in place of the text.

    Equal blocks meet in partial aggregates, so a text with very many copies
    sends one row from each task. Blocks are looked up by hash alone where a hash
    stands for one text, and by hash and text where several texts share it.
    """
    found = saved(
        blocks.groupBy("hash").agg(F.min("block").alias("lo"), F.max("block").alias("hi"))
        .select("hash", (F.col("lo") != F.col("hi")).alias("shared"), F.monotonically_increasing_id().alias("name")),
        f"{folder}/names-0")
    rows = blocks.drop("block").join(found.where("not shared"), "hash").drop("hash", "shared")
    shared = found.where("shared").select("hash")
    if shared.isEmpty():
        return rows
    rest = blocks.join(shared, "hash", "left_semi")
    apart = saved(rest.select("hash", "block").distinct()
                  .select("hash", "block", (-1 - F.monotonically_increasing_id()).alias("name")), f"{folder}/names-shared")
    return rows.unionByName(rest.join(apart, ["hash", "block"]).drop("hash", "block"))


def equal_texts(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 8192,
                hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after each run of white space becomes one
    space; a null text is empty. The smallest id of a group stays. A null id
    gives way to any other; in a group of null ids only, each is kept. Rows that
    repeat an id and its text get equal rows here. Other columns play no part.
    ``folder`` takes the intermediate tables.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE_RUN, " ")
    blocks = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
              .select("id", F.unhex(F.sha2("text", 256)).alias("sha"),
                      F.when(F.length("text") <= block_chars, F.array("text"))
                      .otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), 0)).alias("parts"))
              .select("id", "sha", F.size("parts").alias("n"), F.posexplode("parts").alias("pos", "block"))
              .withColumn("hash", hash_of(F.col("block"))).withColumn("rows", F.lit(1)))
    level = 0
    current = saved(_block_names(blocks, folder), f"{folder}/level-0")
    whole = [current.where("n = 1").select("id", "sha", "rows", F.lit(0).alias("level"), "name")]
    while not (longer := current.where("n > 1")).isEmpty():
        level += 1
        odd = F.col("pos") % 2 == 1
        pairs = (longer.groupBy("id", "sha", "n", F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                 .agg(F.min(F.when(~odd, F.col("name"))).alias("first"), F.min(F.when(odd, F.col("name"))).alias("second"),
                      F.sum(F.when(~odd, F.col("rows"))).cast("int").alias("rows")))
        names = saved(pairs.select("first", "second").distinct()
                      .select("first", "second", F.monotonically_increasing_id().alias("name")), f"{folder}/names-{level}")
        match = (F.col("p.first") == F.col("q.first")) & F.col("p.second").eqNullSafe(F.col("q.second"))
        current = saved(pairs.alias("p").join(names.alias("q"), match)
                        .select("id", "sha", F.ceil(F.col("n") / 2).cast("int").alias("n"), "pos", "rows", "name"),
                        f"{folder}/level-{level}")
        whole.append(current.where("n = 1").select("id", "sha", "rows", F.lit(level).alias("level"), "name"))
    named = whole[0]
    for more in whole[1:]:
        named = named.union(more)
    groups = named.groupBy("level", "name").agg(F.min("id").alias("keep_id"), F.sum("rows").alias("group_size"))
    rows = named.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return rows.join(groups, ["level", "name"]).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays, over the whole table."""
    return equal_texts(documents(spark, root), run_dir(spark, "exact_dedup"))
