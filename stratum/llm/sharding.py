"""Dealing documents to shards of like size by a k-d tree over their metadata.

All documents start in one node. Each pass splits every node at the weighted median of the
dimension in which it is widest, so that a shard covers a small range of the metadata and
readers can skip most shards. Medians come from histograms that close in on the cut: only one
row for each node reaches the driver, however many documents a node holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.common import documents, saved
from stratum.session import run_dir

BINS = 1024
#: Documents with the same text stay together if they make up less than this part of a shard.
GROUP_SHARE = 0.05
SLOT_ROWS = 100_000


def coordinate(col: Column, kind: T.DataType) -> Column:
    """A value as a whole number in the same order: numbers and times within 2^62 of 0, texts by their first seven bytes; null counts as 0."""
    if isinstance(kind, T.StringType):
        first = F.rpad(F.hex(F.substring(F.encode(col, "UTF-8"), 1, 7)), 14, "0")
        return F.coalesce(F.conv(first, 16, 10).cast("long"), F.lit(0))
    most = (1 << 62) - 1  # the difference of two is then a long, too
    return F.coalesce(F.greatest(F.least(col.cast("long"), F.lit(most)), F.lit(-most)), F.lit(0))


def _points(docs: DataFrame, shards: int, dims: list[str], folder: str, id_col: str, text_col: str) -> DataFrame:
    """One narrow row per document: its size, where it lies in each dimension, its place among documents at one spot, and shard 0.

    Documents with equal texts share the coordinates and place of the one with the smallest id, so no cut parts
    them. Groups that are too heavy for this are left as single documents; there can be only few of them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("bytes"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text), F.crc32(text)).alias("text"),
        F.array(*[coordinate(F.col(c), docs.schema[c].dataType) for c in dims]).alias("at")).withColumn("size", F.col("bytes") + 1), f"{folder}/rows")
    total = rows.agg(F.count("*").alias("n"), F.sum("size").alias("size")).first()
    groups = rows.groupBy("text").agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.min(F.struct("doc_id", "at"))["at"].alias("own"))
    most = GROUP_SHARE / shards
    heavy = (F.col("n") > most * total.n) | (F.col("size") > most * (total.size or 0))
    groups = saved(groups.where("n > 1").withColumn("heavy", heavy), f"{folder}/groups")
    apart = F.broadcast(groups.where("heavy").select("text"))  # at most 2 / most rows
    single = rows.join(apart, "text", "left_semi").withColumn("place", F.xxhash64("text", "doc_id"))
    rest = (rows.join(apart, "text", "left_anti").join(groups.where("not heavy").select("text", "own"), "text", "left")
            .withColumn("at", F.coalesce("own", "at")).drop("own").withColumn("place", F.xxhash64("text")))
    return saved(single.unionByName(rest).withColumn("place", F.shiftrightunsigned("place", 1)).drop("bytes", "text").withColumn("shard", F.lit(0)), f"{folder}/points")


def _cuts(points: DataFrame, nodes: dict[int, int], widths: list[int]) -> DataFrame:
    """For each node (its first shard, and how many it will have): the dimension, value and place after which its right part begins."""
    spark, dims = points.sparkSession, range(len(widths))
    spans = points.groupBy("shard").agg(F.sum("size").alias("size"), *[
        f(F.col("at")[d]).alias(f"{name}{d}") for d in dims for name, f in (("lo", F.min), ("hi", F.max))])
    # shard, dimension, value (once it is known), range of keys that holds the cut, size before that range, size wanted on the left
    state = []
    for r in spans.collect():
        dim, k = max(dims, key=lambda d: (r[f"hi{d}"] - r[f"lo{d}"]) / max(1, widths[d])), nodes[r.shard]
        if k > 1:
            state.append((r.shard, dim, None, r[f"lo{dim}"], r[f"hi{dim}"], 0, r["size"] * (k // 2) // k))
    done = []
    while state:
        ranges = F.broadcast(spark.createDataFrame(state, "shard int, dim int, value long, lo long, hi long, before long, want long"))
        spot = F.col("at")[F.col("dim")]
        key = F.when(F.col("value").isNull(), spot).when(spot == F.col("value"), F.col("place"))
        bins = (points.join(ranges, "shard").withColumn("key", key).where("key between lo and hi")
                .withColumn("bin", F.expr(f"(key - lo) div ((hi - lo) div {BINS} + 1)")).groupBy("shard", "bin")
                .agg(F.sum("size").alias("size"), F.min("key").alias("lo"), F.max("key").alias("hi")))
        running = Window.partitionBy("shard").orderBy("bin")
        found = (bins.withColumn("upto", F.sum("size").over(running)).join(ranges.drop("lo", "hi"), "shard")
                 .where("before + upto > want").withColumn("first", F.row_number().over(running)).where("first = 1").collect())
        state = []
        for r in found:
            before = r.before + r.upto - r["size"]
            if r.lo < r.hi:
                state.append((r.shard, r.dim, r.value, r.lo, r.hi, before, r.want))
            elif r.value is None:
                state.append((r.shard, r.dim, r.lo, 0, (1 << 63) - 1, before, r.want))
            else:  # one place is left, which goes to the side that then comes nearer to its size
                done.append((r.shard, r.dim, r.value, r.lo - (r.want - before < before + r["size"] - r.want), nodes[r.shard] // 2))
    return spark.createDataFrame(done, "shard int, dim int, value long, place_to long, left int")


def shard(docs: DataFrame, shards: int, dims: list[str], folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text and one more), ``text_crc32``, ``shard`` and ``slot``.

    Shards are numbered from 0 and nearly equal in size; how near depends on the largest document, or on the largest group of
    equal texts that stays together. ``dims`` names whole-number, time or text columns. Slots number a shard's documents from 0. Null texts count as
    empty; null ids and repeated rows are dealt like any others. With fewer documents than shards, some shards stay empty.
    ``folder`` takes the intermediate tables. For shards of about ``b`` bytes, ask for the total size divided by ``b``.
    """
    points = _points(docs, shards, dims, folder, id_col, text_col)
    spans = points.agg(*[(F.max(F.col("at")[d]) - F.min(F.col("at")[d])).alias(str(d)) for d in range(len(dims))]).first()
    nodes, level = {0: shards}, 0
    while spans[0] is not None and any(k > 1 for k in nodes.values()):
        spot = F.col("at")[F.col("dim")]
        right = (spot > F.col("value")) | (spot == F.col("value")) & (F.col("place") > F.col("place_to"))
        points = (points.join(F.broadcast(_cuts(points, nodes, list(spans))), "shard", "left")
                  .withColumn("shard", F.when(right, F.col("shard") + F.col("left")).otherwise(F.col("shard")))
                  .drop("dim", "value", "place_to", "left"))
        nodes = {first: k for node, n in nodes.items() for first, k in ([(node, n // 2), (node + n // 2, n - n // 2)] if n > 1 else [(node, n)])}
        level += 1
        if level % 4 == 0:
            points = saved(points, f"{folder}/level-{level}")
    # Slots: a number within a part of the shard, after all documents of the parts before.
    parts = points.withColumn("part", F.expr(f"place % {1 + points.count() // SLOT_ROWS}"))
    sizes = parts.groupBy("shard", "part").agg(F.count("*").alias("n"))
    starts = sizes.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("start"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place", "doc_id")) - 1
    return parts.withColumn("own", own).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("own")).alias("slot"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, each with a narrow range of sources, languages and lengths."""
    found = shard(documents(spark, root), 16, ["source", "lang", "n_chars"], run_dir(spark, "sharding"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
