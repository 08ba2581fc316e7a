"""Near duplicates by SimHash fingerprints, found by meeting in the middle.

Two fingerprints within 2r bits of each other have a value within r bits of
both. So each fingerprint is sent to every value within r bits of it, and those
that meet at a value are linked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.common import documents, saved, slices, texts
from stratum.llm.components import least_reachable
from stratum.session import run_dir

HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is 1 if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 4096):
        ones += np.unpackbits(hashes[start:start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, for every row of ``docs``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = np.array([fingerprint(x, shingle_words) for x in texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, fp long")


def near_links(marks: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``distance`` bits (an even number), directly or through others.

    ``marks`` has distinct ``fp`` and a ``node``. Fingerprints that meet at a value
    are all within the distance of each other, so linking each to the next one
    loses nothing and no group is expanded into pairs.
    """
    if distance % 2 or distance < 0:
        raise ValueError("distance must be even")
    masks = [sum(1 << i for i in bits) for k in range(distance // 2 + 1) for bits in combinations(range(64), k)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = marks.select("node", "fp", F.explode(F.transform(F.array(*map(F.lit, masks)), lambda m: m.bitwiseXOR(F.col("fp")))).alias("at"))
    order = Window.partitionBy("at").orderBy("node")
    return (variants.select(F.col("node").alias("a"), F.lag("node").over(order).alias("b"),
                            F.bit_count(F.col("fp").bitwiseXOR(F.lag("fp").over(order))).alias("bits"))
            .where(F.col("b").isNotNull() & (F.col("bits") <= distance)).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable over links.

    ASCII letters are compared in lower case. A text without words (a null text
    too) has fingerprint zero and links like any other; one with fewer words than a shingle is
    one shingle. Rows with a null id link others like any row, but never name a component that
    has another id. ``folder`` takes the intermediate tables.
    """
    marks = saved(fingerprints(docs, id_col, text_col, shingle_words), f"{folder}/fingerprints")
    nodes = saved(marks.groupBy("fp").agg(F.min("doc_id").alias("least")), f"{folder}/nodes")
    roots = least_reachable(near_links(nodes.select("fp", F.col("fp").alias("node")), distance), folder)
    classes = saved(nodes.join(roots.withColumnRenamed("a", "fp"), "fp", "left").select("fp", "least", F.coalesce("b", "fp").alias("root")), f"{folder}/classes")
    named = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    found = marks.join(classes.select("fp", "root").join(named, "root"), "fp")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document: three-word shingles, at most two differing bits."""
    return near_duplicates(documents(spark, root), run_dir(spark, "simhash"))
