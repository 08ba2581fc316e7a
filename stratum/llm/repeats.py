"""Removing passages that occur more than once, by anchors and classes of equal windows.

Anchors are short runs of words picked by winnowing, so every window of the
threshold length holds one and equal windows hold the same. Only windows whose anchor
occurs twice are hashed as a whole; those with equal hashes form a class, and every
word in a class of two or more goes. This stands in for extending matches between
pairs of occurrences: the windows that repeat cover the same words as the maximal
repeats would. A passage that thousands of documents share costs one row a window
and occurrence, and never a pair. Of texts that are equal as a whole, one
is matched with the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import documents, saved, slices, texts
from stratum.session import run_dir

WINDOW_WORDS = 35
SEED_WORDS = 10
MULTIPLIER = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """64-bit hashes of words; forgets them when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` word hashes, built from runs that double in length."""
    n, done, size, part, width = len(words) - length + 1, None, 0, words, 1
    while length:
        shift = np.uint64(pow(MULTIPLIER, width, 1 << 64))
        if length & 1:
            done = part if done is None else done[:len(part) - size] * shift + part[size:]
            size += width
        length >>= 1
        if length:
            part = part[:-width] * shift + part[width:]
            width *= 2
    done = done[:n]
    return (done ^ (done >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def anchors(words: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each seed, and for each window of words the place of its anchor: the first seed with the least hash."""
    seeds = run_hashes(words, seed)
    views = np.lib.stride_tricks.sliding_window_view(seeds, window - seed + 1)
    return seeds, views.argmin(1) + np.arange(len(views))


def remove_repeats(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Every row's ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, its other words joined by single spaces.

    A word goes if it lies in a run of ``window`` words that starts anywhere else too, in any
    document or the same one; every occurrence goes. A null text has no words. Rows that repeat an id and a text
    repeat each other. ``folder`` takes the intermediate tables.
    """
    rows = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    by_row = rows.repartition("row")
    whole = rows.select("row", F.unhex(F.md5("text")).alias("same"))
    groups = whole.groupBy("same").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = saved(whole.join(groups, "same").select("row", (F.col("row") != F.col("first")).alias("later")).distinct(), f"{folder}/copies")

    def seeds_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in slices(batches):
            out = []
            for text in texts(batch.column(1)):
                words = text.split()
                if len(words) < window:
                    out.append(None)
                    continue
                seeds, at = anchors(known.of(words), window, seed)
                out.append(seeds[np.unique(at)].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.int64()))], ["row", "seeds"])

    found = rows.select("row", "text").mapInArrow(seeds_of, "row long, seeds array<long>").select("row", F.explode("seeds").alias("seed"))
    twice = saved(found.groupBy("seed").count().where("count > 1").select("seed"), f"{folder}/seeds")
    shared = saved(found.join(twice, "seed").groupBy("row").agg(F.collect_set("seed").alias("seeds"))
                   .join(copies.where("later"), "row", "left_anti"), f"{folder}/shared")

    def windows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in slices(batches, 64):
            starts, runs = [], []
            for text, own in zip(texts(batch.column(1)), batch.column(2)):
                words = known.of(text.split())
                seeds, at = anchors(words, window, seed)
                picked = np.flatnonzero(np.isin(seeds[at], own.values.to_numpy().view(np.uint64)))
                starts.append(picked.astype(np.int32))
                runs.append(run_hashes(words, window)[picked].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts, pa.list_(pa.int32())), pa.array(runs, pa.list_(pa.int64()))], ["row", "starts", "runs"])

    windows = (by_row.join(shared, "row").select("row", "text", "seeds").mapInArrow(windows_of, "row long, starts array<int>, runs array<long>")
               .select("row", F.explode(F.arrays_zip("starts", "runs")).alias("w")).select("row", F.col("w.starts").alias("start"), F.col("w.runs").alias("run")))
    repeated = windows.groupBy("run").count().where("count > 1").select("run")
    marks = windows.join(repeated, "run").groupBy("row").agg(F.collect_set("start").alias("starts"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, removed, kept = [], [], []
            for text, starts, copied in zip(texts(batch.column(1)), batch.column(2), batch.column(3).to_pylist()):
                words = text.split()
                gone = 0
                if copied and len(words) >= window:
                    gone, words = len(words), []
                elif starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    edges[at] += 1
                    edges[at + window] -= 1
                    stay = np.cumsum(edges[:-1]) == 0
                    gone = len(words) - int(stay.sum())
                    words = [words[i] for i in np.flatnonzero(stay)]
                n.append(len(words) + gone)
                removed.append(gone)
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    joined = (by_row.join(marks, "row", "left").join(copies.select("row", F.lit(True).alias("copied")), "row", "left")
              .select("doc_id", "text", "starts", "copied"))
    return joined.mapInArrow(cut, f"doc_id {joined.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats in runs of 35 words, and a checksum of the rest."""
    return (remove_repeats(documents(spark, root), run_dir(spark, "repeats"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
