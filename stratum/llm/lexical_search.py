"""Ranked lexical search that skips documents by bounds on terms and on pairs of terms.

An index holds blocks of documents with their postings. For every two of the most frequent
terms, a block also lists the highest joint scores of documents that hold both. A search
adds up a document's terms from the highest bound down, and drops it once the terms that are left
can't lift it into the result. Two frequent terms rarely reach their own maxima in one document,
so the bound of a pair is lower than the sum of two single ones, and more documents are dropped.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.common import documents, saved, slices, texts
from stratum.session import run_dir

#: ASCII letters in lower case, digits and all bytes above 0x7F make terms; other bytes part them.
TERM_BYTES = bytes(x if x > 0x7F or chr(x).isalnum() else 0x20 for x in range(256)).lower()
BLOCK_DOCS, BLOCK_TERMS = 4096, 1 << 20
#: A block takes several megabytes and a reader holds a whole row group, so each block is a group of its own.
STORED = {"compression": "zstd", "parquet.block.row.count.limit": "1"}
POSTINGS = "ids array<long>, lengths binary, terms binary, held binary, docs binary, times binary, documents long, words long"
HITS = "item long, item_id long, doc_id long, score long"


class Index(NamedTuple):
    """``blocks`` of postings, the number of ``documents`` with a term and of all their ``words``, and the ``frequent`` terms of the pair lists."""

    blocks: DataFrame
    documents: int
    words: int
    frequent: list[bytes]
    depth: int


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def weight(documents: int, held: int) -> int:
    """How much a term counts that ``held`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))


def _postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: their ids and lengths, and for each term the documents that hold it and how often."""
    def block() -> pa.RecordBatch:
        lengths = np.array(list(map(len, found)))
        codes, times = np.unique(np.concatenate(found) * len(ids) + np.repeat(np.arange(len(ids)), lengths), return_counts=True)
        term, doc = np.divmod(codes, len(ids))
        row = [ids, lengths.astype("<u4").tobytes(), b" ".join(names), np.bincount(term, minlength=len(names)).astype("<u4").tobytes(),
               doc.astype("<u2").tobytes(), times.astype("<u4").tobytes(), int((lengths > 0).sum()), int(lengths.sum())]
        kinds = [pa.list_(pa.int64()), *[pa.binary()] * 5, pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], [c.split()[0] for c in POSTINGS.split(", ")])

    ids, found, words, names = [], [], 0, defaultdict()
    names.default_factory = names.__len__  # a new term gets the next number
    for batch in slices(batches):
        for doc, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
            ids.append(doc)
            found.append(np.array(list(map(names.__getitem__, terms_of(text))), np.int64))
            words += len(found[-1])
            if len(ids) == BLOCK_DOCS or words >= BLOCK_TERMS:
                yield block()
                ids, found, words = [], [], 0
                names.clear()
    if ids:
        yield block()


def _held(blocks: DataFrame, wanted: set[bytes] | None = None, share: float = 0) -> DataFrame:
    """How many documents hold each of the ``wanted`` terms; without these, each term, counting only blocks where ``share`` of the documents hold it."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = defaultdict(int)
        for batch in slices(batches, 1):
            held, least = np.frombuffer(batch.column(1)[0].as_py(), "<u4"), share * batch.column(2)[0].as_py()
            for term, n in zip(batch.column(0)[0].as_py().split(b" "), held.tolist()):
                if n >= least and (wanted is None or term in wanted):
                    total[term] += n
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["term", "held"])

    return blocks.select("terms", "held", "documents").mapInArrow(count, "term binary, held long").groupBy("term").agg(F.sum("held").alias("held"))


class Block:
    """One block of the index, with what the terms count for in each of its documents."""

    def __init__(self, row: dict, documents: int, words: int):
        self.ids, self.terms = row["ids"], {t: k for k, t in enumerate(row["terms"].split(b" "))}
        self.cuts = np.concatenate([[0], np.cumsum(np.frombuffer(row["held"], "<u4"), dtype=np.int64)])
        self.docs, self.times = np.frombuffer(row["docs"], "<u2"), np.frombuffer(row["times"], "<u4")
        self.length = 10 + 90 * np.frombuffer(row["lengths"], "<u4").astype(np.int64) * documents // max(1, words)

    def impacts(self, term: bytes, weight: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold ``term``, ascending, and what it adds to their scores."""
        k = self.terms[term]
        docs, times = (x[self.cuts[k]:self.cuts[k + 1]].astype(np.int64) for x in (self.docs, self.times))
        return docs, weight * (10**9 * times // (1000 * times + 8 * self.length[docs]))


def build_index(docs: DataFrame, folder: str, frequent: int = 64, depth: int = 10, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """An index of all terms of ``docs`` below ``folder``, with pair lists of ``depth`` scores for the ``frequent`` most common terms.

    Null texts hold no terms. Ids may be null or repeat; every row counts as a document. Other columns play no part.
    """
    posted = saved(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_postings, POSTINGS), f"{folder}/postings", **STORED)
    n, words = posted.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    chosen = {bytes(r.term) for r in _held(posted, share=0.05).orderBy(F.desc("held"), "term").limit(frequent).collect()}
    weights = {bytes(r.term): weight(n, r.held) for r in _held(posted, chosen).collect()}
    chosen = sorted(weights)

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            block = Block({c: batch.column(c)[0].as_py() for c in batch.schema.names}, n, words)
            own = np.zeros((len(chosen), max(depth, len(block.ids))), np.int64)
            for k, term in enumerate(chosen):
                if term in block.terms:
                    found, score = block.impacts(term, weights[term])
                    own[k, found] = score
            joint = np.zeros((len(chosen), len(chosen), depth), np.int64)
            for k in range(1, len(chosen)):
                both = np.where((own[:k] > 0) & (own[k] > 0), own[:k] + own[k], 0)
                joint[:k, k] = joint[k, :k] = -np.sort(-np.partition(both, -depth)[:, -depth:])
            yield batch.append_column("joint", pa.array([joint.tobytes()], pa.binary()))

    return Index(saved(posted.mapInArrow(pair, f"{POSTINGS}, joint binary"), f"{folder}/index", **STORED), n, words, chosen, depth)


def bounds(most: list[int], places: list[int | None], joint: np.ndarray) -> list[int]:
    """For each leading part of a list of terms, a score that no document can exceed with these terms alone.

    ``most`` has each term's highest score, ``places`` its row in ``joint``, the highest scores of pairs. A term
    that is in there is paired with the free one before it that lowers the bound most.
    """
    out, total, free = [], 0, {}
    for top, place in zip(most, places):
        total += top
        if place is not None:
            saving, partner = max(((other + top - max(other, top, int(joint[place, k])), k) for k, other in free.items()), default=(0, None))
            if saving > 0:
                total -= saving
                del free[partner]
            else:
                free[place] = top
        out.append(total)
    return out


def _best(block: Block, terms: list[tuple], joint: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of ``block`` that may be among the ``k`` best, with their scores; those below ``least`` can't be."""
    terms = sorted(terms, key=lambda t: t[0])  # highest score, row in the pair lists, documents, scores
    rows = [t[1] for t in terms if t[1] is not None]
    if rows and joint.shape[2] >= k:  # so many documents reach the k-th joint score of a pair
        least = max(least, int(joint[np.ix_(rows, rows)][:, :, k - 1].max()))
    upto = bounds([t[0] for t in terms], [t[1] for t in terms], joint[:, :, 0])
    needed = next((i for i in range(len(terms), 0, -1) if upto[i - 1] < least), 0)  # the terms before can't reach a result alone
    total = np.zeros(len(block.ids), np.int64)
    for _, _, docs, scores in terms[needed:]:
        total[docs] += scores
    left = np.flatnonzero(total)
    for i in range(needed - 1, -1, -1):
        if len(left) > k:
            least = max(least, int(np.partition(total[left], -k)[-k]))
        left = left[total[left] + upto[i] >= least]
        if not len(left):
            break
        _, _, docs, scores = terms[i]
        at = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
        total[left] += np.where(docs[at] == left, scores[at], 0)
    left = left[total[left] >= max(1, least)]
    return left, total[left]


def search(index: Index, items: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text", at_once: int = 5000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``items``: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A score adds up the item's distinct terms, each by its rarity and by its share of the document. Equal scores rank by
    ascending ``doc_id``, null last. An item without a known term has no rows; repeated items have theirs each. Items
    pass through the driver ``at_once`` at a time, and each such set is searched in all blocks.
    """
    spark, rows, found, first = index.blocks.sparkSession, items.select(F.col(id_col).cast("long"), F.col(text_col)).toLocalIterator(), None, 0
    while part := list(islice(rows, at_once)):
        wanted = [(item, sorted(set(terms_of((text or "").encode())))) for item, text in part]
        held = {bytes(r.term): r.held for r in _held(index.blocks, {t for _, own in wanted for t in own}).collect()}
        hits = _hits(index, {t: weight(index.documents, n) for t, n in held.items()}, wanted, k, first)
        found, first = hits if found is None else found.unionByName(hits), first + len(part)
    if found is None:
        found = spark.createDataFrame([], HITS)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _hits(index: Index, weights: dict[bytes, int], items: list[tuple[int | None, list[bytes]]], k: int, first: int) -> DataFrame:
    """Each task's ``k`` best documents for every item."""
    known = index.blocks.sparkSession.sparkContext.broadcast((weights, items))
    n, words, places, shape = index.documents, index.words, {t: i for i, t in enumerate(index.frequent)}, (len(index.frequent), len(index.frequent), index.depth)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, items = known.value
        top: list[list[tuple]] = [[] for _ in items]  # (-score, id is null, id), best first
        for batch in slices(batches, 1):
            row = {c: batch.column(c)[0].as_py() for c in batch.schema.names}
            block, joint = Block(row, n, words), np.frombuffer(row["joint"], np.int64).reshape(shape)
            terms = {}
            for term in weights.keys() & block.terms.keys():
                docs, scores = block.impacts(term, weights[term])
                terms[term] = int(scores.max()), places.get(term), docs, scores
            nulls = np.array([x is None for x in block.ids])
            ids = np.array([x or 0 for x in block.ids], np.int64)
            for best, (_, own) in zip(top, items):
                if own := [terms[t] for t in own if t in terms]:
                    docs, scores = _best(block, own, joint, -best[-1][0] if len(best) == k else 0, k)
                    first_k = np.lexsort((ids[docs], nulls[docs], -scores))[:k]
                    new = zip((-scores[first_k]).tolist(), nulls[docs[first_k]].tolist(), ids[docs[first_k]].tolist())
                    best[:] = sorted([*best, *new])[:k]
        hits = [(first + i, items[i][0], None if null else doc, -score) for i, best in enumerate(top) for score, null, doc in best]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*hits) if hits else [[]] * 4)], ["item", "item_id", "doc_id", "score"])

    return index.blocks.mapInArrow(run, HITS)


def ranked_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item, out of all documents."""
    index = build_index(documents(spark, root), run_dir(spark, "lexical_search"))
    return search(index, spark.read.parquet(f"{root}/benchmark.parquet"))
