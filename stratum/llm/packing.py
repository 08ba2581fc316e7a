"""Packing tokenised documents into training sequences of several lengths.

Each task packs its own documents in groups of bounded size. Long documents fill
whole windows; what is left is routed to the shortest context length that holds
it, and gaps are filled with documents of shorter tiers, cutting one where none
fits. Sequences are dealt to steps so that all steps hold a like mix of lengths.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import documents, slices, texts

TIERS = (512, 1024, 2048, 4096)
#: ASCII punctuation but the apostrophe, which some contractions start with.
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, step long"


class WordTokens(dict):
    """Token ids of words as little-endian unsigned 32-bit integers, with the most recent words kept.

    The vocabulary never joins characters across white space, nor letters with punctuation, and
    ignores case. So a text's ids are its words' ids in a row, and a word's are those of
    its stem and of the punctuation after it; only new stems need the tokenizer. Stems of plain letters,
    which it neither changes nor splits, go straight to its merges.
    """

    def __init__(self, path: str, most: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.model, self.most, self.stems = Tokenizer.from_file(path), most, {b"": b""}
        self.merges = self.model.model

    def learn(self, words: set[bytes]) -> None:
        """Adds the ids of ``words`` that are missing; new stems are tokenised as one text."""
        new = [w for w in words if w not in self]
        if not new:
            return
        if len(self) + len(new) > self.most:
            self.clear()
            new = list(words)
        if len(self.stems) > self.most:
            self.stems = {b"": b""}
        cut, stems = list(map(self._cut, new)), self.stems
        self._tokenise({part for pair in cut for part in pair if part not in stems})
        self.update(zip(new, [stems[stem] + stems[tail] for stem, tail in cut]))

    @staticmethod
    def _cut(word: bytes) -> tuple[bytes, bytes]:
        if b"<|" in word:  # may hold a special token, which is matched as it is written
            return word, b""
        word = word.lower()
        stem = word.rstrip(PUNCTUATION)
        return (stem, word[len(stem):]) if stem[-1:].isalnum() else (word, b"")

    def _tokenise(self, parts: set[bytes]) -> None:
        tokenize, stems = self.merges.tokenize, self.stems
        for part in parts:
            if part.isalpha() and part.islower():
                stems[part] = b"".join([x.id.to_bytes(4, "little") for x in tokenize(part.decode())])
        parts = {x for x in parts if x not in stems}
        if not parts:
            return
        text = [x.decode("utf-8", "replace") for x in parts]
        found = self.model.encode(" ".join(text), add_special_tokens=False)
        starts = np.cumsum([0] + [len(x) + 1 for x in text])
        at = np.fromiter((x for x, _ in found.offsets), np.int64, len(found.ids))
        cuts = (4 * np.searchsorted(at, starts)).tolist()
        ids = np.array(found.ids, "<u4").tobytes()
        self.stems.update(zip(parts, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))

    def encode(self, words: list[bytes]) -> bytes:
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The words that this process has learned so far; later tasks go on with them."""
    return WordTokens(path)


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold each of ``lengths`` tokens once.

    Every sequence but the last is exactly as long as one of ``tiers``.
    """
    top, out, pool = tiers[-1], [], []
    for doc, n in enumerate(lengths):
        out += [[(doc, at, top)] for at in range(0, n - top + 1, top)]
        if n % top:
            pool.append((n % top, doc, n - n % top))
    pool.sort()
    while pool:
        n, doc, at = pool.pop()
        gap = next(t for t in tiers if t >= n) - n
        row = [(doc, at, n)]
        while gap and pool:
            fits = bisect_right(pool, (gap, len(lengths), 0))
            n, doc, at = pool.pop(max(0, fits - 1))
            if n > gap:
                insort(pool, (n - gap, doc, at + gap))
                n = gap
            row.append((doc, at, n))
            gap -= n
        out.append(row)
    return out


def pack_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2,
                tiers: tuple[int, ...] = TIERS, group_tokens: int = 1 << 21, step_tokens: int = 1 << 16) -> DataFrame:
    """Pieces of documents with their place in a sequence.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``step``. Every document ends with ``end_id``;
    a null or empty text is that token alone. Rows that repeat an id are packed each for itself.
    A group's last sequence may end between two tiers. ``tokenizer`` is the path of a tokenizers file
    that every executor has; its vocabulary must not span white space. No row leaves its task, so nothing is shuffled.
    """
    end = int(end_id).to_bytes(4, "little")

    def write(ids: list, tokens: list[bytes], group: int) -> pa.RecordBatch:
        rows = pack([len(x) // 4 for x in tokens], tiers)
        rows.sort(key=lambda row: -sum(n for *_, n in row))
        steps = max(1, round(sum(map(len, tokens)) / 4 / step_tokens))
        cols: list[list] = [[] for _ in range(8)]
        for k, row in enumerate(rows):
            offset = 0
            for doc, at, n in row:
                values = ids[doc], at, n, tokens[doc][4 * at:4 * (at + n)], len(tokens[doc]) // 4, group + k, offset, group + k % steps
                for col, value in zip(cols, values):
                    col.append(value)
                offset += n
        kinds = [pa.binary() if k == 3 else pa.int64() for k in range(8)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, kinds)],
                                          ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "step"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, group = word_tokens(tokenizer), TaskContext.get().partitionId() << 40
        ids, tokens, size = [], [], 0
        for batch in slices(batches):
            words = [x.split() for x in texts(batch.column(1))]
            for doc, own in zip(batch.column(0).to_pylist(), words):
                known.learn(set(own))
                ids.append(doc)
                tokens.append(known.encode(own) + end)
                size += len(tokens[-1]) // 4
                if size >= group_tokens:
                    yield write(ids, tokens, group)
                    group += size
                    ids, tokens, size = [], [], 0
        if ids:
            yield write(ids, tokens, group)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of up to 4096 tokens, with a checksum in place of the ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (pack_tokens(documents(spark, root), path)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "step"))
