"""Aligning the tokens that two tokenizers make of the same text.

Both sides cover the same bytes. Wherever a token of each ends at the same byte, a group
ends; most groups hold one token of each side. The aligner therefore walks along a
diagonal of the two lists of end offsets and skips runs that agree in growing leaps.
Where they part, it moves the side that is behind until both meet, and goes on with the new shift.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import documents, saved, slices
from stratum.session import run_dir

TOKENS = "doc_id long, a binary, b binary, inner_a binary, inner_b binary"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
#: Text is cut before white space that follows a word, where neither vocabulary joins tokens.
#: Some pieces join a carriage return to the characters before it.
WORD = re.compile(r"\s*\S+(?:\r\s*\S*)*|\s+")


def inner_tokens(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """The tokens of each side that don't end a group, by index; ``a`` and ``b`` are ascending end offsets (int64) with the same last one."""
    inner_a, inner_b, i, shift = [], [], 0, 0
    ends_a, ends_b, raw_a, raw_b, size = memoryview(a), memoryview(b), a.tobytes(), b.tobytes(), 8
    while i < len(a):
        at, other, leap = size * i, size * (i + shift), 4 * size
        while at < len(raw_a) and raw_a[at:at + leap] == raw_b[other:other + leap]:
            at, other, leap = at + leap, other + leap, 2 * leap
        while leap > size:
            leap //= 2
            if raw_a[at:at + leap] == raw_b[other:other + leap]:
                at, other = at + leap, other + leap
        i = at // size
        if i >= len(a):
            break
        j = i + shift
        x, y = ends_a[i], ends_b[j]
        while x != y:
            if x < y:
                inner_a.append(i)
                i += 1
                x = ends_a[i]
            else:
                inner_b.append(j)
                j += 1
                y = ends_b[j]
        shift = j - i
    return inner_a, inner_b


def _byte_level() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones as they are, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [x for x in range(256) if x not in shown]
    return {x: x for x in shown} | {0x100 + k: x for k, x in enumerate(rest)}


class ByteTokens:
    """A byte-level vocabulary whose ids follow the order of its merges; special tokens in a text are plain text."""

    #: What such vocabularies never join: contractions, letters, digits and other signs, each with a space before it, and white space.
    PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        model, to_byte = Tokenizer.from_file(path), _byte_level()
        special = {k for k, token in model.get_added_tokens_decoder().items() if token.special}
        self.bytes = [b"" if k in special else bytes(to_byte[ord(c)] for c in model.id_to_token(k)) for k in range(model.get_vocab_size())]
        self.sizes = np.array(list(map(len, self.bytes)))
        self.model = Encoding("own", pat_str=self.PARTS, mergeable_ranks={x: k for k, x in enumerate(self.bytes) if k not in special}, special_tokens={})

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of ``words`` in a row, and how many come before the end of each; words are cut where no token can span."""
        ids = np.array(self.model.encode_ordinary("".join(words)), "<u4")
        return ids, np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) for w in words]), "right")


class PieceTokens:
    """A sentencepiece vocabulary that puts a space before each text and falls back to single bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(self.model.id_to_piece(k)) for k in range(self.model.get_piece_size())]
        self.sizes = np.array(list(map(len, self.bytes)))

    @staticmethod
    def _bytes(piece: str) -> bytes:
        return bytes.fromhex(piece[3:5]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As above; the space that the model adds stands for the word's own, or goes with a letter put before the word."""
        own = [w[0] == " " < w for w in words]
        found = self.model.encode([w[1:] if has else "a" + w for w, has in zip(words, own)], num_threads=1)
        found = [ids if has else ids[1:] for ids, has in zip(found, own)]
        return np.fromiter(chain.from_iterable(found), "<u4"), np.cumsum(list(map(len, found)))


class WordPairs(dict):
    """For words with the white space before them: the ids of both vocabularies as little-endian bytes, or None where either loses a byte."""

    def __init__(self, a: ByteTokens, b: PieceTokens, most: int = 600_000):
        super().__init__()
        self.a, self.b, self.most = a, b, most

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > self.most:
            self.clear()
            new = list(words)
        # White space that ends a text would join the word after it.
        for part in ([w for w in new if not w[-1].isspace()], *([w] for w in new if w[-1].isspace())):
            if part:
                self._add(part)

    def _add(self, words: list[str]) -> None:
        sides, spelt = [], "".join(words).encode()
        for side in (self.a, self.b):
            ids, cuts = side.encode(words)
            if b"".join([side.bytes[k] for k in ids.tolist()]) != spelt:
                if len(words) == 1:
                    self[words[0]] = None
                else:
                    for half in (words[:len(words) // 2], words[len(words) // 2:]):
                        self._add(half)
                return
            raw, cuts = ids.tobytes(), (4 * cuts).tolist()
            sides.append([raw[x:y] for x, y in zip([0, *cuts], cuts)])
        self.update(zip(words, zip(*sides)))

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text; none if it is null or empty, or if a vocabulary can't spell it."""
        words = [WORD.findall(" " + text) if text else [] for text in texts]
        self.learn(set().union(*words))
        for own in words:
            pairs = [self[w] for w in own]
            if None in pairs:
                pairs = []
            yield np.frombuffer(b"".join([a for a, _ in pairs]), "<u4"), np.frombuffer(b"".join([b for _, b in pairs]), "<u4")


def align(docs: DataFrame, byte_path: str, piece_path: str, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: how the tokens of a byte-level vocabulary (A) and a sentencepiece one (B) correspond.

    ``groups`` lists each group's A and B ids as ``a1,a2|b1;a3|b2,b3``. A link is a pair of tokens that end
    together; its count is how often all texts link these two ids. ``n_best`` counts links that no other
    link of their B id outnumbers, ``count_sum`` adds up the counts. A text that is null or empty, or that
    either vocabulary can't spell, has no tokens: zeros and an empty ``groups``. Ids may be null or repeat, as no
    row meets another; other columns play no part. ``folder`` takes the tokens between the passes, so
    texts are tokenised once. Executors need both files at the given paths.
    """
    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = WordPairs(ByteTokens(byte_path), PieceTokens(piece_path))
        small = ["<u2" if len(x.bytes) <= 1 << 16 else "<u4" for x in (pairs.a, pairs.b)]
        for batch in slices(batches):
            rows = []
            for a, b in pairs.encode(batch.column(1).to_pylist()):
                inner = inner_tokens(np.cumsum(pairs.a.sizes[a]), np.cumsum(pairs.b.sizes[b]))
                rows.append([a.astype(small[0]).tobytes(), b.astype(small[1]).tobytes(), *(np.array(x, "<u4").tobytes() for x in inner)])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.binary()) for x in zip(*rows))], ["doc_id", "a", "b", "inner_a", "inner_b"])

    def read(batch: pa.RecordBatch, sizes: list[int]) -> Iterator[tuple[np.ndarray, ...]]:
        """Ids of both sides, and whether each token ends its group."""
        small = ["<u2" if n <= 1 << 16 else "<u4" for n in sizes]
        for *ids, inner_a, inner_b in zip(*(c.to_pylist() for c in batch.columns[1:])):
            sides = [np.frombuffer(x, kind).astype(np.int64) for x, kind in zip(ids, small)]
            ends = [np.ones(len(x), bool) for x in sides]
            for flags, inner in zip(ends, (inner_a, inner_b)):
                flags[np.frombuffer(inner, "<u4")] = False
            yield *sides, *ends

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            links = [(a[ends_a] << 32) + b[ends_b] for a, b, ends_a, ends_b in read(batch, sizes)]
            found = pa.array(np.concatenate(links)).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["link", "n"])

    sides = ByteTokens(byte_path), PieceTokens(piece_path)
    sizes = [len(x.bytes) for x in sides]
    tokens = saved(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(tokenise, TOKENS), f"{folder}/tokens", compression="zstd")
    # Of two tokens that end together one ends with the other, so the vocabularies bound the number of pairs (under a million here).
    counts = tokens.mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).orderBy("link").toArrow()
    known = docs.sparkSession.sparkContext.broadcast(tuple(counts[c].to_numpy() for c in ("link", "n")))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n = known.value
        best = np.zeros(sizes[1], np.int64)
        np.maximum.at(best, links & 0xFFFFFFFF, n)
        # Each id as text twice: with what follows inside a group, and at its side's end.
        shown = np.array([f"{k}{mark}" for size, last in zip(sizes, "|;") for k in range(size) for mark in (",", last)], object)
        for batch in slices(batches, 64):
            rows = []
            for a, b, ends_a, ends_b in read(batch, sizes):
                group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
                order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
                text = "".join(shown[np.concatenate([2 * a + ends_a, 2 * (sizes[0] + b) + ends_b])[order]].tolist())
                own = n[np.searchsorted(links, (a[ends_a] << 32) + b[ends_b])]
                rows.append([len(a), len(b), int(ends_a.sum()), len(own), int((own == best[b[ends_b]]).sum()), int(own.sum()), text[:-1]])
            kinds = [pa.int64()] * 6 + [pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows), kinds)],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return tokens.mapInArrow(describe, ALIGNED)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How two public vocabularies cut every document, with a digest in place of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align(documents(spark, root), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), run_dir(spark, "alignment"))
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
