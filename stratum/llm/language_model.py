"""Language-model scores by online logistic mixing of context predictors.

A text is coded as a series of binary decisions: is a word the one that followed
the same two words before; does it occur earlier in the text; and, if new, which
frequency class is it in, and which part of that class. Several contexts predict each bit: what kinds of
words came before, and, hashed into tables of fixed size, the last word and the last two words themselves. A gate picks the
weights that combine them; weights and a correction table adapt as the text goes on.
Word counts and context statistics come from all training documents. What followed two words
before is looked up in the text so far and in the training document that shares most
word pairs with it, so that known passages are foreseen.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import documents, saved, slices, texts
from stratum.session import run_dir

CLASSES = 32
#: The words of a class are dealt to so many parts by their hash.
PARTS = 16
#: Contexts of kinds of words, then those of the last word and the last two.
CONTEXTS = 6
#: The weight that each context starts with. The last ones know little of rare words, and then say nothing.
WEIGHTS = np.array([0.25, 0.25, 0.25, 0.25, 0.1, 0.1])
GATES = 4
SLOTS = 1 << 19
#: So many slots of a table travel together.
PAGE = 1 << 13
HEAD_WORDS = 1 << 19
#: So many numbers of texts are sent to every executor at most (32 MB); more are joined by a shuffle.
MOST_BROADCAST = 1 << 22
BLOCK = 256
END = b""
NONE, FIRST = np.zeros(0, np.int64), np.zeros(1, np.int64)


def _word_hashes(words: Collection[bytes]) -> np.ndarray:
    """Signed 64-bit hashes; the end of a text is the empty word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def frequency_class(counts: np.ndarray) -> np.ndarray:
    """0 for unknown words, else 1 and the binary logarithm of the count, 31 at most."""
    return np.where(counts > 0, np.minimum(np.frexp(counts)[1], CLASSES - 1), 0)


def tokenised(own: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of texts in a row as places in their common vocabulary, where each text starts, and the hashes of that vocabulary."""
    words: list[bytes] = []
    starts = []
    for text in own:
        starts.append(len(words))
        words += text.lower().split()
        words.append(END)
    seen: dict[bytes, int] = defaultdict(count().__next__)
    places = np.fromiter(map(seen.__getitem__, words), np.int64, len(words))
    return places, np.array(starts, np.int64), _word_hashes(seen)


def _owners(starts: np.ndarray, n: int) -> np.ndarray:
    """The number of the text that each of ``n`` tokens belongs to."""
    return np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` over all rows of ``text``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            places, _, hashes = tokenised(texts(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.bincount(places, minlength=len(hashes)))], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of each two words in a row."""
    words = words.view(np.uint64)
    key = (words[:-1] ^ words[:-1] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    return ((key ^ key >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


def _lists(values: np.ndarray, owners: np.ndarray, n: int) -> pa.Array:
    """A list for each of ``n`` texts of the values that belong to it; ``owners`` ascend."""
    return pa.ListArray.from_arrays(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32), pa.array(values))


def passage_marks(places: np.ndarray, starts: np.ndarray, hashes: np.ndarray, one_in: int = 16) -> pa.Array:
    """For each of several tokenised texts, the distinct word pairs that stand for it: one in ``one_in``, chosen by its hash."""
    pairs, at = _pairs(hashes[places]), _owners(starts, len(places))
    chosen = np.flatnonzero((pairs % one_in == 0) & (at[1:] == at[:-1]))
    at, pairs = at[chosen], pairs[chosen]
    order = np.lexsort((pairs, at))
    at, pairs = at[order], pairs[order]
    new = np.append(True, (at[1:] != at[:-1]) | (pairs[1:] != pairs[:-1]))[:len(at)]
    return _lists(pairs[new], at[new], len(starts))


def references(rows: DataFrame, folder: str, least: int = 3) -> DataFrame:
    """For each ``row`` that shares passages with another training text: the training row ``source`` that shares most word pairs.

    ``rows`` hold their ``pairs`` as ``passage_marks`` gives them, or else the ``text`` to take them from. Chance alone rarely makes
    ``least`` of them agree. Of all training texts with a pair, the two with the smallest and
    the largest number are candidates, so that a text always finds another than itself and no group of texts is paired up.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], passage_marks(*tokenised(texts(batch.column(2))))], ["row", "held_out", "pairs"])

    if "pairs" not in rows.columns:
        rows = saved(rows.select("row", "held_out", "text").mapInArrow(run, "row long, held_out boolean, pairs array<long>"), f"{folder}/pairs")
    marks = rows.select("row", "held_out", F.explode("pairs").alias("pair"))
    known = marks.where("not held_out").groupBy("pair").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    # A pair in one text only is of no use to others, nor to itself.
    shared = marks.join(known, "pair").select("row", F.when(F.col("row") != F.col("first"), F.col("first")).when(F.col("row") != F.col("last"), F.col("last")).alias("source"))
    votes = shared.where("source is not null").groupBy("row", "source").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    return saved(votes.groupBy("row").agg(F.max(F.struct("n", "source"))["source"].alias("source")), f"{folder}/sources")


class Head:
    """The most frequent words and their counts, a table of bounded size that every task holds. A word's number is its rank."""

    def __init__(self, counts: DataFrame, most: int):
        rows = counts.orderBy(F.desc("n"), "word").limit(most).toArrow()
        self.words, self.counts = rows["word"].to_numpy(), rows["n"].to_numpy()
        self.order = np.argsort(self.words).astype(np.int32)
        self.ordered = self.words[self.order]

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, -1 where it is not in the table."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.ordered, words), len(self.words) - 1)
        return np.where(self.ordered[at] == words, self.order[at], -1)


def _of_words(numbers: np.ndarray, frequent: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """What holds for each word, from the table of frequent words and, for the numbers after it, that of rare ones."""
    out, few = np.empty(len(numbers), frequent.dtype), numbers >= len(frequent)
    out[~few], out[few] = frequent[numbers[~few]], rare[numbers[few] - len(frequent)]
    return out


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The values of each text as bytes; ``ends`` begins with 0."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _planes(text: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Where the four bytes of each number stand: all low bytes of a text, then the next, since most of the high ones are zero and are packed well."""
    low = np.arange(len(text)) + (3 * (np.cumsum(size) - size))[text]
    return [low + k * size[text] for k in range(4)]


def numbered(own: list[bytes], head: Head) -> tuple[pa.Array, pa.Array, pa.Array]:
    """For each text: its tokens as numbers, the hashes of its rare words, and its passage marks.

    Rare words have the numbers after those of ``head``, in the order of their hashes, so that equal texts are numbered alike.
    """
    places, starts, hashes = tokenised(own)
    text, numbers = _owners(starts, len(places)), head.numbers(hashes)
    few = np.flatnonzero(numbers < 0)
    few = few[np.argsort(hashes[few])]
    rank = np.zeros(len(hashes), np.int64)
    rank[few] = np.arange(len(few))
    tokens = numbers[places]
    at = np.flatnonzero(tokens < 0)
    words, which = np.unique(text[at] * len(hashes) + rank[places[at]], return_inverse=True)
    owner, word = np.divmod(words, len(hashes))
    tokens[at] = len(head.words) + which - np.searchsorted(owner, text[at])
    size, data = np.diff(np.append(starts, len(places))), np.empty(4 * len(places), np.uint8)
    for k, plane in enumerate(_planes(text, size)):
        data[plane] = tokens >> 8 * k & 255
    return _binaries(data, 4 * np.append(starts, len(places))), _lists(hashes[few[word]], owner, len(own)), passage_marks(places, starts, hashes)


def numbers_of(tokens: pa.Array, rare: pa.Array, frequent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Reads ``numbered`` texts in a row: all numbers, each text's size, the hashes of rare words, and where those of each text start.

    Here, rare words are numbered by their place among all those hashes. A null text has no tokens.
    """
    size = pc.fill_null(pc.binary_length(tokens), 0).to_numpy() // 4
    few = pc.fill_null(pc.list_value_length(rare), 0).to_numpy()
    text, first = np.repeat(np.arange(len(size)), size), np.cumsum(few) - few
    data = np.frombuffer(b"".join(tokens.drop_null().to_pylist()), np.uint8)
    numbers = np.zeros(len(text), np.int64)
    for k, plane in enumerate(_planes(text, size)):
        numbers |= data[plane].astype(np.int64) << 8 * k
    return np.where(numbers >= frequent, numbers + first[text], numbers), size, rare.flatten().to_numpy(), first


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 0 or more in order, and the place of each; equal ones stay in order."""
    shift = len(keys).bit_length()
    if len(keys) and int(keys.max()) < 1 << 62 - shift:  # one sort of plain numbers is several times faster
        both = np.sort(keys << shift | np.arange(len(keys)))
        return both >> shift, both & (1 << shift) - 1
    order = np.argsort(keys, kind="stable")
    return keys[order], order


def _earlier(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, how often its key occurred before and where it did last (-1: never)."""
    n, (key, order) = len(keys), _sorted(keys)
    at = np.arange(n)
    new = np.ones(n, bool)
    new[1:] = key[1:] != key[:-1]
    count, last = np.empty(n, np.int64), np.empty(n, np.int64)
    count[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    last[order] = np.where(new, -1, np.roll(order, 1))
    return count, last


def symbols(places: np.ndarray, mass: np.ndarray, *tables: np.ndarray, known: np.ndarray = NONE, starts: np.ndarray = FIRST, known_starts: np.ndarray = FIRST,
            parts: np.ndarray | int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each table of counts, one byte a token (class, 32: occurred before, 64: a guess failed, 128: a guess held), and for each text log10 of what no bit predicts.

    Texts in a row begin at ``starts``; no two of them share a number. A table holds each distinct token's training count, ``parts`` its part of the
    class (from 1; 0: classes are not divided), ``mass`` the training tokens of each class, part by part. ``known`` holds texts to
    guess from besides the text itself, in the same numbers.
    """
    before, _ = _earlier(places)
    both = np.concatenate([known, places])
    ends = np.concatenate([known_starts[:len(known)], starts + len(known)])
    follows = np.ones(len(both), bool)  # whether two tokens of the same text come before
    follows[ends] = False
    follows[np.minimum(ends + 1, len(both) - 1)] = False
    at, guess = np.flatnonzero(follows), np.full(len(both), -1)
    _, last = _earlier(both[at - 2] * (int(both.max()) + 1) + both[at - 1])
    guess[at] = np.where(last >= 0, both[at[last]], -1) if len(at) else -1
    guess = guess[len(known):]
    held, again = guess == places, before > 0
    marks = 32 * again + 64 * ((guess >= 0) & ~held) + 128 * held
    cached = before / np.maximum(np.arange(len(places)) - starts[_owners(starts, len(places))], 1)
    out = []
    for counts in tables:
        kind = frequency_class(counts)
        share = np.where(kind > 0, counts / np.maximum(mass[kind + CLASSES * parts], 1), 1)[places]
        rest = np.log10(np.where(held, 1, np.minimum(np.where(again, cached, share), 1)))
        out.append(((kind[places] + marks).astype(np.uint8), np.add.reduceat(rest, starts)))
    return out


def _bits_of(code: int) -> list[tuple[int, int]]:
    """The decisions behind a token's byte and, above it, its part: each as its bit and its node.

    They are the guess, whether it occurred before, the five bits of the class by the path to each, and those of the part of a known word's class.
    """
    kind, again, held, part = code & 31, code >> 5 & 1, code >> 7 & 1, code >> 8
    guess = [(held, 0)] if code & 192 else []
    if held:
        return guess
    path = [] if again else [(kind >> level & 1, 2 + ((kind | 32) >> level + 1)) for level in range(4, -1, -1)]
    if part and kind and not again:
        path += [(part - 1 >> level & 1, PARTS * (kind + 3) + (part - 1 + PARTS >> level + 1)) for level in range(PARTS.bit_length() - 2, -1, -1)]
    return [*guess, (again, 1), *path]


CODES = [_bits_of(code) for code in range(256 * (PARTS + 1))]
LENGTHS = np.array([len(x) for x in CODES])
FIRSTS = np.cumsum(LENGTHS) - LENGTHS
BITS, NODES = np.array([x for code in CODES for x in code], np.int32).T.copy()
GATE = np.select([NODES < 2, NODES < 64], [NODES, 2], 3)


def runs(coded: Iterable[bytes], tokens: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The codes of several texts in a row, and where each text starts; no more than ``tokens`` at a time unless one text is longer."""
    own, size = [], 0
    for text in coded:
        if own and size + len(text) > tokens:
            yield np.frombuffer(b"".join(own), np.uint8), np.cumsum([0, *map(len, own[:-1])])
            own, size = [], 0
        own.append(text)
        size += len(text)
    if own:
        yield np.frombuffer(b"".join(own), np.uint8), np.cumsum([0, *map(len, own[:-1])])


def decisions(coded: np.ndarray, starts: np.ndarray, words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bits of texts in a row, their gates, their slots in each context table, and the number of each bit's text.

    ``words`` holds 16 bits of each token's hash; without them all words are alike.
    """
    n = len(coded)
    text = _owners(starts, n)
    held, repeated = coded >= 128, (coded & 160) > 0
    state = np.where(held, 11, np.where(repeated, 10, (coded & 31) // 4)).astype(np.int32)

    def before(values: np.ndarray, none: int) -> np.ndarray:
        out = np.append(values.dtype.type(none), values[:-1])
        out[starts] = none
        return out

    one = before(state, 12)
    two = before(one, 12)
    so_far, earlier = np.arange(1, n + 1) - starts[text], np.cumsum(repeated) - repeated
    recent = (8 * (earlier - earlier[starts][text]) // so_far) * 16 + np.minimum(np.frexp(so_far)[1], 15)
    own = np.zeros(n, np.uint32) if words is None else words.astype(np.uint32)
    last = before(own + np.uint32(1), 0) * np.uint32(0x9E3779B1)
    pair = (last ^ last >> np.uint32(15)) + before(last, 0) * np.uint32(0x85EBCA6B)
    code = coded if words is None else coded + 256 * (1 + (words.astype(np.int32) * PARTS >> 16))
    length = LENGTHS[code]
    at = np.arange(length.sum()) + np.repeat(FIRSTS[code] - np.cumsum(length) + length, length)
    nodes, slots = NODES[at], np.empty((CONTEXTS, len(at)), np.int32)
    # Contexts of kinds have a slot for each node; those of words are hashed to where theirs begin.
    for k, context in enumerate((np.zeros(n, np.int32), one * 1024, (16 * one + two) * 1024, recent.astype(np.int32) * 1024, last >> np.uint32(13), pair * np.uint32(0xC2B2AE35) >> np.uint32(13))):
        slots[k] = (np.repeat(context.astype(np.int32), length) + nodes & SLOTS - 1) + k * SLOTS
    return BITS[at], GATE[at], slots, np.repeat(text, length)


def mixed_bits(coded: np.ndarray, starts: np.ndarray, stretched: np.ndarray, words: np.ndarray | None = None, rate: float = 0.02) -> np.ndarray:
    """log10 of the chance of all bits of each text in a row of texts.

    Weights and corrections start anew with every text and learn block by block; the same block of all texts is handled at once.
    """
    bits, gates, slots, text = decisions(coded, starts, words)
    n, kind = len(starts), stretched.dtype
    block = (np.arange(len(bits)) - np.searchsorted(text, np.arange(n))[text]) // BLOCK
    # Block by block, the bits of one text and gate stand together and share their weights.
    group, order = _sorted((block * n + text) * GATES + gates)
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    size, (turn, owner) = np.diff(np.append(first, len(group))), np.divmod(group[first], n * GATES)
    inputs, sign = np.stack([stretched.take(own.take(order)) for own in slots]), (2 * bits.take(order) - 1).astype(kind)
    weights, fix, odds = np.repeat((1.1 * WEIGHTS[:, None]).astype(kind), GATES * n, 1), np.zeros(16 * GATES * n, kind), np.empty(len(bits), kind)
    bounds = np.append(np.flatnonzero(np.append(True, turn[1:] != turn[:-1])), len(turn))
    for a, b in zip(bounds, bounds[1:]):
        gate, sizes, start = owner[a:b], size[a:b], first[a]
        own = slice(start, start + sizes.sum())
        x = inputs[:, own]
        mixed = (np.repeat(weights[:, gate], sizes, 1) * x).sum(0)
        cell = np.repeat(16 * gate, sizes) + np.clip(mixed + 8, 0, 15).astype(np.int64)
        odds[own] = sign[own] * np.clip(mixed + fix[cell], -12, 12)
        error = sign[own] / (1 + np.exp(odds[own]))
        weights[:, gate] += rate * np.add.reduceat(x * error, first[a:b] - start, 1) / np.sqrt(sizes).astype(kind)
        fix += np.bincount(cell, error, len(fix)) / (np.bincount(cell, minlength=len(fix)) + 20)
    return np.bincount(text.take(order), -np.log1p(np.exp(-odds)) / kind.type(np.log(10)), n)


def coded_runs(codes: pa.Array, words: pa.Array, tokens: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Codes and starts as ``runs`` gives them, and 16 bits of each token's hash."""
    hashes, at = np.frombuffer(b"".join(words.to_pylist()), "<u2"), 0
    for coded, starts in runs(codes.to_pylist(), tokens):
        yield coded, starts, hashes[at:at + len(coded)]
        at += len(coded)


def context_table(coded: DataFrame) -> np.ndarray:
    """The log odds of a 1 in each context slot, over the ``learn`` column of all training documents.

    Every task counts in a table of fixed size; the pages of these tables are added up.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((CONTEXTS, 2 * SLOTS), np.int32)
        for batch in slices(batches, 1024):
            for codes, starts, words in coded_runs(*batch.columns, 1 << 18):
                bits, _, slots, _ = decisions(codes, starts, words)
                for k, own in enumerate(slots):
                    counts[k] += np.bincount(2 * (own - k * SLOTS) + bits, minlength=2 * SLOTS)
        pages = counts.reshape(-1, 2 * PAGE)
        for page in np.flatnonzero(pages.any(1)):
            # All low bytes, then the next: most of the high ones are zero and are packed well.
            planes = pages[page].astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([page], pa.int64()), pa.array([planes], pa.binary())], ["page", "counts"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(2 * PAGE, np.int64))
        for batch in batches:
            for page, planes in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[page] += np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<i4")[:, 0]
        for page, n in sums.items():
            odds = np.log((n[1::2] + 0.4) / (n[::2] + 0.4)).astype("<f4").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([page], pa.int64()), pa.array([odds], pa.binary())], ["page", "odds"])

    pages = coded.where("learn is not null").select("learn", "hashes").mapInArrow(run, "page long, counts binary").repartition("page").mapInArrow(add, "page long, odds binary")
    table = np.zeros((CONTEXTS * SLOTS // PAGE, PAGE), np.float32)
    for row in pages.collect():
        table[row.page] = np.frombuffer(row.odds, "<f4")
    return table.ravel()


def score_texts(docs: DataFrame, folder: str, held_out: Callable[[Column], Column], id_col: str = "doc_id", text_col: str = "text",
                head_words: int = HEAD_WORDS) -> DataFrame:
    """log10 probabilities of every text, learned from the rows whose id is not ``held_out``.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (smoothed word frequencies),
    ``score`` (the mixed model) and ``bits_per_byte``. ASCII letters are compared in lower case. Both scores
    treat all words that training lacks as one. No text is guessed from itself as a training text. A null or empty text is its end
    alone. A null id is never held out. Rows that repeat an id and a text score alike. ``folder`` takes the intermediate tables.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    # Rows with the same number have the same text.
    rows = docs.select(F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).alias("row"), F.col(id_col).alias("doc_id"),
                       F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    counts = saved(word_counts(rows.where("not held_out")), f"{folder}/words")
    kind = F.least(F.lit(CLASSES - 1), F.length(F.bin("n"))) + CLASSES * (1 + F.shiftrightunsigned("word", 64 - (PARTS.bit_length() - 1)))
    of_class = {r.kind: (r.n, r.words) for r in counts.groupBy(kind.alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    mass = np.array([of_class.get(k, (0, 0))[0] for k in range(CLASSES * (PARTS + 1))], float)
    train_tokens, vocabulary = int(mass.sum()), sum(w for _, w in of_class.values())
    head = Head(counts, head_words)

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = texts(batch.column(3))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(map(len, own), pa.int64()), *numbered(own, head)],
                                             ["row", "doc_id", "held_out", "n_bytes", "tokens", "rare", "pairs"])

    # From here on, numbers stand for the words: they are half as long, and no text is taken apart again.
    numbered_rows = saved(rows.mapInArrow(number, f"row long, doc_id {id_type}, held_out boolean, n_bytes long, tokens binary, rare array<long>, pairs array<long>"),
                        f"{folder}/numbered", compression="zstd")
    # Rare words are looked up by a join; the frequent ones are in every task already.
    looked_up = (numbered_rows.select("row", F.posexplode("rare").alias("at", "word"))
                 .join(counts, "word").groupBy("row").agg(F.collect_set(F.struct("at", "n")).alias("seen"))
                 .select("row", F.col("seen.at").alias("at"), F.col("seen.n").alias("counts")))

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, frequent = batch.num_rows, len(head.words)
            both = [pa.concat_arrays([batch.column(k), batch.column(k + 2)]) for k in (3, 4)]
            places, sizes, rare, first = numbers_of(*both, frequent)
            rare, which = np.unique(rare, return_inverse=True)
            few = np.flatnonzero(places >= frequent)
            places[few] = frequent + which[places[few] - frequent]
            seen, text = np.zeros(len(rare), np.int64), np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(batch.column(7)), 0))
            seen[which[first[text] + batch.column(7).flatten().to_numpy()]] = batch.column(8).flatten().to_numpy()
            # Every text and its source have numbers of their own for their words.
            key, order = _sorted(np.repeat(np.arange(2 * n) % n, sizes) * (frequent + len(rare)) + places)
            new = np.append(True, key[1:] != key[:-1])
            word, numbers = key[new] % (frequent + len(rare)), np.empty(len(key), np.int64)
            numbers[order] = np.cumsum(new) - 1
            ends = np.append(0, np.cumsum(sizes[:n]))
            starts, size = ends[:-1], int(ends[-1])
            places, known, known_starts = numbers[:size], numbers[size:], (np.cumsum(sizes[n:]) - sizes[n:])[sizes[n:] > 0]
            ns, top = _of_words(word, head.counts, seen), _of_words(word, head.words, rare).view(np.uint64) >> np.uint64(48)
            base = np.log10((ns + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))[places]
            # To learn what new texts are like, a training text is also coded as if the counts lacked it.
            (coded, rest), (learn, _) = symbols(places, mass, ns, np.maximum(ns - np.bincount(places, minlength=len(ns)), 0), known=known, starts=starts,
                                                known_starts=known_starts, parts=1 + (top.astype(np.int64) * PARTS >> 16))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(ends)), pa.array(np.add.reduceat((ns > 0)[places].astype(np.int64), starts)),
                                              batch.column(2), pa.array(np.add.reduceat(base, starts)), pa.array(rest), _binaries(coded, ends),
                                              pc.if_else(batch.column(1), None, _binaries(learn, ends)), _binaries(top.astype("<u2")[places], ends)],
                                             ["doc_id", "held_out", "n_tokens", "n_known", "n_bytes", "base_score", "rest", "coded", "learn", "hashes"])

    # Each text travels once, to what was looked up for it, and once to each text that is guessed from it.
    found = references(numbered_rows, folder)
    found = F.broadcast(found) if found.count() <= MOST_BROADCAST else found
    sources = (numbered_rows.where("not held_out").select(F.col("row").alias("source"), F.col("tokens").alias("source_tokens"), F.col("rare").alias("source_rare"))
               .join(found, "source").drop("source").dropDuplicates(["row"]))
    joined = (numbered_rows.join(looked_up, "row", "left").join(sources, "row", "left")
              .select("doc_id", "held_out", "n_bytes", "tokens", "rare", "source_tokens", "source_rare", "at", "counts"))
    coded = saved(joined.mapInArrow(code, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, n_bytes long, base_score double, rest double, coded binary, learn binary, hashes binary"),
                  f"{folder}/coded", compression="zstd")
    stretched = context_table(coded)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.concatenate([mixed_bits(codes, starts, stretched, words) for codes, starts, words in coded_runs(batch.column(7), batch.column(8), 1 << 17)])
            total = batch.column(6).to_numpy() + bits
            per_byte = -total * np.log2(10) / np.maximum(batch.column(4).to_numpy(), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(np.full(len(total), train_tokens)), batch.column(5), pa.array(total), pa.array(per_byte)],
                                             ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    return coded.drop("learn").mapInArrow(score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability; one id in five, by its checksum, is held out of training."""
    return score_texts(documents(spark, root), run_dir(spark, "language_model"), lambda i: F.crc32(i.cast("string")) % 5 == 1)
