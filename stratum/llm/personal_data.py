"""Personal data in texts: patterns with checks, and a skip-chain random field for mentions that they miss.

A number or address that a pattern finds once is often repeated in a shorter form.
Tokens are labelled by a conditional random field whose edges join neighbours in the text
and distant tokens that repeat or resemble each other; loopy message passing makes
their labels agree. Weights are learned from the patterns' own findings.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import documents, slices

KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS = 4000
ROUNDS = 10
SHAPES = 10

#: The part of an address after its name; possessive, so that long runs take linear time.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
HINT = re.compile(r"[0-9@]")
NOT_DIGIT = re.compile(r"[^0-9]+")
#: Groups of digits with up to three of the signs between them that numbers are written with.
RUN = re.compile(r"\(?[0-9]++(?:[ ().-]{1,3}+[0-9]++)*+")
GROUP = re.compile(r"[0-9]+")
COUNTRY = re.compile(r"\+[0-9]+[ .-]*")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def matches(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans (start, kind, end) that pass their kind's check, and the places of those that fail."""
    good, bad, low = [], [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > low and text[start - 1] in NAME_CHARS:
                start -= 1
            if start < m.start():
                good.append((start, 0, m.end()))
                low = m.end()
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        for m in pattern.finditer(text):
            own = m.group()
            if kind == 1:
                ok = all(len(x) <= 3 and int(x or 0) <= 255 for x in (p.lstrip("0") for p in own.split(".")))
            else:
                digits = NOT_DIGIT.sub("", own)
                ok = 14 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15
            if ok:
                good.append((m.start(), kind, m.end()))
            elif kind != 2 or len(digits) >= 14:
                bad.append(m.span())
    return sorted(good), bad


def key_of(token: str) -> str | None:
    """What a token shares with others that mean the same: the last seven digits, or the name of an address."""
    token = token.strip(".,;:!?()[]<>\"'").lower()
    name, at, _ = token.partition("@")
    if at or not token.isascii():
        return name if len(name) >= 6 and not name.isalpha() else token if at else None
    digits = NOT_DIGIT.sub("", token)
    if len(digits) >= 7 and 2 * len(digits) > len(token):
        return digits[-7:]
    return token if len(token) >= 6 and not token.isalpha() else None


def features(token: str) -> list[float]:
    """The shape of a token, without what the patterns test."""
    digits = sum(map(str.isdigit, token))
    return [1, "." in token, "-" in token, token[0] in "+(", digits == 0, 0 < digits < 7, 7 <= digits < 11, 11 <= digits < 14, digits >= 14, digits == len(token)]


def mentions(text: str, numbers: dict[str, int], good: list[Span], bad: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
    """Start, end and key of what looks like a number written in several groups, or like a phone number in one.

    ``numbers`` has the last seven digits of known numbers, and how many digits each has: a mention ends
    with the same seven and is no longer. Other runs of digits count if they are as long as
    phone numbers. Nothing counts that meets a span in ``good`` or holds all of a place in ``bad``.
    """
    out, at, reach = [], 0, 0
    failed = sorted((a + (text[a] == "+"), b) for a, b in bad)
    for m in RUN.finditer(text):
        while at < len(good) and good[at][0] < m.end():
            reach = max(reach, good[at][2])
            at += 1
        if reach > m.start():
            continue
        groups, own, some = [], "", False
        for g in GROUP.finditer(text, m.start(), m.end()):
            groups.append(g.span())
            own += g.group()
            most = numbers.get(own[-7:]) if len(own) >= 7 else None
            if most:
                first, size = len(groups), 0
                while first and (size < 7 or size + groups[first - 1][1] - groups[first - 1][0] <= most):
                    first -= 1
                    size += groups[first][1] - groups[first][0]
                start = groups[first][0]
                start -= start > m.start() and text[start - 1] == "("
                out.append((start, g.end(), own[-7:]))
                groups, own, some = [], "", True
        if not some and 10 <= len(own) <= 15:
            out.append((*m.span(), own[-7:]))
    after = [bisect_left(failed, (start, 0)) for start, _, _ in out]
    return [x for x, k in zip(out, after) if k == len(failed) or failed[k][1] > x[1]]


def field(text: str) -> tuple[list[Span], list[tuple[int, int, int, str]]]:
    """Checked spans of a text, and the nodes of its random field: start, end, label (-1: open, 0: none, else kind + 1) and key.

    Nodes are the tokens that share a key with some span or a token of it, and the ``mentions`` of numbers, which may have several
    tokens. All others can't get a label from afar.
    """
    if not HINT.search(text):
        return [], []
    good, bad = matches(text)
    told = {key_of(m.group()) for start, _, end in good for m in TOKEN.finditer(text, start, end)} - {None}
    nodes, fixed = [], sorted([(a, b, k + 1) for a, k, b in good] + [(a, b, 0) for a, b in bad])
    numbers: dict[str, int] = {}
    for start, kind, end in good:
        if kind >= 2:
            digits = NOT_DIGIT.sub("", text[start:end])
            if digits[-7:] not in told:
                nodes.append((start, end, kind + 1, digits[-7:]))
            numbers[digits[-7:]] = max(len(digits), numbers.get(digits[-7:], 0))
    # A mention within one token is that token.
    wide = [(a, b, key) for a, b, key in mentions(text, numbers, good, bad) if key not in told or TOKEN.match(text, a).end() < b]
    nodes += [(a, b, -1, key) for a, b, key in wide]
    told |= numbers.keys()
    at, reach, passed = 0, [], 0
    for m in TOKEN.finditer(text) if told else ():
        own = key_of(m.group()) if m.end() - m.start() >= 6 else None
        if own not in told:
            continue
        while passed < len(wide) and wide[passed][1] <= m.start():
            passed += 1
        if passed < len(wide) and wide[passed][0] < m.end():
            continue
        while at < len(fixed) and fixed[at][0] < m.end():
            reach.append(fixed[at])
            at += 1
        reach = [x for x in reach if x[1] > m.start()]
        nodes.append((m.start(), m.end(), max((x[2] for x in reach), default=-1), own))
    return good, sorted(nodes)


def links(nodes: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int]]:
    """Edges of a text's field: neighbouring nodes (0), and each node with the next of its key (1)."""
    out, last = [(i, i + 1, 0) for i in range(len(nodes) - 1) if nodes[i + 1][0] - nodes[i][1] <= 1], {}
    for i, (*_, key) in enumerate(nodes):
        if key in last:
            out.append((last[key], i, 1))
        last[key] = i
    return out


def beliefs(unary: np.ndarray, edges: np.ndarray, pair: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Label chances of all nodes after loopy message passing; ``edges`` has rows of node, node and type, ``pair`` log potentials by type."""
    if not len(edges):
        total = unary
    else:
        source, to = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
        way = np.concatenate([pair[edges[:, 2]], pair[edges[:, 2]].transpose(0, 2, 1)])
        back, sent = np.roll(np.arange(len(to)), len(edges)), np.zeros((len(to), unary.shape[1]))
        for _ in range(rounds):
            total = unary.copy()
            np.add.at(total, to, sent)
            new = np.logaddexp.reduce((total[source] - sent[back])[:, :, None] + way, axis=1)
            sent = 0.5 * sent + 0.5 * (new - np.logaddexp.reduce(new, axis=1)[:, None])
        total = unary.copy()
        np.add.at(total, to, sent)
    return np.exp(total - np.logaddexp.reduce(total, axis=1)[:, None])


def learn(docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Shape weights and edge potentials, from the patterns' findings in at most ``sample_rows`` texts, chosen by hash."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x, y, pairs = [], [], np.zeros((2, 5, 5))
            for text in batch.column(0).to_pylist():
                good, nodes = field(text or "")
                spans = [(a, b, k + 1) for a, k, b in good]
                for m in TOKEN.finditer(text or "") if good else ():
                    if HINT.search(m.group()):
                        x.append(features(m.group()))
                        y.append(next((k for a, b, k in spans if a < m.end() and m.start() < b), 0))
                # Without its country's prefix, a phone number shows the form that the pattern misses; other long numbers show what is none.
                for start, end, label in [(a, b, k) for a, b, k in spans if k == 4] + [(a, b, 0) for a, b, k, _ in nodes if good and k < 0 and " " in text[a:b]]:
                    if own := COUNTRY.sub("", text[start:end]):
                        x.append(features(own))
                        y.append(label)
                for i, j, kind in links(nodes):
                    if nodes[i][2] >= 0 and nodes[j][2] >= 0:
                        pairs[kind, nodes[i][2], nodes[j][2]] += 1
            shapes, counts = np.unique(np.column_stack([np.array(x, float).reshape(-1, SHAPES), y]), axis=0, return_counts=True)
            cells = np.flatnonzero(pairs)
            yield pa.RecordBatch.from_arrays([pa.array([*map(bytes, shapes), *[None] * len(cells)], pa.binary()), pa.array([None] * len(shapes) + cells.tolist(), pa.int32()),
                                              pa.array([*counts.tolist(), *pairs.ravel()[cells].tolist()], pa.float64())], ["shape", "cell", "n"])

    rows = docs.select(text_col).where(F.col(text_col).rlike("[0-9@]"))
    chosen = rows.select(F.xxhash64(text_col).alias("h")).distinct().orderBy("h").limit(sample_rows)
    found = rows.join(F.broadcast(chosen), F.xxhash64(text_col) == F.col("h"), "left_semi").dropDuplicates([text_col]).mapInArrow(run, "shape binary, cell int, n double")
    # A token's shape is a few yes-or-no answers, so however long the texts are, a few thousand counts come back.
    found = found.groupBy("shape", "cell").agg(F.sum("n").alias("n")).orderBy("shape", "cell").toArrow()
    shape, cell, n = found["shape"].to_pylist(), found["cell"].to_pylist(), found["n"].to_numpy()
    shapes, counts = np.frombuffer(b"".join(x for x in shape if x is not None)).reshape(-1, SHAPES + 1), n[[x is not None for x in shape]]
    pairs = np.zeros(50)
    pairs[[x for x in cell if x is not None]] = n[[x is not None for x in cell]]
    weights, share = np.zeros((SHAPES, 5)), counts / max(1, counts.sum())
    for _ in range(500):
        chance = beliefs(shapes[:, :SHAPES] @ weights, np.zeros((0, 3), int), np.zeros((0, 5, 5)))
        weights += 2 * shapes[:, :SHAPES].T @ (share[:, None] * (np.eye(5)[shapes[:, SHAPES].astype(int)] - chance)) - 1e-4 * weights
    # Before any count, tokens that share a key are taken to share their label a thousand times more often than not.
    both = pairs.reshape(2, 5, 5) + np.stack([np.ones((5, 5)), 0.02 + 20 * np.eye(5)])
    both = both + both.transpose(0, 2, 1)
    ends = both.sum(2) / both.sum((1, 2))[:, None]
    return weights, np.log(both / both.sum((1, 2))[:, None, None] / (ends[:, :, None] * ends[:, None]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Every row's ``doc_id`` and ``spans``: kind, start, end (code points, end exclusive) and whether a pattern found it (``base``).

    Spans are in order of start, then of kind. A null text is empty and has none. What fails
    a pattern's check never gets a label from the field. Rows that repeat an id are read each for itself.
    """
    weights, pair = learn(docs, text_col, sample_rows)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, edges, unary, where = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                good, nodes = field(text or "")
                found.append([(start, k, end, True) for start, k, end in good])
                if all(n[2] >= 0 for n in nodes):
                    continue
                edges += [(i + len(where), j + len(where), t) for i, j, t in links(nodes)]
                for start, end, label, _ in nodes:
                    unary.append(np.array(features(text[start:end]), float) @ weights if label < 0 else np.where(np.arange(5) == label, 0.0, -30.0))
                    where.append((row, start, end, label))
            if where:
                chance = beliefs(np.array(unary), np.array(edges, int).reshape(-1, 3), pair)
                for (row, start, end, label), best in zip(where, chance.argmax(1).tolist()):
                    if label < 0 < best:
                        found[row].append((start, best - 1, end, False))
            spans = [[{"kind": KINDS[k], "start": a, "end": b, "base": base} for a, k, b, base in sorted(x)] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    ids = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col))
    return ids.mapInArrow(run, f"doc_id {ids.schema[0].dataType.simpleString()}, spans array<struct<kind:string,start:bigint,end:bigint,base:boolean>>")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and a checksum of what the patterns find, and all spans."""
    base = F.filter("spans", lambda s: s["base"])
    counts = [_count(base, kind).alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(documents(spark, root)).select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
