"""Document quality by attention over passages (multiple-instance learning).

Labels exist for documents only. Every passage is encoded; a gated attention,
learned from those labels, weighs the passages; their weighted mean is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import documents, slices, texts

PASSAGE_WORDS = 128
FEATURES = 260
SAMPLE_ROWS = 6000
#: Of a longer text in the sample, so many passages are learned from, at equal distances.
SAMPLE_PASSAGES = 64
THRESHOLD = 0.3

Model = dict[str, np.ndarray]


def passages(text: bytes) -> np.ndarray:
    """A row of features for each passage of 128 words: how often each byte value occurs, and how far words repeat."""
    words = text.split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), np.float32)
    for row, start in zip(rows, range(0, len(words), PASSAGE_WORDS)):
        own = words[start:start + PASSAGE_WORDS]
        joined = b" ".join(own)
        row[:256] = np.sqrt(np.bincount(np.frombuffer(joined, np.uint8), minlength=256) / len(joined))
        row[256:] = len(set(own)) / len(own), sum(map(bytes.__eq__, own, own[1:])) / len(own), len(own) / PASSAGE_WORDS, min(len(joined) / len(own) / 20, 5)
    return rows


def _forward(model: Model, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    counts = np.diff(np.append(starts, len(x)))
    h = np.tanh(x @ model["w"] + model["b"])
    v, u = np.tanh(h @ model["v"]), 1 / (1 + np.exp(-(h @ model["u"])))
    e = (v * u) @ model["a"]
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), counts))
    a = e / np.repeat(np.add.reduceat(e, starts), counts)
    z = np.add.reduceat(a[:, None] * h, starts)
    return {"h": h, "v": v, "u": u, "a": a, "z": z, "counts": counts, "score": 1 / (1 + np.exp(-np.clip(z @ model["c"] + model["d"], -30, 30)))}


def _gradients(model: Model, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> Model:
    f = _forward(model, x, starts)
    h, v, u, a, counts = (f[k] for k in ("h", "v", "u", "a", "counts"))
    ds = (f["score"] - y) / len(y)
    dz = np.repeat(ds, counts)[:, None] * model["c"]
    da = (dz * h).sum(1)
    de = a * (da - np.repeat(np.add.reduceat(a * da, starts), counts))
    dvu = de[:, None] * model["a"]
    dv, du = dvu * u * (1 - v * v), dvu * v * u * (1 - u)
    dh = (a[:, None] * dz + dv @ model["v"].T + du @ model["u"].T) * (1 - h * h)
    return {"w": x.T @ dh, "b": dh.sum(0), "v": h.T @ dv, "u": h.T @ du, "a": (v * u).T @ de, "c": f["z"].T @ ds, "d": ds.sum(keepdims=True)}


def train(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 32, steps: int = 2000, batch: int = 64, rate: float = 0.005, seed: int = 7) -> Model:
    """Fits encoder, attention and classifier together (Adam) to ``labels`` of 0 and 1, one for each bag of passages."""
    rng = np.random.default_rng(seed)
    shapes = {"w": (FEATURES, hidden), "b": (hidden,), "v": (hidden, 16), "u": (hidden, 16), "a": (16,), "c": (hidden,), "d": (1,)}
    model = {k: rng.normal(0, 0.5 / np.sqrt(s[0]) if k not in "bd" else 0, s).astype(np.float32) for k, s in shapes.items()}
    mean, square = ({k: np.zeros_like(x) for k, x in model.items()} for _ in range(2))
    order = np.zeros(0, int)
    for step in range(steps):
        if not len(order):
            order = rng.permutation(len(bags))
        own, order = order[:batch], order[batch:]
        starts = np.cumsum([0] + [len(bags[i]) for i in own[:-1]])
        for k, g in _gradients(model, np.concatenate([bags[i] for i in own]), starts, labels[own]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            model[k] -= rate * (1 - step / steps) * (mean[k] / (1 - 0.9 ** (step + 1))) / (np.sqrt(square[k] / (1 - 0.999 ** (step + 1))) + 1e-8)
    return model


def scores(model: Model, column: list[bytes]) -> np.ndarray:
    """The chance of label 1 for each text."""
    if not column:
        return np.zeros(0)
    bags = [passages(x) for x in column]
    return _forward(model, np.concatenate(bags), np.cumsum([0] + [len(x) for x in bags[:-1]]))["score"].astype(float)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learns from at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Null ids and labels are left out; of several labels for an id the smallest counts. Without
    any labelled document, or with labels of one kind only, every score is that kind's share (1/2 if there are none).
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("y"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [passages(x).astype(np.float16) for x in texts(batch.column(2))]
            found = [x if len(x) <= SAMPLE_PASSAGES else x[np.linspace(0, len(x) - 1, SAMPLE_PASSAGES).astype(int)] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([x.tobytes() for x in found])], ["id", "y", "x"])

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .groupBy("id", "y").agg(F.min("text").alias("text"))
            .select(F.col("id").cast("string"), F.col("y").cast("double"), "text").mapInArrow(encode, "id string, y double, x binary").toArrow().sort_by("id"))
    y = rows["y"].to_numpy().astype(np.float32)
    if len(set(y)) < 2:
        share = min(max(float(y.mean()) if len(y) else 0.5, 1e-6), 1 - 1e-6)
        model = train([np.zeros((1, FEATURES), np.float32)], np.zeros(1, np.float32), steps=0)
        return model | {"c": np.zeros_like(model["c"]), "d": np.full(1, np.log(share / (1 - share)), np.float32)}
    return train([np.frombuffer(x, np.float16).reshape(-1, FEATURES).astype(np.float32) for x in rows["x"].to_pylist()], y)


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) for every row; null and empty texts are one passage without words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(model, texts(batch.column(1))))], ["doc_id", "score"])

    ids = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col))
    return ids.mapInArrow(run, f"doc_id {ids.schema[0].dataType.simpleString()}, score double")


def good_documents(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(scores(model, texts(batch.column(text_col))) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels that may be learned from: one id in five, by its checksum, is held out."""
    return spark.read.parquet(f"{root}/labels.parquet").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labels that are not held out."""
    docs = documents(spark, root)
    found = score_documents(docs, fit(docs, training_labels(spark, root)))
    return found.select("doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
