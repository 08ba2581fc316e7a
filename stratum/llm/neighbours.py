"""Nearest neighbours by robust-pruned directed graphs.

Distinct vectors are dealt to shards of bounded size. In each shard, greedy searches
propose neighbours for every vector; pruning with a relaxed distance keeps those
that point in different directions. Queries walk every shard's graph with a beam,
and the best of all shards are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.common import saved
from stratum.session import run_dir

#: Every query searches every shard, so these should be as large as an executor's memory allows.
SHARD_ROWS = 1 << 14
ENTRIES = 256
DEGREE = 24
BEAM = 64
RELAX = 1.2


def spread(vectors: np.ndarray, most: int = ENTRIES) -> np.ndarray:
    """Vectors that lie far apart: the one nearest the centre, then again and again the one farthest from all chosen ones.

    Groups of vectors that are well apart from each other get one each, as long as there are no more than ``most``.
    """
    chosen = [int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())]
    far = ((vectors - vectors[chosen[0]]) ** 2).sum(1)
    while len(chosen) < most and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
    return np.array(chosen)


def walk(vectors: np.ndarray, links: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors that greedy searches from the nearest ``entries`` meet, nearest first, with squared distances (-1 and inf: none)."""
    n, rows, first = len(queries), np.arange(len(queries)), min(8, beam, len(entries))
    ids, far = np.full((n, beam), -1), np.full((n, beam), np.inf, queries.dtype)
    seen, done = np.zeros((n, len(vectors) + 1), bool), np.ones((n, beam), bool)
    place = vectors[entries]
    near = np.argpartition((place ** 2).sum(1) - 2 * queries @ place.T, first - 1, 1)[:, :first]
    ids[:, :first], done[:, :first], seen[:, -1] = entries[near], False, True
    seen[rows[:, None], ids[:, :first]] = True
    far[:, :first] = ((queries[:, None] - place[near]) ** 2).sum(2)
    while len(rows):
        at = np.where(done[rows], np.inf, far[rows]).argmin(1)
        going = ~done[rows, at]
        rows, at = rows[going], at[going]
        if not len(rows):
            break
        done[rows, at] = True
        near = links[ids[rows, at]]
        fresh = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        gap = vectors[near] - queries[rows][:, None]
        dist = np.where(fresh, np.einsum("nkd,nkd->nk", gap, gap), np.inf)
        all_far = np.concatenate([far[rows], dist], 1)
        order = np.argsort(all_far, 1, kind="stable")[:, :beam]
        far[rows] = np.take_along_axis(all_far, order, 1)
        ids[rows] = np.where(np.isinf(far[rows]), -1, np.take_along_axis(np.concatenate([ids[rows], near], 1), order, 1))
        done[rows] = np.take_along_axis(np.concatenate([done[rows], ~fresh], 1), order, 1)
    return ids, far


def prune(vectors: np.ndarray, nodes: np.ndarray, options: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` neighbours for each node: the nearest option, again and again, without those that it is much nearer to than the node."""
    options = np.sort(options, 1)
    options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
    options[options == nodes[:, None]] = -1
    own = vectors[options]
    gap = own - vectors[nodes][:, None]
    dist = np.where(options < 0, np.inf, np.einsum("nkd,nkd->nk", gap, gap))
    out, rows, left = np.full((len(nodes), degree), -1), np.arange(len(nodes)), dist.copy()
    for k in range(degree):
        best = left.argmin(1)
        ok = np.isfinite(left[rows, best])
        if not ok.any():
            break
        out[ok, k] = options[rows, best][ok]
        gap = own - own[rows, best][:, None]
        left[relax * relax * np.einsum("nkd,nkd->nk", gap, gap) <= dist] = np.inf
        left[rows, best] = np.inf
    return out


def build(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX, seed: int = 0, batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Links of every vector (-1: none), and the vectors where searches start, from which every other can be reached."""
    n, rng = len(vectors), np.random.default_rng(seed)
    links = np.full((n, 2 * degree), -1)
    links[:, :8] = rng.integers(0, n, (n, 8))
    entries = spread(vectors)
    order = rng.permutation(n)
    for at in range(0, n, batch):
        nodes = order[at:at + batch]
        found, _ = walk(vectors, links, entries, vectors[nodes], beam)
        links[nodes] = -1
        links[nodes, :degree] = prune(vectors, nodes, found, degree, relax)
        to, source = links[nodes].ravel(), np.repeat(nodes, links.shape[1])
        source, to = source[to >= 0], to[to >= 0]
        for back in np.split(np.argsort(to, kind="stable"), np.unique(np.sort(to), return_index=True)[1][1:]) if len(to) else ():
            node, new = to[back[0]], np.setdiff1d(source[back], links[to[back[0]]])
            free = np.flatnonzero(links[node] < 0)
            if len(free) < len(new):
                kept = prune(vectors, np.array([node]), np.concatenate([links[node], new])[None], degree, relax)[0]
                links[node] = -1
                links[node, :degree] = kept
            else:
                links[node, free[:len(new)]] = new
    reached, new = np.zeros(n, bool), entries
    while not reached.all():
        while len(new):
            reached[new] = True
            near = np.unique(links[new])
            new = near[(near >= 0) & ~reached[near]]
        if len(lost := np.flatnonzero(~reached)):
            new = lost[:1]
            entries = np.append(entries, new)
    return links, entries


def _precision(*vectors: np.ndarray) -> type:
    """Single precision, unless squares of the values might leave its range."""
    return np.float32 if all(1e-12 < np.abs(x).max(initial=1) < 1e15 for x in vectors) else np.float64


def _matrix(data: bytes, width: int, kind: type) -> np.ndarray:
    return np.frombuffer(data, kind).reshape(-1, width)


def nearest(rows: DataFrame, queries: DataFrame, folder: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
            shard_rows: int = SHARD_ROWS, beam: int = BEAM, query_block: int = 512) -> DataFrame:
    """The ``k`` nearest of ``rows`` for each of ``queries``: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.

    Distances are exact, in double precision; which vectors are found is approximate. Ties go to the smaller id. A row with
    the query's id is never its neighbour. Null ids, and vectors that are null, zero, or hold a null or non-finite number, take no
    part; vectors of different lengths are never compared. Equal vectors are one point in
    the graph, with the ``k`` + 1 smallest of their ids. ``folder`` takes the graphs.
    """
    def valid(df: DataFrame) -> DataFrame:
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        v = F.col("v")
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
                .where(F.col("id").isNotNull() & ~F.coalesce(F.exists(v, bad), F.lit(True)) & F.exists(v, lambda x: x != 0))
                .withColumn("width", F.size("v")))

    first = F.dense_rank().over(Window.partitionBy("v").orderBy("id"))
    points = saved(valid(rows).withColumn("first", first).where(F.col("first") <= k + 1)
                   .groupBy("width", "v").agg(F.array_sort(F.collect_set("id")).alias("ids")), f"{folder}/points")
    shards = F.ceil(F.count("*") / shard_rows).cast("int")
    sizes = saved(points.groupBy("width").agg(shards.alias("shards")), f"{folder}/sizes")

    def index(table: pa.Table) -> pa.Table:
        width = table["width"][0].as_py()
        exact = table["v"].combine_chunks().values.to_numpy().reshape(-1, width)
        ids = table["ids"].combine_chunks()
        links, entries = build(np.ascontiguousarray(exact, _precision(exact)))
        return pa.table({"width": [width], "shard": [table["shard"][0].as_py()], "entries": [entries.astype(np.int32).tobytes()], "vectors": [exact.tobytes()],
                         "links": [links.astype(np.int32).tobytes()], "ids": [ids.to_pylist()]},
                        pa.schema({"width": pa.int32(), "shard": pa.int32(), "entries": pa.binary(), "vectors": pa.binary(), "links": pa.binary(), "ids": pa.list_(pa.list_(pa.int64()))}))

    graphs = saved(points.join(sizes, "width").select("width", F.pmod(F.xxhash64("v"), "shards").cast("int").alias("shard"), "v", "ids").groupBy("width", "shard")
                   .applyInArrow(index, "width int, shard int, entries binary, vectors binary, links binary, ids array<array<long>>"), f"{folder}/graphs")

    def block(table: pa.Table) -> pa.Table:
        return pa.table({"width": table["width"][:1], "query_ids": [table["id"].to_pylist()],
                         "queries": [table["v"].combine_chunks().values.to_numpy().tobytes()]})

    asked = saved(valid(queries).dropDuplicates(["id"]), f"{folder}/queries")
    blocks = max(1, -(-asked.count() // query_block))
    blocked = (asked.groupBy("width", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
               .applyInArrow(block, "width int, query_ids array<long>, queries binary"))
    visits = blocked.join(sizes, "width").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).join(graphs, ["width", "shard"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            exact, own = _matrix(row["vectors"], row["width"], float), _matrix(row["queries"], row["width"], float)
            links = _matrix(row["links"], 2 * DEGREE, np.int32)
            entries, kind = np.frombuffer(row["entries"], np.int32), _precision(exact, own)
            found, _ = walk(exact.astype(kind), links, entries, own.astype(kind), max(beam, 2 * k))
            out = []
            for query, vector, near in zip(row["query_ids"], own, found[:, :2 * k]):
                near = near[near >= 0]
                far = np.sqrt(((exact[near] - vector) ** 2).sum(1))
                best = sorted((d, i) for d, p in zip(far.tolist(), near.tolist()) for i in row["ids"][p] if i != query)[:k]
                out += [(query, i, d) for d, i in best]
            columns = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    hits = visits.select("width", "entries", "vectors", "links", "ids", "query_ids", "queries").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(rows, rows.where("vec_id % 100 = 0"), run_dir(spark, "neighbours"))
