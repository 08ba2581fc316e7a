"""Found neighbours against brute force."""

import numpy as np
import pytest

from stratum.llm.neighbours import build, nearest, nearest_embeddings, walk


def _brute(ids, vectors, query, k=10):
    far = np.sqrt(((vectors - vectors[ids.index(query)]) ** 2).sum(1))
    return sorted((d, i) for d, i in zip(far, ids) if i != query)[:k]


def test_recall_and_exact_distances(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    ids, vectors = [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)
    got = {}
    for r in nearest_embeddings(spark, root).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for query in (i for i in ids if i % 100 == 0):
        want, own = _brute(ids, vectors, query), got[query]
        assert len(own) == 10 and own == sorted(own)
        assert all(abs(d - np.sqrt(((vectors[ids.index(i)] - vectors[ids.index(query)]) ** 2).sum())) < 1e-9 for d, i in own)
        hits += len({i for _, i in want} & {i for _, i in own})
    assert hits / 10 / len(got) > 0.95


def test_copies_ties_and_odd_vectors(spark, scratch):
    inf = float("inf")
    vectors = [[1.0, 0.0]] * 40 + [[0.0, 2.0], [3.0, 3.0], None, [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [inf, 1.0], [1.0, 2.0, 3.0], []]
    rows = spark.createDataFrame([*((i, v, 0) for i, v in enumerate(vectors)), (None, [1.0, 1.0], 0), (41, [3.0, 3.0], 0)], "vec_id long, embedding array<float>, shard int")
    got = {}
    for r in nearest(rows, rows.where("vec_id in (0, 20, 40, 41, 42, 47)"), scratch).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {0: [*range(1, 11)], 20: [*range(10)], 40: [*range(10)], 41: [40, *range(9)]}
    assert nearest(rows.limit(0), rows.limit(0), scratch + "/none").count() == 0


@pytest.mark.parametrize("groups", [10, 40, 400])
def test_finds_neighbours_in_groups_far_apart(groups):
    rng = np.random.default_rng(groups)
    centres = rng.normal(0, 100, (groups, 24))
    vectors = (centres[rng.integers(0, groups, 4000)] + rng.normal(0, 1, (4000, 24))).astype(np.float32)
    links, entries = build(vectors)
    queries = vectors[::20]
    found, _ = walk(vectors, links, entries, queries, 64)
    want = np.argsort(((queries[:, None] - vectors) ** 2).sum(2), 1)[:, :10]
    recall = [len({*a[:10]} & {*b}) / 10 for a, b in zip(found, want)]
    assert np.mean(recall) > 0.95 and min(recall) > 0


def test_repeated_ids_and_large_values_lose_nothing(spark, scratch):
    rows = [*[(1, [1.0, 0.0])] * 15, (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.0]), (5, [1e25, 1.0]), (6, [2e25, 1.0]), (7, [4e25, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(table, table.where("vec_id in (1, 7)"), scratch, k=3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {1: [2, 3, 4], 7: [6, 5, 1]}
