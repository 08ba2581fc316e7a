"""Targets against the sharing rule applied step by step; the sample against its totals."""

import random
from collections import defaultdict

from stratum.llm.mixing import flight, mix, source_targets


def _targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight, left, out = {s: weights[i % 3] for i, s in enumerate(names)}, sum(sizes.values()), {}
    while open_ := [s for s in names if s not in out]:
        share = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if share * weight[s] > most * sizes[s]]
        for s in over or open_:
            out[s] = most * sizes[s] if over else share * weight[s]
        left = sum(sizes.values()) - sum(out.values())
    return out


def test_targets_share_the_excess(spark):
    pick = random.Random(3)
    sizes = {s: int(10 ** pick.uniform(0, 5)) for s in [None, "", "￿", "\U0001f600", *"abcdefgh"]} | {"zero": 0}
    got = source_targets(spark.createDataFrame([*sizes.items()], "source string, size long")).collect()
    want = _targets(sizes)
    assert len(got) == len(want)
    for r in got:
        assert abs(r.target - want[r.source]) <= 1e-6 * max(1, want[r.source])


def test_flight_keeps_totals():
    pick = random.Random(5)
    sizes = sorted((int(pick.lognormvariate(5, 1)) for _ in range(500)), reverse=True)
    got = flight([0.3] * 500, sizes, pick)
    assert sum(0 < x < 1 for x in got) <= 2
    assert abs(sum(got) - 150) < 1e-6 and abs(sum(a * b for a, b in zip(got, sizes)) - 0.3 * sum(sizes)) < 1e-3


def test_taken_words_come_near_targets(spark, scratch):
    pick = random.Random(9)
    rows = [(i, "w " * int(pick.lognormvariate(3, 1)), pick.choice(["a", "a", "a", "b", None])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(docs, scratch).collect()
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert len(got) == 1500 and all(abs(taken[s] - t) < 0.005 * t + 5 for s, t in target.items())
    assert sorted(map(tuple, mix(docs, scratch + "/again").collect())) == sorted(map(tuple, got))


def test_many_groups_settle_in_tiers(spark, scratch):
    from pyspark.sql import functions as F

    from stratum.llm.mixing import balanced_sample

    units = spark.range(2000).select(F.col("id").alias("key"), F.col("id").alias("doc_id"), F.lit("s").alias("source"), (F.col("id") % 97).alias("size"), F.lit(2000).cast("long").alias("n_docs"), F.lit(0.25).alias("chance"))
    got = balanced_sample(units, scratch, group_rows=64).agg(F.count("*"), F.sum("chance"), F.sum(F.col("chance") * F.col("size"))).first()
    assert got[0] == 2000 and abs(got[1] - 500) <= 2 and abs(got[2] - 0.25 * sum(i % 97 for i in range(2000))) < 60


def test_odd_rows(odd_docs, scratch):
    got = mix(odd_docs, scratch)
    assert got.count() == odd_docs.count()
    assert {r.size for r in got.where("doc_id in (4, 5, 13)").collect()} == {0}
    assert mix(odd_docs.limit(0), scratch + "/none").count() == 0


def test_ids_stay_exact_beside_null_ids(spark, scratch):
    first = 2**60 + 1
    rows = [(first + i if i % 3 else None, "w " * (i % 9 + 1), "s") for i in range(300)]
    got = [r.doc_id for r in mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), scratch).collect()]
    assert sorted(x or 0 for x in got) == sorted(x or 0 for x, _, _ in rows)
