"""The quality model on made-up clean and noisy texts, and on held-out labels."""

import random

import numpy as np
from pyspark.sql import functions as F

from stratum.llm import quality


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = quality.train([np.zeros((1, quality.FEATURES), np.float32)], np.zeros(1, np.float32), steps=0)
    model = {k: v.astype(np.float64) + 0.1 for k, v in model.items()}
    x, starts, y = rng.random((7, quality.FEATURES)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])

    def loss():
        s = quality._forward(model, x, starts)["score"]
        return -(y * np.log(s) + (1 - y) * np.log(1 - s)).mean()

    for k, g in quality._gradients(model, x, starts, y).items():
        at = tuple(n // 2 for n in model[k].shape)
        model[k][at] += 1e-5
        up = loss()
        model[k][at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - g[at]) < 1e-6
        model[k][at] += 1e-5


def test_held_out_labels_are_predicted(spark, medium):
    got = quality.document_quality(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").where("held_out")
    right = got.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.93


def test_odd_rows_and_labels(spark, odd_docs):
    pick = random.Random(0)
    texts = [" ".join(pick.choice(["noise$$$", "junk%%%"] if i % 2 else ["plain", "words"]) for _ in range(400)) for i in range(80)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, 1 - i % 2) for i in range(80)), (None, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 0) for r in quality.score_documents(docs, model).collect())
    scored = quality.score_documents(odd_docs, model).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert quality.good_documents(odd_docs, model, threshold=0.0).exceptAll(odd_docs).count() == 0
    nothing = quality.fit(docs, labels.limit(0))
    assert quality.score_documents(docs.limit(1), nothing).first().score == 0.5
    assert quality.score_documents(docs.limit(0), model).count() == 0
