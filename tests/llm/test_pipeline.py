"""The corpus pipeline over documents whose ids are null or repeat. All texts are made up."""

import os
import random

import corpus_pipeline
from stratum.llm.common import saved


def _text(seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(60))


def test_null_and_repeated_ids_keep_their_texts(spark, small, scratch, monkeypatch):
    """Every different text stays, and of equal texts the one with the smallest id."""
    monkeypatch.setattr(corpus_pipeline.quality, "good_documents", lambda docs, model: docs)
    ids = [None] * 20 + [7] * 20 + list(range(100, 120))
    rows = [(i, _text(k), "s") for k, i in enumerate(ids)]
    copies = [(None, _text(45), "s"), (3, _text(0), "s"), (7, _text(1), "s"), (None, _text(2), "s")]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string, source string").repartition(5)
    want = {text: i for i, text, _ in rows} | {_text(0): 3, _text(1): 7}
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        docs = saved(stage(spark, docs, small), os.path.join(scratch, str(k)))
        got = [(r.text, r.doc_id) for r in docs.collect()]
        assert len(got) == (64 if k == 0 else 60)
        if k:
            assert dict(got) == want
