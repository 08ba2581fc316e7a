"""Base scores against plain counts; the mixed model against held-out texts and as a probability."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratum.llm import language_model as lm


def test_base_scores_and_held_out_gain(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (None, "A the a")], "doc_id long, text string"))
    got = lm.score_texts(docs, scratch, lambda i: i % 5 == 1, head_words=50).collect()
    tokens = [(r.doc_id, (r.text or "").encode().lower().split() + [None]) for r in docs.collect()]
    counts = Counter(w for i, ws in tokens if i is None or i % 5 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    want = {i: (len(ws), sum(w in counts for w in ws), sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)) for i, ws in tokens}
    assert len(got) == len(tokens)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*want[r.doc_id][:2], n)
        assert r.base_score == pytest.approx(want[r.doc_id][2]) and math.isfinite(r.score) and r.score < 0
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_chances_of_the_next_word_sum_to_one_at_most():
    """Over all known words and the unknown one, for texts that differ in their last word."""
    rng = np.random.default_rng(1)
    vocabulary = np.array([0, 1, 1, 2, 3, 5, 9, 40, 200])
    mass = np.bincount(lm.frequency_class(vocabulary), vocabulary, lm.CLASSES)
    stretched = rng.normal(0, 1, lm.CONTEXTS * lm.SLOTS)
    history, total = [3, 8, 7, 3, 8, 7, 6, 3, 8], 0.0
    seen = list(dict.fromkeys(history))

    def chance(words):
        order = list(dict.fromkeys(words))
        coded, rest = lm.symbols(np.array([order.index(w) for w in words]), mass, vocabulary[order])[0]
        return rest + lm.mixed_bits(coded, np.array([0]), stretched)[0]

    start = chance(history)
    for word in range(len(vocabulary)):
        total += 10 ** (chance([*history, word]) - start)
    assert seen and 0.2 < total <= 1 + 1e-9


def test_texts_score_alike_alone_and_in_a_row():
    rng = np.random.default_rng(2)
    stretched = rng.normal(0, 1, lm.CONTEXTS * lm.SLOTS)
    coded = [rng.choice([3, 17, 40, 70, 99, 135], n).astype(np.uint8).tobytes() for n in (1, 2, 900, 5, 3000)]
    together = [list(lm.runs(coded, tokens)) for tokens in (10, 10**6)]
    assert [len(x) for x in together] == [4, 1]
    alone = np.concatenate([lm.mixed_bits(np.frombuffer(x, np.uint8), np.array([0]), stretched) for x in coded])
    for own in together:
        assert np.concatenate([lm.mixed_bits(*x, stretched) for x in own]) == pytest.approx(alone)


def test_known_phrases_score_above_the_same_words_in_another_order(spark, scratch):
    """Made-up words, each equally frequent, so that only their order tells the texts apart."""
    words = [f"w{i}" for i in range(40)]
    train = [(10 * i, " ".join(words)) for i in range(1, 6)]
    mixed = " ".join(words[i * 17 % 40] for i in range(40))
    docs = spark.createDataFrame([*train, (1, " ".join(words)), (2, mixed)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.score_texts(docs, scratch, lambda i: i < 10).collect()}
    assert got[1] > got[2] + 10


def test_a_word_is_foreseen_from_the_word_before(spark, scratch):
    """Made-up words, all equally frequent: each first word always has the same follower, but pairs come in random order, so that no longer passage repeats."""
    pick = random.Random(4)

    def text(shift):
        return " ".join(f"a{i} b{(i + shift) % 150}" for i in pick.sample(range(150), 150))

    docs = spark.createDataFrame([*((10 * i, text(0)) for i in range(1, 41)), (1, text(0)), (2, text(1))], "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.score_texts(docs, scratch, lambda i: i < 10).collect()}
    assert got[1] > got[2] + 10


def test_guesses_come_from_a_known_text_and_from_the_text_itself():
    """The known text is 0 1 2 7; after 0 1 it foresees 2, and the text's own 0 1 3 counts more once it was seen."""
    counts = np.array([5, 5, 5, 5])
    marks = lm.symbols(np.array([0, 1, 2, 3, 0, 1, 2]), np.ones(lm.CLASSES), counts, known=np.array([0, 1, 2, 7]))[0][0] & 192
    assert marks.tolist() == [0, 0, 128, 64, 0, 0, 128]
    marks = lm.symbols(np.array([0, 1, 3, 0, 1, 3]), np.ones(lm.CLASSES), counts, known=np.array([0, 1, 2, 7]))[0][0] & 192
    assert marks.tolist() == [0, 0, 64, 0, 0, 128]


def test_references_share_pairs_and_are_never_the_text_itself(spark, scratch):
    """Made-up texts: two that share a passage, a held-out copy, and one of its own."""
    words = [f"w{i}" for i in range(300)]
    rows = [(1, False, " ".join(words[:200])), (2, False, " ".join(words[50:250])), (3, True, " ".join(words[:190])), (4, False, "x y z"), (5, False, None)]
    found = {r.row: r.source for r in lm.references(spark.createDataFrame(rows, "row long, held_out boolean, text string"), scratch).collect()}
    assert found == {1: 2, 2: 1, 3: 1}


def test_texts_are_read_to_count_and_to_number_their_words_and_not_again(spark, small, scratch, monkeypatch):
    plans, saved = [], lm.saved

    def spy(df, path, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, path, **options)

    monkeypatch.setattr(lm, "saved", spy)
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").where("doc_id < 100")
    plans.append(lm.score_texts(docs, scratch, lambda i: i % 5 == 1)._jdf.queryExecution().executedPlan().toString())
    assert sum(plan.count("text:string") for plan in plans) == 2


def test_numbers_stand_for_the_same_words_in_every_text(spark):
    """Made-up texts, of which "a" and the end are frequent; one place in the row is null, as for a text without a source."""
    own = [b"a x A", b"", b"y a z x x"]
    hashes = lm._word_hashes([b"a", lm.END, b"x", b"y", b"z"])
    head = lm.Head(spark.createDataFrame([(int(hashes[0]), 9), (int(hashes[1]), 5)], "word long, n long"), 10)
    tokens, rare, _ = lm.numbered(own, head)
    again = lm.numbered(own[::-1], head)
    assert tokens.to_pylist() == again[0].to_pylist()[::-1] and rare.to_pylist() == again[1].to_pylist()[::-1]
    numbers, sizes, words, first = lm.numbers_of(tokens.take(pa.array([0, 1, None, 2])), rare.take(pa.array([0, 1, None, 2])), 2)
    want = [*lm._word_hashes([b"a", b"x", b"a", lm.END, lm.END]), *lm._word_hashes([b"y", b"a", b"z", b"x", b"x", lm.END])]
    assert np.append(head.words, words)[numbers].tolist() == [int(w) for w in want]
    assert sizes.tolist() == [4, 1, 0, 6] and first.tolist() == [0, 1, 1, 1]


def test_odd_rows(odd_docs, scratch):
    assert lm.score_texts(odd_docs, scratch, lambda i: i % 2 == 0).count() == odd_docs.count()
    assert lm.score_texts(odd_docs.limit(0), scratch + "/none", lambda i: F.lit(False)).count() == 0
