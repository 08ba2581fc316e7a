"""Repeated windows against a count of every window."""

import random
from collections import Counter

from stratum.llm.repeats import remove_repeats


def _brute(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        yield len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


def test_matches_brute_force(spark, scratch):
    pick = random.Random(4)
    word = lambda: f"w{int(pick.expovariate(0.05))}"
    base = [[word() for _ in range(pick.randrange(5, 90))] for _ in range(12)]
    texts = [" ".join(sum((pick.choice(base)[pick.randrange(0, 20):] if pick.random() < 0.5 else [word() for _ in range(30)] for _ in range(4)), [])) for _ in range(150)]
    texts += [None, "", "x " * 36, "y " * 35, "a b " * 30, texts[0], texts[0].replace(" ", "\n\t"), "é " * 10 + "z"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, texts[3])], "doc_id long, text string")
    want = sorted(_brute([r.text for r in docs.collect()], 35))
    assert sorted((r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs, scratch).collect()) == want
    assert any(x[1] for x in want) and any(not x[1] for x in want)


def test_odd_rows(odd_docs, scratch):
    assert remove_repeats(odd_docs, scratch).count() == odd_docs.count()
    assert remove_repeats(odd_docs.limit(0), scratch + "/none").count() == 0
