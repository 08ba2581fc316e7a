"""Search results against plain scores of every document."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyarrow.parquet import ParquetFile
from pyspark.sql import functions as F

from stratum.llm import lexical_search
from stratum.llm.lexical_search import bounds, build_index, search, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _plain(docs, items, k=10):
    """The result by a full pass over all documents for each item."""
    bags = [(d, Counter(_terms(t))) for d, t in docs]
    bags = [(d, bag, sum(bag.values())) for d, bag in bags if bag]
    n, words, held = len(bags), sum(x[2] for x in bags), Counter(t for _, bag, _ in bags for t in bag)
    out = []
    for item, text in items:
        scores = []
        for d, bag, length in bags:
            m = 100 - 90 + 90 * length * n // words
            own = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(_terms(text)) if bag[t])
            if own > 0:
                scores.append((-own, d is None, d or 0))
        out += [(item, rank, None if null else d, -s) for rank, (s, null, d) in enumerate(sorted(scores)[:k], 1)]
    return out


def _found(index, items, **options):
    return Counter(tuple(r) for r in search(index, items, **options).select("item_id", "rank", "doc_id", "score").collect())


def test_terms():
    text = "Don\'t STOP, É9_x\u3000y\x7fz [A] {b} 1/2"
    assert [t.decode() for t in terms_of(text.encode())] == _terms(text)


def test_bounds_hold_for_every_document():
    pick = random.Random(4)
    for _ in range(300):
        n = pick.randint(1, 7)
        docs = np.array([[pick.choice([0, 0, pick.randint(1, 50)]) for _ in range(30)] for _ in range(n)])
        joint = np.array([[max([0, *(a + b for a, b in zip(x, y) if a and b)]) for y in docs] for x in docs])
        places = [k if pick.random() < 0.8 else None for k in range(n)]
        for i, bound in enumerate(bounds([int(x.max()) for x in docs], places, joint)):
            assert docs[:i + 1].sum(0).max() <= bound <= sum(x.max() for x in docs[:i + 1])


@pytest.mark.parametrize("block, frequent", [(4096, 64), (23, 12)])
def test_ranks_equal_a_full_pass(spark, small, odd_docs, scratch, monkeypatch, block, frequent):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    made_up = [(None, "the same words"), (-1, "the same words"), (-2, "the same words"), (-2, "the same words"), (-3, "THE the thé"), (-4, "...")]
    docs = (spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").union(odd_docs.selectExpr("-10 - doc_id", "text"))
            .union(spark.createDataFrame(made_up, "doc_id long, text string")).repartition(3))
    items = spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").union(
        spark.createDataFrame([(900, "same words, same"), (900, "word3"), (901, None), (902, "unheard-of zzzz"), (None, "the of and in")], "item_id long, text string"))
    want = Counter(_plain(docs.collect(), items.collect()))
    index = build_index(docs, scratch, frequent=frequent)
    assert _found(index, items) == want == _found(index, items, at_once=7)


def test_no_documents_or_items(spark, odd_docs, scratch):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert not _found(build_index(odd_docs.limit(0), f"{scratch}/a"), items)
    assert not _found(build_index(odd_docs, f"{scratch}/b"), items.limit(0))


def test_readers_hold_one_block_at_a_time(spark, scratch):
    words = F.expr("concat_ws(' ', transform(sequence(1, 250), i -> hex(xxhash64(id, i))))")
    docs = spark.range(0, 9000, 1, 1).select(F.col("id").alias("doc_id"), words.alias("text"))
    build_index(docs, scratch)
    for table in ("postings", "index"):
        files = [ParquetFile(p).metadata for p in Path(scratch, table).glob("*.parquet")]
        assert sum(m.num_rows for m in files) == 3
        assert all(m.row_group(k).num_rows == 1 for m in files for k in range(m.num_row_groups))
