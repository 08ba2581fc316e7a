"""Shards of like size, whole groups of copies, and narrow ranges of metadata."""

import random
import zlib
from collections import defaultdict

import pytest

from stratum.llm.sharding import shard

SCHEMA = "doc_id long, text string, source string, year int, size int, place string, shard string"


def _checked(docs, found):
    """Sizes of the shards, after a check of every row's own columns and of the slots."""
    slots, sizes = defaultdict(list), defaultdict(int)
    own = sorted((r.doc_id is not None, r.doc_id or 0, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    rows = found.collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r["size"], r.text_crc32) for r in rows) == own
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    return sizes


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_are_level_and_keep_copies_together(spark, scratch, shards):
    pick = random.Random(shards)
    texts = ["é" * pick.randint(0, 400) + str(i) for i in range(2500)]
    rows = [(i, t, pick.choice(["web", "book", None, "code"]), pick.randint(1990, 2025), 1, "x", "y") for i, t in enumerate(texts)]
    rows += [(9000 + i, texts[i], "copy", 1, 1, "x", "y") for i in range(300)]
    rows += [(20000 + i, "hot" * 60, "web", 2000, 1, "x", "y") for i in range(1400)] + [(None, None, None, None, None, None, None)] * 3
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = shard(docs, shards, ["source", "year"], scratch)
    sizes = _checked(docs, found)
    assert len(sizes) == shards and max(sizes.values()) - min(sizes.values()) <= 4 * 802
    where = {r.doc_id: r.shard for r in found.collect()}
    assert all(where[i] == where[9000 + i] for i in range(300))


def test_a_cut_follows_the_widest_dimension(spark, scratch):
    rows = [(i, "x" * 50 + str(i), f"s{i % 2}", i, 0, "", "") for i in range(1000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    where = {r.doc_id: r.shard for r in shard(docs, 4, ["year"], scratch).collect()}
    assert [where[i] for i in range(1000)] == sorted(where.values())


def test_odd_rows_and_no_rows(spark, odd_docs, scratch):
    assert _checked(odd_docs, shard(odd_docs, 3, ["source", "n_chars"], f"{scratch}/a"))
    assert shard(odd_docs.limit(0), 3, ["source"], f"{scratch}/b").count() == 0
