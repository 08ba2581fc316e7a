"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratum.llm.exact_dedup import equal_texts


@pytest.mark.parametrize("hash_of, block", [(F.xxhash64, 8192), (lambda c: F.length(c) % 3, 1000)])
def test_groups_equal_texts(odd_docs, scratch, hash_of, block):
    """With a poor hash all blocks collide, and the result stays the same."""
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[re.sub("[ \t-\r]+", " ", r.text or "")].append(r.doc_id)
    want = sorted((str(i), str(keep), len(ids), i == keep, hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for keep in [min((x for x in ids if x is not None), default=None)] for i in ids)
    got = equal_texts(odd_docs, scratch, block_chars=block, hash_of=hash_of).collect()
    assert sorted((str(a), str(b), c, d, e) for a, b, c, d, e in got) == want


def test_empty_table(odd_docs, scratch):
    assert equal_texts(odd_docs.limit(0), scratch).count() == 0
