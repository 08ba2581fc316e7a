"""Packing: an exact round trip to the tokenizer's ids, and full sequences."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from stratum.llm.packing import TIERS, WordTokens, pack, pack_tokens, word_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pack_holds_each_token_once():
    pick = random.Random(2)
    for n in (0, 1, 2, 50, 900):
        lengths = [int(pick.lognormvariate(6, 1.5)) + 1 for _ in range(n)] + [512, 4096, 8192][:n]
        rows, seen = pack(lengths), defaultdict(list)
        for row in rows:
            for doc, at, size in row:
                seen[doc].append((at, size))
        for doc, size in enumerate(lengths):
            at = 0
            for start, part in sorted(seen[doc]):
                assert start == at and part > 0
                at += part
            assert at == size
        assert sum(sum(p[2] for p in row) not in TIERS for row in rows) <= 1


def test_pieces_restore_the_documents(spark, odd_docs, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    extra = spark.createDataFrame([(-1, "Café é   İΣ <|endoftext|> x​y 　z it's 12a \U0001f600"), (-2, "q" * 5000), (-3, " ")], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(extra).union(odd_docs.selectExpr("-10 - doc_id", "text").where("doc_id in (4, 6)"))
    model, parts, filled = Tokenizer.from_file(PATH), defaultdict(dict), defaultdict(list)
    for r in pack_tokens(both, PATH, group_tokens=1 << 16).collect():
        parts[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4")
        filled[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(parts[r.doc_id][r.start])
    for doc, text in both.collect():
        assert np.concatenate([x for _, x in sorted(parts[doc].items())]).tolist() == model.encode(text or "", add_special_tokens=False).ids + [2]
    for pieces in filled.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at <= 4096


def test_word_ids_equal_those_of_the_whole_text():
    pick, known, model = random.Random(3), WordTokens(PATH, most=500), Tokenizer.from_file(PATH)
    parts = ["a", "Z", "é", "É", "́", "1", "²", "'s", "’", "…", "$", "_", "-", ".", " ", "\n", " ", "Σ", "İ", "日本", "don't", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "(", ")"]
    for _ in range(4000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 12)))
        words = text.encode().split()
        known.learn(set(words))
        assert known.encode(words) == np.array(model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_words_learned_by_one_task_serve_the_next():
    """Plain words skip the tokenizer's own splitting and still get its ids, also those of many letters."""
    assert word_tokens(PATH) is word_tokens(PATH)
    known, model = WordTokens(PATH), Tokenizer.from_file(PATH)
    words = [b"the", b"Unbelievable", b"qzxvkj" * 40, b"s", b"LL", b"re", b"caf\xc3\xa9"]
    known.learn(set(words))
    for word in words:
        assert known[word] == np.array(model.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
