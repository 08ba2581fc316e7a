"""Token alignment against a plain comparison of end offsets, on whole texts tokenised at once."""

import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stratum.llm.alignment import ByteTokens, PieceTokens, WordPairs, align, inner_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SIDES = ByteTokens(BYTES), PieceTokens(PIECES)
WHOLE = Tokenizer.from_file(BYTES)
WHOLE.encode_special_tokens = True
WHOLE_PIECES = SentencePieceProcessor(model_file=PIECES)


def test_inner_tokens_are_those_without_a_partner():
    pick = random.Random(5)
    for _ in range(3000):
        last = pick.randint(1, 60)
        a, b = (sorted({last, *pick.choices(range(1, last + 1), k=pick.randint(0, last * 2))}) for _ in range(2))
        assert inner_tokens(np.array(a), np.array(b)) == ([i for i, x in enumerate(a) if x not in b], [j for j, x in enumerate(b) if x not in a])
    assert inner_tokens(np.array([], int), np.array([], int)) == ([], [])


def _whole(text):
    """Ids of a text that is tokenised in one piece, or nothing where bytes are lost."""
    a, b = WHOLE.encode(" " + text, add_special_tokens=False).ids, WHOLE_PIECES.encode(text)
    spelt = [b"".join(side.bytes[k] for k in ids) for side, ids in zip(SIDES, (a, b))]
    return (a, b) if text and spelt == [(" " + text).encode()] * 2 else ([], [])


def test_ids_of_words_equal_those_of_whole_texts():
    pick, pairs = random.Random(6), WordPairs(*SIDES, most=300)
    parts = ["a", "The", "é", "́", "1", "'s", "’", ";", ")", "{", ".", " ", "  ", "\n", "\r", "\r\n", "\t", " ", "　", " ", "\x0b", "\x1c", "\x85",
             "​", "\0", "日本", "don't", "<|endoftext|>", "</s>", "<0x0A>", "\U0001f600", "﻿"]
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        (a, b), = pairs.encode([text])
        assert (a.tolist(), b.tolist()) == _whole(text), repr(text)


def test_documents_match_a_plain_count(spark, odd_docs, small, scratch):
    extra = [(-1, "a▁b"), (-2, "x;\r\n  y z </s> <|endoftext|> \U0001f600 "), (-3, "q" * 3000), (-4, "\n\n"), (None, "the cat"), (-5, "the cat"), (-5, "the cat")]
    docs = (spark.read.parquet(f"{small}/documents.parquet").limit(60).select("doc_id", "text")
            .union(spark.createDataFrame(extra, "doc_id long, text string")).union(odd_docs.selectExpr("-10 - doc_id", "text")))
    links, want = Counter(), []
    for doc, text in docs.collect():
        a, b = _whole(text or "")
        sides = []
        for ids, vocabulary in zip((a, b), SIDES):
            at, ends = 0, []
            for k in ids:
                at += len(vocabulary.bytes[k])
                ends.append((at, k))
            sides.append(ends)
        both = sorted({x for x, _ in sides[0]} & {x for x, _ in sides[1]})
        at_end = [dict(side) for side in sides]
        own = [(at_end[0][x], at_end[1][x]) for x in both]
        links.update(own)
        parts = [[[], []] for _ in both]
        for k, side in enumerate(sides):
            for at, token in side:
                parts[bisect_left(both, at)][k].append(str(token))
        groups = ";".join("|".join(map(",".join, part)) for part in parts)
        want.append((doc, len(a), len(b), own, groups))
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    plain = [(doc, a, b, len(own), len(own), sum(links[x] == best[x[1]] for x in own), sum(links[x] for x in own), groups) for doc, a, b, own, groups in want]
    assert Counter(map(tuple, align(docs, BYTES, PIECES, scratch).collect())) == Counter(plain)


def test_no_documents(spark, odd_docs, scratch):
    assert align(odd_docs.limit(0), BYTES, PIECES, scratch).count() == 0
