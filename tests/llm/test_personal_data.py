"""Pattern findings against plain regular expressions; repeated mentions through the random field. All personal data here is made up."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.llm import personal_data as pd_


def _plain(text):
    out = []
    for k, p in enumerate((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(p, text):
            d = re.sub("[^0-9]", "", m.group())
            luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
            if (k == 0, k == 1 and all(int(x) <= 255 for x in m.group().split(".")), k == 2 and 14 <= len(d) <= 19 and luhn, k == 3 and 10 <= len(d) <= 15)[k]:
                out.append((m.start(), k, m.end()))
    return sorted(out)


@settings(max_examples=1500, deadline=None)
@given(st.text("a@.-+ 0129(é\n", max_size=60) | st.from_regex(r"\A([0-9]{1,4}[ .+@-]?){4,9}\Z"))
def test_patterns_match_plain_expressions(text):
    assert pd_.matches(text)[0] == _plain(text)


def test_beliefs_are_exact_on_a_tree():
    rng = np.random.default_rng(0)
    unary, pair, edges = rng.normal(size=(4, 5)), rng.normal(size=(2, 5, 5)), np.array([[0, 1, 0], [1, 2, 1], [1, 3, 0]])
    joint = np.zeros((5,) * 4)
    for at in np.ndindex(*joint.shape):
        joint[at] = np.exp(sum(unary[i, a] for i, a in enumerate(at)) + sum(pair[t, at[i], at[j]] for i, j, t in edges))
    want = [joint.sum(tuple(j for j in range(4) if j != i)) / joint.sum() for i in range(4)]
    assert pd_.beliefs(unary, edges, pair, 60) == pytest.approx(np.array(want), abs=1e-6)


def test_repeated_mentions_get_labels(spark):
    card = "4918127188635271"
    card = next(card[:-1] + str(d) for d in range(10) if pd_.luhn(card[:-1] + str(d)))
    base = [f"Call +1 (578) 555-{i:04d} or write kfs.{i}x@mail.example.com from 10.0.{i}.7 with {card} in 2024 at 3.14" for i in range(60)]
    texts = ["é Call +1 (578) 555-6437 now. Again: 555-6437, also 555-9999 and kfslg.71 then kfslg.71@mail.example.com", "no data 1234567 and 300.1.2.3 or 4918127188635279", None, "", "@" * 500 + "1" * 5000]
    rows = spark.createDataFrame([*enumerate(texts + base), (0, texts[0])], "doc_id long, text string")
    got = {r.doc_id: [(texts[r.doc_id][s.start:s.end], s.kind, s.base) for s in r.spans] for r in pd_.find_personal_data(rows).collect() if r.doc_id < 5}
    assert got[0] == [("+1 (578) 555-6437", "phone", True), ("555-6437,", "phone", False), ("kfslg.71", "email", False), ("kfslg.71@mail.example.com", "email", True)]
    assert got[1] == got[2] == got[3] == got[4] == []
    assert pd_.find_personal_data(rows.limit(0)).count() == 0


def test_numbers_in_short_groups_and_without_a_prefix(spark):
    base = [f"Call +1 (578) 555-{i:04d} in 2024 or +44 20 7946 {i:04d} at 3.14" for i in range(60)]
    texts = ["Call +44 20 7946 0958 now, later 020 7946 0958 again", "+33 1 23 45 67 89, in 2024 01 23 45 67 89.", "Paid by 4111 1111 1111 1111, that is 1111 1111, in 2024",
             "No prefix: (578) 555-6437 is all"]
    rows = spark.createDataFrame([*enumerate(texts + base)], "doc_id long, text string")
    got = {r.doc_id: [(texts[r.doc_id][s.start:s.end], s.kind, s.base) for s in r.spans] for r in pd_.find_personal_data(rows).collect() if r.doc_id < 4}
    assert got[0] == [("+44 20 7946 0958", "phone", True), ("020 7946 0958", "phone", False)]
    assert got[1] == [("+33 1 23 45 67 89", "phone", True), ("01 23 45 67 89", "phone", False)]
    assert got[2] == [("4111 1111 1111 1111", "card", True), ("1111 1111", "card", False)]
    assert got[3] == [("(578) 555-6437", "phone", False)]


def test_stored_documents(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = pd_.private_spans(spark, small).collect()
    assert len(got) == len(texts)
    for r in got:
        want = _plain(texts[r.doc_id])
        joined = ",".join(f"{pd_.KINDS[k]}:{a}:{b}" for a, k, b in want)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for _, k, _ in want) for kind in range(4))
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(joined.split(",")) - {""} <= set(r.spans.split(","))


def test_odd_rows(odd_docs):
    assert pd_.find_personal_data(odd_docs).count() == odd_docs.count()
