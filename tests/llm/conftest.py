"""A folder of documents with odd rows, built for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, hash int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: copies, white-space variants, null, empty and long ones, a repeated row, and columns named like internal ones."""
    long = " ".join(f"word{i % 977}" for i in range(9000))
    texts = {1: "a b  c", 2: "a b c", 3: "a\t\nb c", 4: None, 5: "", 6: long, 7: long.replace(" ", "\n"), 8: long + " x", 9: "A B C",
             10: "one two three four five six", 11: "a b", 12: " a b c", 13: " "}
    rows = [(i, t, None if i == 5 else "en", None if i % 4 == 0 else f"s{i % 3}", None, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[1], (None, "a b c", None, None, None, None, None)], SCHEMA)
