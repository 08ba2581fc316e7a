"""Expressions over key lists, codes and padded identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Removes every space character."""
    return F.regexp_replace(_col(c), " ", "")


def normalize_key_list(c: Column | str) -> Column:
    """Key list text such as ``' A , B '`` as an array ``['A', 'B']``.

    Every space is removed, then the text is split on commas; empty pieces stay
    as empty strings, case is unchanged and NULL stays NULL.
    """
    return F.split(strip_spaces(c), ",")


def contains_ci(c: Column | str, text: str) -> Column:
    """Lower-cased substring test; NULL input gives NULL."""
    return F.lower(_col(c)).contains(text.lower())


def trimmed_int(c: Column | str) -> Column:
    """A padded string identifier as an integer; non-numeric text gives NULL."""
    return F.trim(_col(c)).try_cast("int")


def null_safe_equal(left: list[Column], right: list[Column]) -> Column:
    """True when every pair is equal, NULL counting as equal to NULL."""
    cond = F.lit(True)
    for a, b in zip(left, right, strict=True):
        cond = cond & a.eqNullSafe(b)
    return cond
