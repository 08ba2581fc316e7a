"""Deterministic fingerprints, surrogate keys and salts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_hash(*cols: Column | str) -> Column:
    """SHA-256 fingerprint (64 lower-case hex characters) of the given values.

    The values are serialised as one JSON object keyed by position, with NULL
    fields left out, so NULL differs from every value and moving a NULL between
    columns changes the fingerprint, which a plain ``concat_ws`` would not
    notice. The result depends only on the values.
    """
    payload = F.to_json(F.struct(*[_col(c).alias(f"c{i}") for i, c in enumerate(cols)]))
    return F.sha2(payload, 256)


def surrogate_key(*cols: Column | str) -> Column:
    """A stable 64-bit identifier computed from the given values."""
    return F.xxhash64(*[_col(c) for c in cols])


def salt(factor: int, *cols: Column | str) -> Column:
    """A salt in ``0..factor-1`` chosen as a fixed function of the row's values.

    Unlike ``rand()``, a retried task computes the same salt for the same row.
    """
    if factor < 1:
        raise ValueError("salt factor must be at least 1")
    return F.pmod(F.xxhash64(*[_col(c) for c in cols]), F.lit(factor)).cast("int")


def salted_key(key: Column | str, salt_col: Column | str) -> Column:
    """``key_salt`` as text, for example ``1729_3``; a NULL key gives NULL."""
    return F.concat(_col(key).cast("string"), F.lit("_"), _col(salt_col).cast("string"))
