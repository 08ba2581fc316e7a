"""Order-insensitive comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb


def duck_connection(root: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def compare(df, con, sql: str) -> tuple[bool, str]:
    """True when names, row count and the multiset of normalised rows agree."""
    cols, expected = duck_rows(con, sql)
    if list(df.columns) != cols:
        return False, f"columns differ:\n spark {df.columns}\n duck  {cols}"
    got = spark_rows(df)
    if got == expected:
        return True, f"{sum(got.values())} rows"
    missing = list((expected - got).items())[:3]
    extra = list((got - expected).items())[:3]
    return False, (f"spark {sum(got.values())} rows, duck {sum(expected.values())} rows\n"
                   f" only in duck: {missing}\n only in spark: {extra}")
