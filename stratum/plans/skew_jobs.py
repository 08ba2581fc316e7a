"""Skewed transaction-to-city joins over the stored ``transactions`` and ``cities`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import skew
from stratum.sources.tables import materialize, read_named

KEY = "city_id"

# Reference SQL (DuckDB): every pair of a transaction and a city with equal key.
CITY_JOIN_SQL = """
SELECT t.trx_id, t.city_id, t.trx_ts, t.product_code, t.channel, t.quantity, t.amount,
       c.name, c.country_code, c.population
FROM transactions t JOIN cities c ON t.city_id = c.city_id
"""

# Reference SQL (DuckDB): transactions per city key, NULL key included.
CITY_KEY_PROFILE_SQL = "SELECT city_id, count(*) AS count FROM transactions GROUP BY city_id"

# Reference SQL (DuckDB): cities holding at least 5% of all transactions.
HOT_CITY_KEYS_SQL = """
SELECT city_id, rows, rows::DOUBLE / total AS share
FROM (SELECT city_id, count(*) AS rows FROM transactions GROUP BY city_id) c,
     (SELECT count(*) AS total FROM transactions) t
WHERE city_id IS NOT NULL AND rows::DOUBLE / total >= 0.05
"""

# Reference SQL (DuckDB): each city once per salt 0..6 with its salted key.
SALTED_CITY_REPLICAS_SQL = """
SELECT c.city_id, c.name, c.country_code, c.population, s.salt::INTEGER AS salt,
       CAST(c.city_id AS VARCHAR) || '_' || CAST(s.salt AS VARCHAR) AS salted_key
FROM cities c CROSS JOIN range(7) s(salt)
"""


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_named(spark, root, "transactions"), read_named(spark, root, "cities")


def city_key_skew_profile(spark: SparkSession, root: str) -> DataFrame:
    return skew.key_skew_profile(read_named(spark, root, "transactions"), KEY)


def hot_city_keys(spark: SparkSession, root: str, share_min: float = skew.DEFAULT_HOT_SHARE) -> DataFrame:
    return skew.hot_keys(read_named(spark, root, "transactions"), KEY, share_min)


def collect_hot_keys(spark: SparkSession, root: str, share_min: float = skew.DEFAULT_HOT_SHARE) -> list:
    """Hot city ids as a short Python list (at most ``1 / share_min`` values)."""
    return [r[KEY] for r in hot_city_keys(spark, root, share_min).select(KEY).collect()]


def skew_join_baseline(spark: SparkSession, root: str) -> DataFrame:
    fact, dim = _tables(spark, root)
    return skew.plain_join(fact, dim, KEY)


def skew_join_hot_keys(spark: SparkSession, root: str, hot: list | None = None) -> DataFrame:
    fact, dim = _tables(spark, root)
    if hot is None:
        hot = collect_hot_keys(spark, root)
    return skew.hot_key_join(fact, dim, KEY, hot)


def skew_join_adaptive(spark: SparkSession, root: str, advisory_bytes: int = skew.DEFAULT_ADVISORY_BYTES) -> DataFrame:
    fact, dim = _tables(spark, root)
    return skew.adaptive_join(fact, dim, KEY, advisory_bytes)


def skew_join_salted(spark: SparkSession, root: str, factor: int = skew.DEFAULT_SALT_FACTOR) -> DataFrame:
    fact, dim = _tables(spark, root)
    return skew.salted_join(fact, dim, KEY, factor)


def salted_city_replicas(spark: SparkSession, root: str, factor: int = skew.DEFAULT_SALT_FACTOR) -> DataFrame:
    return skew.replicate_with_salt(read_named(spark, root, "cities"), KEY, factor)


def salt_factor_search(spark: SparkSession, root: str, factors: tuple[int, ...] = (1, 2, 4, 7, 8, 16)) -> DataFrame:
    """Times the salted join into a no-op sink for each factor, fastest first.

    Output: ``factor``, ``seconds`` and the joined ``rows`` (equal for every factor).
    """
    results = []
    for factor in factors:
        joined = skew_join_salted(spark, root, factor)
        seconds = materialize(joined)
        results.append((factor, float(seconds), joined.count()))
    df = spark.createDataFrame(results, "factor int, seconds double, rows bigint")
    return df.orderBy("seconds", "factor")
