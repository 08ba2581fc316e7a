"""Joins of a skewed fact to a dimension, four ways, and the profiling that drives them.

All four joins return the same bag of rows as a plain inner equi-join:

* ``plain_join``: one sort-merge shuffle join, the baseline.
* ``hot_key_join``: rows of the hot keys join a broadcast copy of just those
  keys' dimension rows; the rest take the shuffle join. Where those
  dimension rows are too many to broadcast, the hot keys take the salted join.
* ``adaptive_join``: the shuffle join with Spark's adaptive skew handling,
  which splits oversized shuffle partitions at run time.
* ``salted_join``: every fact row gets one salt in ``0..n-1`` from a hash of
  its values; the dimension is replicated once per salt, so a hot key's rows
  spread over ``n`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.hashing import salt as salt_expr
from stratum.functions.hashing import salted_key

DEFAULT_SALT_FACTOR = 7
DEFAULT_ADVISORY_BYTES = 128 * 1024 * 1024
DEFAULT_HOT_SHARE = 0.05
MOST_BROADCAST_ROWS = 100_000


def key_skew_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (NULL included), ascending by count, then key."""
    return df.groupBy(key).count().orderBy(F.col("count").asc(), F.col(key).asc_nulls_first())


def hot_keys(df: DataFrame, key: str, share_min: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Non-NULL keys holding at least ``share_min`` of all rows: ``key, rows, share``.

    The total counts every row, NULL keys included; it is one scalar aggregate,
    so the per-key counts (partial per task before the shuffle) are filtered
    against a literal and never gathered into one task.
    """
    total = df.agg(F.count(F.lit(1))).first()[0] or 0
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    shares = counts.withColumn("share", (F.col("rows") / F.lit(max(total, 1))).cast("double"))
    return shares.filter(F.col(key).isNotNull() & (F.col("share") >= F.lit(share_min)))


def _joined_columns(fact: DataFrame, dim: DataFrame, key: str) -> list[str]:
    return list(fact.columns) + [c for c in dim.columns if c != key]


def plain_join(fact: DataFrame, dim: DataFrame, key: str, strategy: str | None = "merge") -> DataFrame:
    """Inner equi-join on ``key``; ``strategy`` is a join hint (``merge`` forces a shuffle join)."""
    right = dim.hint(strategy) if strategy else dim
    return fact.join(right, on=key, how="inner").select(*_joined_columns(fact, dim, key))


def hot_key_join(fact: DataFrame, dim: DataFrame, key: str, hot: list, strategy: str | None = "merge",
                 most_rows: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """Inner equi-join with the hot keys broadcast-joined apart from the rest.

    ``hot`` is a short list of key values (for example from :func:`hot_keys`);
    an empty list, or values absent from the data, give the plain join. Their
    dimension rows are counted first: more than ``most_rows`` are not broadcast
    but joined by salted keys.
    """
    hot = [h for h in hot if h is not None]
    if not hot:
        return plain_join(fact, dim, key, strategy)
    is_hot = F.col(key).isin(hot)
    hot_fact, hot_dim = fact.filter(is_hot), dim.filter(is_hot)
    if hot_dim.limit(most_rows + 1).count() > most_rows:
        hot_part = salted_join(hot_fact, hot_dim, key, strategy=strategy)
    else:
        hot_part = hot_fact.join(F.broadcast(hot_dim), on=key, how="inner")
    right = dim.filter(~is_hot)
    cold_part = fact.filter(~is_hot).join(right.hint(strategy) if strategy else right, on=key, how="inner")
    cols = _joined_columns(fact, dim, key)
    return hot_part.select(*cols).unionByName(cold_part.select(*cols))


def enable_adaptive_skew(spark: SparkSession, advisory_bytes: int = DEFAULT_ADVISORY_BYTES) -> None:
    """Turns on adaptive execution with skewed-partition splitting toward ``advisory_bytes``.

    These are session settings read when a query runs, so they stay in force
    for the session.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(advisory_bytes))


def adaptive_join(fact: DataFrame, dim: DataFrame, key: str, advisory_bytes: int = DEFAULT_ADVISORY_BYTES) -> DataFrame:
    """The shuffle join with skewed partitions split at run time.

    The session keeps the settings for this, as the join runs only when its result is used.
    """
    enable_adaptive_skew(fact.sparkSession, advisory_bytes)
    return plain_join(fact, dim, key, strategy="merge")


def replicate_with_salt(dim: DataFrame, key: str, factor: int = DEFAULT_SALT_FACTOR,
                        partitions: int | None = None) -> DataFrame:
    """One copy of every dimension row per salt ``0..factor-1``, with ``salt`` and ``salted_key``.

    Replication is a per-row generator, not a join; ``partitions`` optionally
    spreads the dimension first so each task generates a bounded share.
    """
    if factor < 1:
        raise ValueError("salt factor must be at least 1")
    base = dim.repartition(partitions) if partitions else dim
    replicas = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(factor - 1))).alias("salt"))
    return replicas.withColumn("salted_key", salted_key(key, "salt"))


def salted_join(fact: DataFrame, dim: DataFrame, key: str, factor: int = DEFAULT_SALT_FACTOR,
                salt_cols: list[str] | None = None, strategy: str | None = "merge") -> DataFrame:
    """Inner equi-join through salted keys; the helper columns are dropped.

    Each fact row's salt is a hash of ``salt_cols`` (default: all its columns),
    so reruns and retried tasks agree.
    """
    salted_fact = fact.withColumn("_salt", salt_expr(factor, *(salt_cols or fact.columns)))
    replicas = replicate_with_salt(dim, key, factor).withColumnRenamed("salt", "_salt").drop("salted_key")
    right = replicas.hint(strategy) if strategy else replicas
    return salted_fact.join(right, on=[key, "_salt"], how="inner").select(*_joined_columns(fact, dim, key))
