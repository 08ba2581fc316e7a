"""Type-2 history checks: keys whose versions break the history rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROBLEMS = ("several_current", "overlap", "end_before_start")


def history_violations(history: DataFrame, table_name: str, keys: list[str],
                       start: str = "EFFECTIVE_START_DATE", end: str = "EFFECTIVE_END_DATE",
                       flag: str = "IS_CURRENT") -> DataFrame:
    """One row per key and problem: ``table_name, key_text, problem, versions``.

    Versions are valid over ``[start, end)``. ``several_current``: more than one
    current version. ``overlap``: two non-empty intervals share an instant, found
    by comparing each interval's start with the latest end among the intervals
    sorted before it. ``end_before_start``: some version ends at or before its start.
    One shuffle on the key; each key's versions are sorted within its task.
    """
    valid = F.col(end) > F.col(start)
    w = Window.partitionBy(*keys).orderBy(F.col(start), F.col(end)).rowsBetween(Window.unboundedPreceding, -1)
    marked = history.select(*keys, start, end, flag).withColumn(
        "_prev_end", F.max(F.when(valid, F.col(end))).over(w))
    per_key = marked.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.sum(F.when(F.col(flag) == F.lit(True), 1).otherwise(0)).alias("_current"),
        F.max(F.when(valid & (F.col(start) < F.col("_prev_end")), 1).otherwise(0)).alias("_overlap"),
        F.max(F.when(~valid, 1).otherwise(0)).alias("_ebs"),
    )
    problems = F.filter(
        F.array(
            F.when(F.col("_current") > 1, F.lit(PROBLEMS[0])),
            F.when(F.col("_overlap") == 1, F.lit(PROBLEMS[1])),
            F.when(F.col("_ebs") == 1, F.lit(PROBLEMS[2])),
        ),
        lambda p: p.isNotNull(),
    )
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return per_key.select(
        F.lit(table_name).alias("table_name"), key_text.alias("key_text"),
        F.explode(problems).alias("problem"), "versions",
    )
