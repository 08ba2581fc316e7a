"""What a type-2 history says at each instant, and how to put a damaged one right."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.transforms import latest_per_key

START, END, CURRENT = "EFFECTIVE_START_DATE", "EFFECTIVE_END_DATE", "IS_CURRENT"
OPEN_END = "9999-12-31 23:59:59Z"
#: Versions that start here or later are placeholders.
NO_START = "2400-01-01 00:00:00Z"


def valid_spans(history: DataFrame, keys: list[str], version_id: str) -> DataFrame:
    """``history`` with the spans ``valid_from`` to ``valid_to`` (exclusive) in which each version holds for its key.

    Of several versions that cover an instant, the one with the latest start holds, then the one with the largest
    ``version_id``. A version's span ends where the next one starts; if it outlasts the next, it holds
    again afterwards, so it may have several rows. Versions that never hold have none.
    """
    order = Window.partitionBy(*keys).orderBy(START, version_id)
    before = F.max(END).over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = (history.where(F.col(END) > F.col(START))
              .withColumns({"_next": F.lead(START).over(order), "_outlasted": F.coalesce(F.col(END) < before, F.lit(False))})
              .withColumn("_outlasted", F.max("_outlasted").over(Window.partitionBy(*keys))))
    plain = (marked.where("not _outlasted").withColumns({"valid_from": F.col(START), "valid_to": F.least(END, "_next")})
             .where("valid_from < valid_to"))
    # The few keys with versions inside others: cut their time at every start and end, and look up who holds in each part.
    rest = marked.where("_outlasted")
    cuts = rest.select(*keys, F.explode(F.array(START, END)).alias("valid_from")).distinct()
    parts = cuts.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")))
    covering = parts.join(rest, keys).where((F.col(START) <= F.col("valid_from")) & (F.col(END) > F.col("valid_from")))
    held = latest_per_key(covering, [*keys, "valid_from"], [F.col(START).desc(), F.col(version_id).desc()])
    return plain.unionByName(held).select(*history.columns, "valid_from", "valid_to")


def repair_history(history: DataFrame, keys: list[str], version_id: str) -> DataFrame:
    """``history`` with one version of a key at a time, and ``set_aside`` for versions that can't be kept.

    Set aside, and otherwise left as they are: placeholders, versions that end at or before their start, and of several with
    one start all but the largest ``version_id``. A kept version ends no later than the next one starts, and is current
    exactly if it is still open. Repairing the kept versions again changes nothing.
    """
    usable = (F.col(START) < F.lit(NO_START).cast("timestamp")) & (F.col(END) > F.col(START))
    following = F.lead(START).over(Window.partitionBy(*keys, "_usable").orderBy(START, version_id))
    end = F.when(F.col("set_aside"), F.col(END)).otherwise(F.least(END, "_next"))
    current = F.when(F.col("set_aside"), F.col(CURRENT)).otherwise(end == F.lit(OPEN_END).cast("timestamp"))
    return (history.withColumn("_usable", usable).withColumn("_next", following)
            .withColumn("set_aside", ~F.col("_usable") | F.coalesce(F.col("_next") == F.col(START), F.lit(False)))
            .withColumns({END: end, CURRENT: current}).select(*history.columns, "set_aside"))
