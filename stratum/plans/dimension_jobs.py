"""Jobs that load staged and mainframe data into the warehouse's snapshots and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import merge as M
from stratum.operators.joins import lookup_surrogate_keys
from stratum.operators.transforms import cast_by_mapping
from stratum.session import run_dir
from stratum.sources.tables import read_named, write_overwrite

WEEKLY_KEYS = ["HISTORY_ITEM_SID", "HISTORY_RECORD_TYPE", "HISTORY_DATE_YYDDD"]
WEEKLY_VALUES = [
    "HISTORY_MOVEMENT_QTY", "HISTORY_OUT_OF_STOCK_QTY", "HISTORY_DISTRIBUTION_QTY", "HISTORY_BOH_TOTAL",
    "HISTORY_PROMOTION_FLAG", "HISTORY_DEAL_FLAG", "HISTORY_PO_RCVD_PROMO", "HISTORY_COST_EFFECTIVE_DAY",
    "HISTORY_DEAL_EFFECTIVE_DAY", "HISTORY_NUMBER_HITS", "HISTORY_LIST_TYPE", "HISTORY_DEAL_AMT", "HISTORY_BOH_TURN",
    "HISTORY_BOH_BUYIN", "HISTORY_BOH_PROMO", "HISTORY_SEAS_FCST_FLAG", "HISTORY_BUFFER_STK_FLAG",
    "HISTORY_SPECIAL_FLAG", "HISTORY_CURRENT_LIST",
]
_WEEKLY_KEY_LIST = "HISTORY_ITEM_SID, HISTORY_RECORD_TYPE, HISTORY_DATE_YYDDD"

# Reference SQL (DuckDB) for the weekly snapshot.
WEEKLY_SNAPSHOT_SQL = f"""
WITH div AS (SELECT trim(DIV_ID) AS code, DIV_PART FROM divisions WHERE IS_CURRENT),
items AS (
  SELECT i.DCSFITM_SID AS ITEM_SID, i.RECORD_KEY AS ITEM_NUM, d.DIV_PART
  FROM item_stock i JOIN divisions d ON i.DIV_ID = d.DIV_SID AND d.IS_CURRENT WHERE i.IS_CURRENT
),
res AS (
  SELECT it.ITEM_SID AS HISTORY_ITEM_SID, w.*
  FROM weekly_item_history w JOIN div ON trim(w.DIV_CODE) = div.code
  JOIN items it ON it.DIV_PART = div.DIV_PART AND it.ITEM_NUM = TRY_CAST(trim(w.HISTORY_ITEM_NUMBER) AS INTEGER)
),
d AS (SELECT DISTINCT {_WEEKLY_KEY_LIST}, {', '.join(WEEKLY_VALUES)}, LAST_LOADED_TS FROM res),
c AS (SELECT *, count(*) OVER (PARTITION BY {_WEEKLY_KEY_LIST}, LAST_LOADED_TS) AS n FROM d),
l AS (SELECT *, row_number() OVER (PARTITION BY {_WEEKLY_KEY_LIST} ORDER BY LAST_LOADED_TS DESC) AS rn FROM c WHERE n = 1)
SELECT {_WEEKLY_KEY_LIST}, {', '.join(WEEKLY_VALUES)} FROM l WHERE rn = 1
"""

# Reference SQL (DuckDB) for the typed vendor extract.
VENDOR_EXTRACT_SQL = """
SELECT TRY_CAST(trim(VENDOR_NBR) AS INTEGER) AS VENDOR_NBR, trim(VENDOR_NAME) AS VENDOR_NAME, trim(STATUS_CODE) AS STATUS_CODE,
       TRY_CAST(trim(LEAD_TIME_DAYS) AS INTEGER) AS LEAD_TIME_DAYS, TRY_CAST(trim(MIN_ORDER_AMT) AS DECIMAL(11, 2)) AS MIN_ORDER_AMT,
       TRY_CAST(trim(LAST_PO_NBR) AS BIGINT) AS LAST_PO_NBR, TRY_CAST(trim(CONTRACT_DATE) AS DATE) AS CONTRACT_DATE, RECORD_NBR, LAST_LOADED_TS
FROM vendor_extract
"""


def item_dimension(items: DataFrame, divisions: DataFrame) -> DataFrame:
    """The current items, keyed by their division's part."""
    div = divisions.filter(F.col("IS_CURRENT")).select(F.col("DIV_SID"), F.col("DIV_PART"))
    cur = items.filter(F.col("IS_CURRENT"))
    return cur.join(div, cur["DIV_ID"] == div["DIV_SID"], "inner").select(
        F.col("DCSFITM_SID").alias("ITEM_SID"), F.col("RECORD_KEY").alias("ITEM_NUM"), F.col("DIV_PART"),
        F.col("IS_CURRENT"))


def weekly_snapshot_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replays the weekly item history into the snapshot fact, one row per item, record type and date.

    Rows of one key that conflict within a batch don't count; they go to ``<out>/quarantine`` with their reason.
    """
    out, staging, divisions = out or run_dir(spark, "weekly_snapshot"), read_named(spark, root, "weekly_item_history"), read_named(spark, root, "divisions")
    resolved = lookup_surrogate_keys(staging, divisions, item_dimension(read_named(spark, root, "item_stock"), divisions))
    write_overwrite(M.clean_batch(resolved, WEEKLY_KEYS, WEEKLY_VALUES, "LAST_LOADED_TS").quarantined, f"{out}/quarantine")
    return M.snapshot_from_batches(resolved, WEEKLY_KEYS, WEEKLY_VALUES)


def typed_extract(spark: SparkSession, root: str, table: str = "vendor_extract", schema: str = "mfr") -> DataFrame:
    """A mainframe extract with its text fields typed as the field mapping table says, in the mapping's order."""
    fields = read_named(spark, root, "vsam_mapping").where(F.col("vsam_file_name") == f"{schema}_{table}")
    mapping = [(r.vsam_field_name, r.col_order, r.spark_data_type) for r in fields.select("vsam_field_name", "col_order", "spark_data_type").distinct().collect()]
    return cast_by_mapping(read_named(spark, root, table), mapping)
