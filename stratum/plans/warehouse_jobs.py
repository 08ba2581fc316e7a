"""Warehouse jobs over the stored curated tables: facts, decodings and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.dates import (
    KEY_DATE_DEFAULT,
    OTHER_DATE_DEFAULT,
    ordinal_to_date,
    ordinal_to_date_key,
)
from stratum.functions.hashing import row_hash
from stratum.operators.integrity import history_violations
from stratum.operators.joins import remap_key
from stratum.operators.transforms import dedupe_by_key, rekey_date_dim
from stratum.plans import facts
from stratum.plans.common import publish
from stratum.sources.tables import read_named

INVOICE_KEYS = ["DIV_SID", "INVC_NUM", "DT_SID", "SEQ_NUM"]
INVOICE_VALUES = ["ITEM_NUMBER", "CUST_NUM", "QTY_SHIPPED", "SALES_AMT", "COST_AMT"]

# Keys of the curated history tables.
HISTORY_KEYS = {
    "po_header": ["PO_NBR", "PO_LEVEL"],
    "po_detail": ["PO_NBR", "PO_LEVEL", "PO_LINE_NBR", "DIV_ID"],
    "item_stock": ["DIV_ID", "RECORD_KEY"],
    "stock_distribution": ["DIV_ID", "ITEM_NUMBER"],
}

# Columns holding mainframe ordinal dates, per table.
ORDINAL_COLUMNS = {
    "po_detail": ["KEY_DATE_YYDDD", "RCVD_YYDDD"],
    "po_header": ["DELIVERY_DUE_YYDDD", "ORDERED_YYDDD"],
    "weekly_item_history": ["HISTORY_DATE_YYDDD"],
}


def _key_sql(v: str, default: int) -> str:
    jan1 = f"make_date(least(greatest({v} // 1000, 1), 9999)::INTEGER, 1, 1)"
    day = f"({jan1} + ({v} % 1000)::INTEGER)"
    return (f"CASE WHEN {v} IS NOT NULL AND {v} // 1000 BETWEEN 1 AND 9999 AND {v} >= 0 "
            f"AND {day} BETWEEN DATE '1997-01-01' AND DATE '2049-12-31' "
            f"THEN (year({day}) * 10000 + month({day}) * 100 + day({day}))::INTEGER ELSE {default} END")


def _true_date_sql(v: str) -> str:
    y = f"({v} // 1000)"
    d = f"({v} % 1000)"
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    return (f"CASE WHEN {v} BETWEEN 1000000 AND 9999999 AND {d} >= 1 "
            f"AND {d} <= CASE WHEN {leap} THEN 366 ELSE 365 END "
            f"THEN make_date({y}::INTEGER, 1, 1) + ({d} - 1)::INTEGER END")


def _po_lines_sql(status_list: str) -> str:
    return f"""
WITH j AS (
  SELECT d.*, h.PO_STATUS_CODE, h.DELIVERY_DUE_HHMM, h.INVOICE_COST_CODE_1, h.AMOUNT_1,
         h.AMOUNT_TYPE_CODE_1, h.INVENTORY_COST_CODE_1, h.DCSFPOH_SID,
         h.IS_CURRENT AS H_IS_CURRENT, h.EFFECTIVE_START_DATE AS H_START,
         {_key_sql('d.KEY_DATE_YYDDD', KEY_DATE_DEFAULT)} AS KEY_DT,
         {_key_sql('d.RCVD_YYDDD', OTHER_DATE_DEFAULT)} AS RCVD_DT,
         {_key_sql('h.DELIVERY_DUE_YYDDD', OTHER_DATE_DEFAULT)} AS DUE_DT,
         {_key_sql('h.ORDERED_YYDDD', OTHER_DATE_DEFAULT)} AS ORDERED_DT
  FROM po_detail d JOIN po_header h ON d.PO_NBR = h.PO_NBR AND d.PO_LEVEL = h.PO_LEVEL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY PO_NBR, PO_LINE_NBR, DIV_ID ORDER BY KEY_DT DESC,
         IS_CURRENT DESC, EFFECTIVE_START_DATE DESC, H_IS_CURRENT DESC, H_START DESC,
         DCSFPOD_SID DESC, DCSFPOH_SID DESC) AS rn
  FROM j
)
SELECT * FROM r WHERE rn = 1 AND PO_STATUS_CODE IN ({status_list})"""


def _quoted(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


# Reference SQL (DuckDB) for the outstanding purchase-order fact.
PO_OUTSTANDING_FACT_SQL = f"""
SELECT DIV_ID, VENDOR_NUMBER, ITEM_NUMBER, KEY_DT AS KEY_DATE_YYDDD, PO_NBR, PO_LEVEL, PO_LINE_NBR,
  PO_LINE_NBR_SUFFIX, PO_KEY_STATUS, SHIPTO_DIVISION, SHIPTO_WHSE, BUYER_IDX, DEPT_CODE, TOTAL_BOH,
  TOTAL_ON_ORDER, TOTAL_CASES_PRCHSD, TOTAL_CASES_RCVD, TOTAL_WEIGHT_RCVD, RCVD_DT AS RCVD_YYDDD,
  RCVD_HHMM, PO_STATUS_CODE, DUE_DT AS DELIVERY_DUE_YYDDD, ORDERED_DT AS ORDERED_YYDDD,
  CASES_AVAILABLE, WTD_MOVEMENT, WTD_STOCKOUT, ACTUAL_ORDER_TYPE_1, ACTUAL_ORDER_QTY_1,
  INVENTORY_COST, INVOICE_COST, INVOICE_COST_CODE_1, AMOUNT_1, AMOUNT_TYPE_CODE_1,
  INVENTORY_COST_CODE_1, BOH_AT_RCVNG, EXCEPTION_CASES, BACKORDER_RCVNG_CODE, GALLONS_PER_CASE,
  NEXT_COST, LAST_RECEIVED_COST, DEAL_NUMBER, DEAL_ON_ORDER_QTY, ORIG_PO_BRACKET, ITEM_LIST_COST,
  DISPERSED_FLAG, EFFECTIVE_START_DATE, EFFECTIVE_END_DATE, IS_CURRENT
FROM ({_po_lines_sql(_quoted(facts.OUTSTANDING_STATUSES))}) x
"""

# Reference SQL (DuckDB) for the received purchase-order fact.
PO_RECEIVED_FACT_SQL = f"""
SELECT DIV_ID AS DIV_SID, VENDOR_NUMBER AS VNDR_SID, ITEM_NUMBER AS ITEM_SID, KEY_DT AS DT_SID,
  PO_NBR, PO_LEVEL, PO_LINE_NBR, PO_LINE_NBR_SUFFIX, PO_KEY_STATUS, KEY_DT AS KEY_DT_SID,
  SHIPTO_DIVISION, SHIPTO_WHSE, BUYER_IDX, DEPT_CODE, TOTAL_BOH, TOTAL_ON_ORDER, TOTAL_CASES_PRCHSD,
  TOTAL_CASES_RCVD, TOTAL_WEIGHT_RCVD, RCVD_DT AS RECEIVED_DT_SID, RCVD_HHMM AS RECEIVED_HHMM,
  PO_STATUS_CODE, DUE_DT AS DELIVERY_DUE_DT_SID, DELIVERY_DUE_HHMM, ORDERED_DT AS ORDERED_DT_SID,
  CASES_AVAILABLE, WTD_MOVEMENT, WTD_STOCKOUT, ACTUAL_ORDER_TYPE_1, ACTUAL_ORDER_QTY_1,
  INVENTORY_COST, INVOICE_COST, INVOICE_COST_CODE_1, AMOUNT_1, AMOUNT_TYPE_CODE_1,
  INVENTORY_COST_CODE_1, BOH_AT_RCVNG, EXCEPTION_CASES, BACKORDER_RCVNG_CODE, GALLONS_PER_CASE,
  NEXT_COST, LAST_RECEIVED_COST, DEAL_NUMBER, DEAL_ON_ORDER_QTY, ORIG_PO_BRACKET, ITEM_LIST_COST,
  DISPERSED_FLAG, IS_CURRENT
FROM ({_po_lines_sql(_quoted(facts.RECEIVED_STATUSES))}) x
"""

# Reference SQL (DuckDB) for decoding every stored ordinal date.
ORDINAL_DATE_DECODE_SQL = f"""
WITH v AS (
  SELECT KEY_DATE_YYDDD AS o FROM po_detail UNION SELECT RCVD_YYDDD FROM po_detail
  UNION SELECT DELIVERY_DUE_YYDDD FROM po_header UNION SELECT ORDERED_YYDDD FROM po_header
  UNION SELECT HISTORY_DATE_YYDDD FROM weekly_item_history
)
SELECT o::INTEGER AS ordinal, {_true_date_sql('o')} AS true_date,
       {_key_sql('o', KEY_DATE_DEFAULT)} AS key_date, {_key_sql('o', OTHER_DATE_DEFAULT)} AS other_date
FROM v WHERE o IS NOT NULL
"""

# Reference SQL (DuckDB) for the weekly item history fact.
ITEM_HISTORY_WEEKLY_FACT_SQL = f"""
SELECT DCSFHIS_SID AS HISTORY_ITEM_SID, * EXCLUDE (DCSFHIS_SID, HISTORY_DATE_YYDDD),
       strftime({_true_date_sql('HISTORY_DATE_YYDDD')}, '%Y%m%d') AS HISTORY_DATE_YYDDD
FROM weekly_item_history
"""

# Reference SQL (DuckDB) for the re-keyed date dimension.
CALENDAR_REKEY_SQL = """
SELECT (year(DT) * 10000 + month(DT) * 100 + day(DT))::INTEGER AS DT_SID, DT, DAY_NAME, FISCAL_YEAR,
       FISCAL_WEEK, IS_CURRENT, LAST_LOADED_TS, DT_SID AS OLD_DT_SID
FROM calendar_days
"""

# Reference SQL (DuckDB) for invoice lines re-keyed through current calendar rows.
INVOICE_DATE_REKEY_SQL = """
SELECT i.DIV_SID, i.INVC_NUM, (year(c.DT) * 10000 + month(c.DT) * 100 + day(c.DT))::INTEGER AS DT_SID,
       i.SEQ_NUM, i.ITEM_NUMBER, i.CUST_NUM, i.QTY_SHIPPED, i.SALES_AMT, i.COST_AMT, i.LAST_LOADED_TS
FROM invoice_lines i JOIN calendar_days c ON i.DT_SID = c.DT_SID AND c.IS_CURRENT
"""


def _integrity_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    key_text = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in keys)
    return f"""
SELECT '{table}' AS table_name, {key_text} AS key_text, p.problem, count(*)::INTEGER AS versions
FROM (
  SELECT *, max(CASE WHEN EFFECTIVE_END_DATE > EFFECTIVE_START_DATE THEN EFFECTIVE_END_DATE END)
         OVER (PARTITION BY {k} ORDER BY EFFECTIVE_START_DATE, EFFECTIVE_END_DATE
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM {table}
) t
JOIN (SELECT 'several_current' AS problem UNION ALL SELECT 'overlap' UNION ALL SELECT 'end_before_start') p ON TRUE
GROUP BY {k}, p.problem
HAVING (p.problem = 'several_current' AND sum(CASE WHEN IS_CURRENT THEN 1 ELSE 0 END) > 1)
    OR (p.problem = 'overlap' AND max(CASE WHEN EFFECTIVE_END_DATE > EFFECTIVE_START_DATE
                                        AND EFFECTIVE_START_DATE < prev_end THEN 1 ELSE 0 END) = 1)
    OR (p.problem = 'end_before_start' AND max(CASE WHEN EFFECTIVE_END_DATE <= EFFECTIVE_START_DATE
                                                    THEN 1 ELSE 0 END) = 1)"""


# Reference SQL (DuckDB) for the history integrity report over the four curated tables.
HISTORY_INTEGRITY_REPORT_SQL = " UNION ALL ".join(_integrity_sql(t, k) for t, k in HISTORY_KEYS.items())


def po_outstanding_fact(spark: SparkSession, root: str) -> DataFrame:
    detail, header = read_named(spark, root, "po_detail"), read_named(spark, root, "po_header")
    return publish(spark, facts.purchase_orders_outstanding(detail, header), "po_facts",
                   "purchase_order_outstanding_fct")


def po_received_fact(spark: SparkSession, root: str) -> DataFrame:
    detail, header = read_named(spark, root, "po_detail"), read_named(spark, root, "po_header")
    return publish(spark, facts.purchase_orders_received(detail, header), "po_facts",
                   "purchase_order_received_fct")


def item_history_weekly_fact(spark: SparkSession, root: str) -> DataFrame:
    fact = facts.item_history_weekly(read_named(spark, root, "weekly_item_history"))
    return publish(spark, fact, "weekly_fact", "item_history_weekly_snpsht_fct")


def inventory_daily_fact(spark: SparkSession, root: str) -> DataFrame:
    item, dist = read_named(spark, root, "item_stock"), read_named(spark, root, "stock_distribution")
    return publish(spark, facts.inventory_daily(item, dist), "inventory", "item_inventory_daily_snpsht_fct")


def inventory_hourly_fact(spark: SparkSession, root: str) -> DataFrame:
    item, dist = read_named(spark, root, "item_stock"), read_named(spark, root, "stock_distribution")
    return publish(spark, facts.inventory_hourly(item, dist), "inventory", "item_inventory_hourly_snpsht_fct")


def ordinal_date_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct stored ordinal date with its true date and both warehouse keys."""
    values = None
    for table, cols in ORDINAL_COLUMNS.items():
        df = read_named(spark, root, table)
        for c in cols:
            part = df.select(F.col(c).cast("int").alias("ordinal"))
            values = part if values is None else values.unionByName(part)
    distinct = values.filter(F.col("ordinal").isNotNull()).distinct()
    return distinct.select(
        "ordinal",
        ordinal_to_date("ordinal").alias("true_date"),
        ordinal_to_date_key("ordinal", KEY_DATE_DEFAULT).alias("key_date"),
        ordinal_to_date_key("ordinal", OTHER_DATE_DEFAULT).alias("other_date"),
    )


def calendar_rekey(spark: SparkSession, root: str) -> DataFrame:
    return rekey_date_dim(read_named(spark, root, "calendar_days"))


def rekey_invoice_dates(invoices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Invoice lines with the legacy date key replaced by ``yyyyMMdd``; unknown keys dropped."""
    lookup = rekey_date_dim(calendar)
    return remap_key(invoices, lookup, key="DT_SID", old="OLD_DT_SID", new="DT_SID")


def invoice_date_rekey(spark: SparkSession, root: str) -> DataFrame:
    return rekey_invoice_dates(read_named(spark, root, "invoice_lines"), read_named(spark, root, "calendar_days"))


def history_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    parts = [history_violations(read_named(spark, root, t), t, k) for t, k in HISTORY_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def item_dim_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Rewrites the item dimension with one row per item SID, the latest version winning."""
    items = read_named(spark, root, "item_stock")
    order = [F.col("IS_CURRENT").desc(), F.col("EFFECTIVE_START_DATE").desc(), F.col("LAST_LOADED_TS").desc()]
    return publish(spark, dedupe_by_key(items, ["DCSFITM_SID"], order), "item_dim", "item_dim")


def row_change_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice line with a SHA-256 fingerprint of its business values."""
    inv = read_named(spark, root, "invoice_lines")
    return inv.select(*INVOICE_KEYS, "LAST_LOADED_TS", row_hash(*INVOICE_VALUES).alias("fingerprint"))
