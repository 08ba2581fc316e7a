"""Reports that the warehouse's planners, buyers and data stewards read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.keys import trimmed_int
from stratum.operators.history import END, NO_START, START, repair_history, valid_spans
from stratum.operators.joins import new_rows
from stratum.operators.transforms import current_rows, latest_per_key
from stratum.plans import facts, history_jobs
from stratum.plans.common import publish
from stratum.plans.facts import ORDER_JOIN_KEYS, OUTSTANDING_STATUSES
from stratum.plans.warehouse_jobs import HISTORY_KEYS, PO_OUTSTANDING_FACT_SQL, PO_RECEIVED_FACT_SQL
from stratum.session import run_dir
from stratum.sources.tables import read_named

# Reference SQL (DuckDB) for the order backlog: every version looked up at every load.
ORDER_BACKLOG_SQL = f"""
WITH t AS (SELECT DISTINCT EFFECTIVE_START_DATE AS as_of FROM po_detail WHERE EFFECTIVE_START_DATE < '{NO_START}'::TIMESTAMPTZ),
l AS (SELECT as_of, d.* FROM t JOIN po_detail d ON EFFECTIVE_START_DATE <= as_of AND as_of < EFFECTIVE_END_DATE
      QUALIFY row_number() OVER (PARTITION BY as_of, PO_NBR, PO_LEVEL, PO_LINE_NBR, DIV_ID ORDER BY EFFECTIVE_START_DATE DESC, DCSFPOD_SID DESC) = 1),
h AS (SELECT as_of, d.* FROM t JOIN po_header d ON EFFECTIVE_START_DATE <= as_of AND as_of < EFFECTIVE_END_DATE
      QUALIFY row_number() OVER (PARTITION BY as_of, PO_NBR, PO_LEVEL ORDER BY EFFECTIVE_START_DATE DESC, DCSFPOH_SID DESC) = 1)
SELECT as_of, DIV_ID, count(*) AS open_lines, sum(coalesce(TOTAL_ON_ORDER, 0))::BIGINT AS cases_on_order
FROM l JOIN h USING (as_of, PO_NBR, PO_LEVEL)
WHERE PO_STATUS_CODE IN ({", ".join(f"'{s}'" for s in OUTSTANDING_STATUSES)}) GROUP BY ALL
"""

# Reference SQL (DuckDB) for the weekly margins.
WEEKLY_SALES_MARGIN_SQL = f"""
SELECT DIV_SID, DEPT_CODE, FISCAL_YEAR, FISCAL_WEEK, count(*) AS lines, sum(QTY_SHIPPED)::BIGINT AS quantity,
       sum(SALES_AMT)::DECIMAL(28, 4) AS sales, sum(COST_AMT)::DECIMAL(28, 4) AS cost, sum(SALES_AMT - COST_AMT)::DECIMAL(28, 4) AS margin
FROM ({history_jobs.RAW_KEYED_MERGE_SQL}) i
LEFT JOIN (SELECT * FROM calendar_days WHERE IS_CURRENT QUALIFY row_number() OVER (
    PARTITION BY DT_SID ORDER BY FISCAL_YEAR DESC NULLS LAST, FISCAL_WEEK DESC NULLS LAST) = 1) c ON i.DT_SID = c.DT_SID
LEFT JOIN (SELECT * FROM po_detail WHERE IS_CURRENT QUALIFY row_number() OVER (
    PARTITION BY DIV_ID, ITEM_NUMBER ORDER BY EFFECTIVE_START_DATE DESC, DCSFPOD_SID DESC) = 1) d
  ON d.DIV_ID = i.DIV_SID AND d.ITEM_NUMBER = TRY_CAST(trim(i.ITEM_NUMBER) AS INTEGER)
GROUP BY ALL
"""

# Reference SQL (DuckDB) for the stock cover of each item.
STOCK_COVER_SQL = f"""
WITH o AS (
  SELECT DIV_ID, ITEM_NUMBER AS item_number, count(*) AS open_lines, sum(coalesce(TOTAL_ON_ORDER, 0))::BIGINT AS on_order,
         min(nullif(DELIVERY_DUE_YYDDD, 19000101)) AS next_delivery
  FROM ({PO_OUTSTANDING_FACT_SQL}) f WHERE IS_CURRENT AND ITEM_NUMBER IS NOT NULL GROUP BY ALL
), i AS (
  SELECT DIV_ID, RECORD_KEY AS item_number, TOTAL_BOH AS on_hand, AVG_WKLY_MVMNT AS weekly_movement FROM item_stock WHERE IS_CURRENT
  QUALIFY row_number() OVER (PARTITION BY DIV_ID, RECORD_KEY ORDER BY EFFECTIVE_START_DATE DESC, DCSFITM_SID DESC) = 1
)
SELECT DIV_ID, item_number, on_hand, weekly_movement, coalesce(open_lines, 0) AS open_lines, coalesce(on_order, 0) AS on_order, next_delivery,
       CASE WHEN weekly_movement > 0 THEN (on_hand + coalesce(on_order, 0))::DOUBLE / weekly_movement END AS weeks_of_cover
FROM i FULL JOIN o USING (DIV_ID, item_number)
"""

# Reference SQL (DuckDB) for the vendor scores.
VENDOR_DELIVERY_SQL = f"""
WITH f AS (
  SELECT *, RECEIVED_DT_SID <> 19000101 AND DELIVERY_DUE_DT_SID <> 19000101 AS dated,
         TOTAL_CASES_PRCHSD IS NOT NULL AND TOTAL_CASES_RCVD IS NOT NULL AS counted,
         date_diff('day', strptime(DELIVERY_DUE_DT_SID::VARCHAR, '%Y%m%d'), strptime(RECEIVED_DT_SID::VARCHAR, '%Y%m%d')) AS late
  FROM ({PO_RECEIVED_FACT_SQL}) x
)
SELECT VNDR_SID, count(*) AS lines, count(*) FILTER (dated) AS dated_lines, count(*) FILTER (dated AND late > 0) AS late_lines,
       avg(late) FILTER (dated) AS avg_days_late, sum(TOTAL_CASES_PRCHSD) FILTER (counted)::BIGINT AS cases_ordered,
       sum(TOTAL_CASES_RCVD) FILTER (counted)::BIGINT AS cases_received, count(*) FILTER (TOTAL_CASES_RCVD < TOTAL_CASES_PRCHSD) AS short_lines
FROM f GROUP BY VNDR_SID
"""

# Reference SQL (DuckDB) for the yearly sales.
GLOBAL_SALES_SQL = """
WITH t AS (SELECT DISTINCT ON (trx_id) * FROM transactions),
c AS (SELECT * FROM cities QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY population DESC NULLS LAST, country_code DESC NULLS LAST) = 1)
SELECT country_code, year(timezone('UTC', trx_ts))::INTEGER AS year, lower(trim(channel)) AS channel, count(*) AS transactions,
       sum(quantity)::BIGINT AS quantity, sum(amount)::DECIMAL(22, 2) AS amount
FROM t LEFT JOIN c ON t.city_id = c.city_id GROUP BY ALL
"""

#: Tables with the columns that refer to another table, and the columns they refer to.
REFERENCES = [
    ("transactions", ["city_id"], "cities", ["city_id"]),
    ("invoice_lines", ["DIV_SID"], "divisions", ["DIV_SID"]),
    ("po_detail", ["DIV_ID"], "divisions", ["DIV_SID"]),
    ("item_stock", ["DIV_ID"], "divisions", ["DIV_SID"]),
    ("invoice_lines", ["DT_SID"], "calendar_days", ["DT_SID"]),
    ("po_detail", ["PO_NBR", "PO_LEVEL"], "po_header", ["PO_NBR", "PO_LEVEL"]),
    ("stock_distribution", ["DIV_ID", "ITEM_NUMBER"], "item_stock", ["DIV_ID", "RECORD_KEY"]),
    ("weekly_item_history", ["DIV_CODE"], "divisions", ["DIV_ID"]),
]


def _dangling_sql(table: str, columns: list[str], target: str, keys: list[str]) -> str:
    text = " || '|' || ".join(f"trim({c}::VARCHAR)" for c in columns)
    match = " AND ".join(f"trim(t.{k}::VARCHAR) = trim(s.{c}::VARCHAR)" for c, k in zip(columns, keys))
    return (f"SELECT '{table}' AS table_name, '{','.join(columns)}' AS key_columns, {text} AS key_text, count(*) AS row_count "
            f"FROM {table} s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {match}) GROUP BY ALL")


# Reference SQL (DuckDB) for the keys without a match.
REFERENCE_CHECK_SQL = " UNION ALL ".join(_dangling_sql(*r) for r in REFERENCES)


def order_backlog(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Open order lines and cases on order of each division as of every load: ``as_of, DIV_ID, open_lines, cases_on_order``.

    A line adds to its division where it and an open header both hold, and is taken off where one of them
    ends. Running sums over these changes give the state between any two of them; loads then look up their own.
    No version is joined with all loads. Loads without an open line in a division have no row.
    """
    loads = detail.where(F.col(START) < F.lit(NO_START).cast("timestamp")).select(F.col(START).alias("as_of")).distinct()
    first, last = (F.lit(x) for x in loads.agg(F.min("as_of"), F.max("as_of")).first())
    lines = valid_spans(detail, HISTORY_KEYS["po_detail"], "DCSFPOD_SID")
    heads = valid_spans(header, ORDER_JOIN_KEYS, "DCSFPOH_SID").where(F.col("PO_STATUS_CODE").isin(OUTSTANDING_STATUSES))
    heads = heads.select(*ORDER_JOIN_KEYS, F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    cases = F.coalesce(F.col("TOTAL_ON_ORDER"), F.lit(0)).cast("long")
    opened, closed = F.greatest("valid_from", "_from"), F.least("valid_to", "_to")
    changes = (lines.join(heads, ORDER_JOIN_KEYS).where(opened < closed)
               .select("DIV_ID", F.explode(F.array(F.struct(opened.alias("at"), F.lit(1).alias("lines"), cases.alias("cases")),
                                                   F.struct(closed.alias("at"), F.lit(-1).alias("lines"), (-cases).alias("cases")))).alias("change"))
               .groupBy("DIV_ID", "change.at").agg(F.sum("change.lines").alias("lines"), F.sum("change.cases").alias("cases")))
    running = Window.partitionBy("DIV_ID").orderBy("at")
    states = changes.select("DIV_ID", "at", F.lead("at").over(running).alias("until"), F.sum("lines").over(running).alias("open_lines"),
                            F.sum("cases").over(running).alias("cases_on_order")).where((F.col("open_lines") > 0) & (F.col("at") <= last) & (F.col("until") > first))
    days = F.sequence(F.to_date(F.greatest("at", first)), F.to_date(F.least("until", last)))
    return (states.withColumn("day", F.explode(days)).join(loads.withColumn("day", F.to_date("as_of")), "day")
            .where("at <= as_of and as_of < until").select("as_of", "DIV_ID", "open_lines", "cases_on_order"))


def po_backlog_history(spark: SparkSession, root: str) -> DataFrame:
    """How the open purchase orders of each division developed from load to load."""
    return order_backlog(read_named(spark, root, "po_detail"), read_named(spark, root, "po_header"))


def curated_history_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repairs the curated history tables; returns every version's new end and whether it was set aside.

    Each table is written to ``<out>/<table>`` with all its columns: kept versions to the part ``set_aside=false``, the others to ``set_aside=true``.
    """
    out, found = out or run_dir(spark, "history_repair"), None
    for table, keys in HISTORY_KEYS.items():
        history = read_named(spark, root, table)
        repaired = publish(spark, repair_history(history, keys, history.columns[0]), "history_repair", table, ["set_aside"], out)
        rows = repaired.select(F.lit(table).alias("table_name"), F.col(history.columns[0]).cast("long").alias("version_id"),
                               START, END, "IS_CURRENT", F.col("set_aside").cast("boolean").alias("set_aside"))
        found = rows if found is None else found.unionByName(rows)
    return found


def sales_margin(lines: DataFrame, calendar: DataFrame, detail: DataFrame) -> DataFrame:
    """Sales, cost and margin of invoice ``lines`` by division, department and fiscal week.

    Week and department come from current rows, reduced to one per key before they are joined, so every line counts once.
    Lines without a match count under NULL; the margin covers lines that have both amounts.
    """
    weeks = latest_per_key(calendar.where("IS_CURRENT"), ["DT_SID"], [F.col("FISCAL_YEAR").desc_nulls_last(), F.col("FISCAL_WEEK").desc_nulls_last()])
    items = latest_per_key(detail.where("IS_CURRENT"), ["DIV_ID", "ITEM_NUMBER"], [F.col(START).desc(), F.col("DCSFPOD_SID").desc()])
    items = items.select(F.col("DIV_ID").alias("DIV_SID"), F.col("ITEM_NUMBER").alias("_item"), "DEPT_CODE")
    joined = (lines.withColumn("_item", trimmed_int("ITEM_NUMBER")).join(weeks.select("DT_SID", "FISCAL_YEAR", "FISCAL_WEEK"), "DT_SID", "left")
              .join(items, ["DIV_SID", "_item"], "left"))
    amount = "decimal(28,4)"
    return joined.groupBy("DIV_SID", "DEPT_CODE", "FISCAL_YEAR", "FISCAL_WEEK").agg(
        F.count("*").alias("lines"), F.sum("QTY_SHIPPED").alias("quantity"), F.sum("SALES_AMT").cast(amount).alias("sales"),
        F.sum("COST_AMT").cast(amount).alias("cost"), F.sum(F.col("SALES_AMT") - F.col("COST_AMT")).cast(amount).alias("margin"))


def weekly_sales_margin(spark: SparkSession, root: str) -> DataFrame:
    """Weekly margins from the latest state of every invoice line."""
    return sales_margin(history_jobs.raw_keyed_merge(spark, root), read_named(spark, root, "calendar_days"), read_named(spark, root, "po_detail"))


def stock_cover(stock: DataFrame, orders: DataFrame) -> DataFrame:
    """How many weeks each item lasts, counting what is on order, and when its next delivery is due.

    ``stock`` is the item history, ``orders`` the outstanding purchase-order fact. Items without orders and
    orders without an item have a row, too. Without a positive weekly movement there is no cover.
    """
    due = F.when(F.col("DELIVERY_DUE_YYDDD") != facts.OTHER_DATE_DEFAULT, F.col("DELIVERY_DUE_YYDDD"))
    opened = (current_rows(orders).where("ITEM_NUMBER is not null").groupBy("DIV_ID", F.col("ITEM_NUMBER").alias("item_number"))
              .agg(F.count("*").alias("open_lines"), F.sum("TOTAL_ON_ORDER").alias("on_order"), F.min(due).alias("next_delivery")))
    items = latest_per_key(current_rows(stock), ["DIV_ID", "RECORD_KEY"], [F.col(START).desc(), F.col("DCSFITM_SID").desc()]).select(
        "DIV_ID", F.col("RECORD_KEY").alias("item_number"), F.col("TOTAL_BOH").alias("on_hand"), F.col("AVG_WKLY_MVMNT").alias("weekly_movement"))
    none = F.lit(0).cast("long")
    joined = items.join(opened, ["DIV_ID", "item_number"], "full").withColumns({c: F.coalesce(c, none) for c in ("open_lines", "on_order")})
    cover = F.when(F.col("weekly_movement") > 0, (F.col("on_hand") + F.col("on_order")).cast("double") / F.col("weekly_movement"))
    return joined.select("DIV_ID", "item_number", "on_hand", "weekly_movement", "open_lines", "on_order", "next_delivery", cover.alias("weeks_of_cover"))


def stock_cover_report(spark: SparkSession, root: str) -> DataFrame:
    detail, header, stock = (read_named(spark, root, t) for t in ("po_detail", "po_header", "item_stock"))
    return stock_cover(stock, facts.purchase_orders_outstanding(detail, header))


def vendor_scores(received: DataFrame) -> DataFrame:
    """Per vendor of the received purchase-order fact: lines that came late and by how many days, and lines that came short.

    Lines without a receipt or a due date don't count towards lateness, and early ones count as negative days.
    """
    day = {c: F.to_date(F.col(c).cast("string"), "yyyyMMdd") for c in ("RECEIVED_DT_SID", "DELIVERY_DUE_DT_SID")}
    dated = (F.col("RECEIVED_DT_SID") != facts.OTHER_DATE_DEFAULT) & (F.col("DELIVERY_DUE_DT_SID") != facts.OTHER_DATE_DEFAULT)
    late = F.when(dated, F.date_diff(day["RECEIVED_DT_SID"], day["DELIVERY_DUE_DT_SID"]))
    bought, came = F.col("TOTAL_CASES_PRCHSD"), F.col("TOTAL_CASES_RCVD")
    return received.withColumn("_late", late).groupBy("VNDR_SID").agg(
        F.count("*").alias("lines"), F.count("_late").alias("dated_lines"), F.count_if(F.col("_late") > 0).alias("late_lines"),
        F.avg("_late").alias("avg_days_late"), F.sum(F.when(came.isNotNull(), bought)).alias("cases_ordered"),
        F.sum(F.when(bought.isNotNull(), came)).alias("cases_received"), F.count_if(came < bought).alias("short_lines"))


def vendor_delivery_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return vendor_scores(facts.purchase_orders_received(read_named(spark, root, "po_detail"), read_named(spark, root, "po_header")))


def yearly_sales(transactions: DataFrame, cities: DataFrame) -> DataFrame:
    """Sales by country, calendar year (UTC) and channel; transactions loaded twice count once.

    Transactions are added up by city before the join, so that a city with very many of them is a few rows there. Of
    conflicting rows of a city, the one with the largest population counts.
    """
    year = F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("trx_ts") / 86400).cast("int")))
    sums = [F.sum("transactions").alias("transactions"), F.sum("quantity").alias("quantity"), F.sum("amount").cast("decimal(22,2)").alias("amount")]
    by_city = (transactions.dropDuplicates(["trx_id"]).groupBy("city_id", year.alias("year"), F.lower(F.trim("channel")).alias("channel"))
               .agg(F.count("*").alias("transactions"), F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")))
    best = latest_per_key(cities, ["city_id"], [F.col("population").desc_nulls_last(), F.col("country_code").desc_nulls_last()])
    return by_city.join(best.select("city_id", "country_code"), "city_id", "left").groupBy("country_code", "year", "channel").agg(*sums)


def global_sales_report(spark: SparkSession, root: str) -> DataFrame:
    return yearly_sales(read_named(spark, root, "transactions"), read_named(spark, root, "cities"))


def dangling_keys(table: DataFrame, columns: list[str], target: DataFrame, keys: list[str]) -> DataFrame:
    """Values of ``columns`` that match no ``keys`` of ``target``, as ``key_text``, with their ``row_count``; texts are compared without spaces around them.

    Equal keys are added up before the comparison. A NULL part never matches and makes ``key_text`` NULL.
    """
    def plain(df: DataFrame, names: list[str]) -> list:
        return [(F.trim(c) if df.schema[c].dataType.simpleString() == "string" else F.col(c)).alias(f"k{i}") for i, c in enumerate(names)]

    names = [f"k{i}" for i in range(len(columns))]
    found = table.groupBy(*plain(table, columns)).agg(F.count("*").alias("row_count"))
    parts = [x for c in names for x in (F.lit("|"), F.col(c).cast("string"))][1:]
    return new_rows(found, target.select(*plain(target, keys)).distinct(), names).select(F.concat(*parts).alias("key_text"), "row_count")


def warehouse_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Every key in facts and histories that points to no row of the table it refers to."""
    found = None
    for table, columns, target, keys in REFERENCES:
        own = dangling_keys(read_named(spark, root, table), columns, read_named(spark, root, target), keys).select(
            F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("key_columns"), "key_text", "row_count")
        found = own if found is None else found.unionByName(own)
    return found
