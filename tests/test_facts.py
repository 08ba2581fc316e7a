import datetime as dt

from pyspark.sql import functions as F

from oracle import compare, duck_connection
from stratum.plans import warehouse_jobs as J

UTC = dt.timezone.utc


def test_fact_queries_match_reference_sql(spark, small):
    con = duck_connection(small, ["po_detail", "po_header", "weekly_item_history", "calendar_days",
                                  "invoice_lines", "item_stock", "stock_distribution"])
    cases = [
        (J.po_outstanding_fact, J.PO_OUTSTANDING_FACT_SQL), (J.po_received_fact, J.PO_RECEIVED_FACT_SQL),
        (J.ordinal_date_decode, J.ORDINAL_DATE_DECODE_SQL),
        (J.item_history_weekly_fact, J.ITEM_HISTORY_WEEKLY_FACT_SQL),
        (J.calendar_rekey, J.CALENDAR_REKEY_SQL), (J.invoice_date_rekey, J.INVOICE_DATE_REKEY_SQL),
        (J.history_integrity_report, J.HISTORY_INTEGRITY_REPORT_SQL),
    ]
    for fn, sql in cases:
        ok, msg = compare(fn(spark, small), con, sql)
        assert ok, f"{fn.__name__}: {msg}"


def _extra_matches(item, dist):
    cur_item = item.filter("IS_CURRENT").select("DIV_ID", "RECORD_KEY")
    cur_dist = dist.filter("IS_CURRENT").groupBy("DIV_ID", "ITEM_NUMBER").count().filter("count > 1")
    joined = cur_item.join(cur_dist, (cur_item.DIV_ID == cur_dist.DIV_ID) & (cur_item.RECORD_KEY == cur_dist.ITEM_NUMBER))
    return joined.select(F.sum(F.col("count") - 1)).first()[0] or 0
