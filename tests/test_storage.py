import os

import pytest
from pyspark.sql import functions as F

from oracle import spark_rows
from stratum.sources import tables as S
from stratum.sources.extract import ExtractError, extract_source


def test_overwrite_refuses_its_own_input(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(5).write.parquet(path)
    with pytest.raises(ValueError):
        S.write_overwrite(spark.read.parquet(path).filter("id > 1"), path)
    assert spark.read.parquet(path).count() == 5


def test_repartition_rewrites_only_when_needed(spark, small, scratch):
    src = S.table_path(small, "invoice_lines")
    dst = os.path.join(scratch, "by_date")
    assert S.repartition_table(spark, src, dst, ["DT_SID"]) == dst
    assert S.stored_partition_columns(spark, dst) == ["DT_SID"]
    assert S.repartition_table(spark, dst, os.path.join(scratch, "other"), ["DT_SID"]) == dst
    back = spark.read.parquet(dst).select(*spark.read.parquet(src).columns)
    assert spark_rows(back) == spark_rows(spark.read.parquet(src))


def test_backfill_by_key_is_resumable(spark, small, scratch):
    inv = S.read_named(spark, small, "invoice_lines")
    dst = os.path.join(scratch, "prod")
    S.copy_by_key(spark, inv.filter("DIV_SID < 230"), dst, "DIV_SID")
    S.copy_by_key(spark, inv, dst, "DIV_SID", exclude=[201])
    S.copy_by_key(spark, inv, dst, "DIV_SID", exclude=[201])
    got = spark.read.parquet(dst)
    expected = inv.filter("DIV_SID IS NOT NULL AND (DIV_SID <> 201 OR DIV_SID < 230)")
    assert spark_rows(got) == spark_rows(expected)


def test_legacy_dates_round_trip(spark, small, scratch):
    df = S.read_legacy_dates(spark, S.table_path(small, "calendar_days"))
    out = os.path.join(scratch, "cal")
    S.write_overwrite(df, out)
    assert spark_rows(S.read_legacy_dates(spark, out)) == spark_rows(df)
    old = {r.DT.isoformat() for r in df.filter(F.year("DT") < 1900).collect()}
    assert {"0001-01-01", "1582-10-04", "1899-12-31"} <= old


def test_extract_source_applies_where_and_window(spark, small):
    row = {"SourceTable": "invoice_lines", "ColumnList": "DIV_SID, LAST_LOADED_TS", "WhereClause": "DIV_SID <> 201",
           "LoadByDateColumnName": "last_loaded_ts", "LoadNumberOfDays": 1}
    out = extract_source(spark, row, small)
    assert out.columns == ["DIV_SID", "LAST_LOADED_TS"]
    assert out.filter("DIV_SID = 201").count() == 0
    newest = S.read_named(spark, small, "invoice_lines").agg(F.max("LAST_LOADED_TS")).first()[0]
    assert out.agg(F.min("LAST_LOADED_TS")).first()[0] >= newest.replace(day=newest.day - 1)
    with pytest.raises(ExtractError):
        extract_source(spark, {"SourceTable": "ledger_entries"}, small)


def test_header_csv_is_saved_as_a_table_on_first_read(spark, scratch):
    path = os.path.join(scratch, "mapping.csv")
    with open(path, "w") as f:
        # A made-up field mapping for the test.
        f.write("vsam_file_name,vsam_field_name,col_order,cobol_data_type,spark_data_type\n")
        f.write("mfr_x,QTY,1,PIC S9(9),int\n")
    schema = "vsam_file_name string, vsam_field_name string, col_order int, cobol_data_type string, spark_data_type string"
    first = S.read_csv(spark, path, schema, table="vsam_mapping_test")
    assert spark.catalog.tableExists("vsam_mapping_test")
    assert [tuple(r) for r in first.collect()] == [("mfr_x", "QTY", 1, "PIC S9(9)", "int")]
    again = S.read_csv(spark, path, schema, table="vsam_mapping_test")
    assert again.count() == 1
    S.drop_table(spark, "vsam_mapping_test")
    assert not spark.catalog.tableExists("vsam_mapping_test")


def test_text_partitions_keep_zeros_in_front(spark, small):
    from stratum.plans.storage_jobs import invoice_repartition_by_date

    lines = spark.read.parquet(f"{small}/invoice_lines.parquet")
    stored = invoice_repartition_by_date(spark, small, ("ITEM_NUMBER",))
    assert lines.where("ITEM_NUMBER <> ''").exceptAll(stored).isEmpty()
