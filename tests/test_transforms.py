import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.operators import transforms as T


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(
        [(1, "A", 10), (1, "B", 20), (2, "A", None), (3, None, 5)], "k int, code string, v int")


def test_codes_keys_and_counts(rows):
    assert T.filter_codes(rows, "code", ["A"]).count() == 2
    assert T.filter_codes(rows, "code", ["A"], negate=True).count() == 1
    assert {r.k for r in T.distinct_keys(rows, "k", exclude=[3]).collect()} == {1, 2}


def test_top_rows_sort_and_latest_per_key(rows):
    assert [r.v for r in T.top_rows(rows, [F.col("v").desc_nulls_last()], 2).collect()] == [20, 10]
    latest = {r.k: r.code for r in T.latest_per_key(rows, ["k"], [F.col("v").desc_nulls_last()]).collect()}
    assert latest == {1: "B", 2: "A", 3: None}
    once = T.dedupe_by_key(rows.unionByName(rows), ["k"])
    assert once.count() == 3 and {r.k: r.code for r in once.collect()}[1] == "A"


def test_project_stamp_append_and_transform(rows):
    p = T.project(rows, ["v", "k"], {"v": "value"})
    assert p.columns == ["value", "k"]
    stamped = T.stamp_constants(rows, {"code": "Z", "LOAD_TS": "x"})
    assert stamped.columns == ["k", "code", "v", "LOAD_TS"] and {r.code for r in stamped.collect()} == {"Z"}
    both = T.append_rows(rows, rows.select("v", "code", "k"))
    assert both.count() == 8 and both.columns == rows.columns
    fn = {("s", "t"): lambda df: df.filter("k = 1")}
    assert T.apply_table_transform(rows, "s", "t", fn).count() == 2
    assert T.apply_table_transform(rows, "s", "other", fn).count() == 4


def test_evolve_schema_adds_typed_nulls_and_moves_audit_last(spark):
    target = spark.createDataFrame([(1, "x", True)], "ID int, extra string, IS_CURRENT boolean")
    source = StructType.fromJson({"type": "struct", "fields": [
        {"name": "id", "type": "integer", "nullable": True, "metadata": {}},
        {"name": "amount", "type": "decimal(18,4)", "nullable": True, "metadata": {}},
        {"name": "IS_CURRENT", "type": "boolean", "nullable": True, "metadata": {}},
        {"name": "LAST_LOADED_TS", "type": "timestamp_ntz", "nullable": True, "metadata": {}}]})
    out = T.evolve_schema(target, source)
    assert out.columns == ["ID", "extra", "amount", "LAST_LOADED_TS", "IS_CURRENT"]
    assert out.schema["amount"].dataType.simpleString() == "decimal(18,4)"
    assert out.first().amount is None and out.first().extra == "x"


def test_cast_by_mapping(spark):
    # Made-up fixed-width extract fields.
    text = spark.createDataFrame([(" 0012 ", " 3.50", "x")], "QTY string, PRICE string, NOTE string")
    typed = T.cast_by_mapping(text, [("PRICE", 2, "decimal(9,2)"), ("QTY", 1, "int")])
    assert typed.columns == ["QTY", "PRICE", "NOTE"]
    r = typed.first()
    assert r.QTY == 12 and float(r.PRICE) == 3.5 and r.NOTE == "x"
    bad = spark.createDataFrame([("abc",)], "QTY string")
    assert T.cast_by_mapping(bad, [("QTY", 1, "int")]).first().QTY is None
    with pytest.raises(ValueError):
        T.cast_by_mapping(bad, [("MISSING", 1, "int")])
