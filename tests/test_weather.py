import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from oracle import compare, duck_connection, spark_rows
from stratum.plans import weather_jobs as J
from stratum.streaming import weather as W

UTC = dt.timezone.utc


def _bodies(spark, bodies):
    rows = [(b.encode("utf-8") if isinstance(b, str) else b, dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC))
            for b in bodies]
    return spark.createDataFrame(rows, "body binary, enqueuedTime timestamp")


def test_parse_rules(spark):
    # Made-up sensor messages covering the payload edge cases.
    bodies = [
        '{"temperature": 20, "humidity": 60, "windSpeed": 10, "windDirection": "NW", "precipitation": 0, '
        '"conditions": "Partly Cloudy"}',
        '{"temperature": 21.5, "humidity": "49", "windSpeed": 3}',
        '{"Temperature": 5, "temperature": null, "stationId": "ws-1", "conditions": " Nébuleux "}',
        '{"temperature": 1',
        "7",
        "null",
        "",
        None,
    ]
    got = W.to_silver(_bodies(spark, bodies)).collect()
    assert len(got) == len(bodies)
    assert tuple(got[0])[:6] == (20, 60, 10, "NW", 0, "Partly Cloudy")
    assert (got[1].temperature, got[1].humidity, got[1].windSpeed) == (None, None, 3)
    assert got[2].temperature is None and got[2].conditions == " Nébuleux "
    for r in got[3:]:
        assert all(r[f] is None for f in W.PAYLOAD_FIELDS)
    assert all(r.timestamp is not None for r in got)


def test_batch_averages_match_reference_sql(spark, small):
    con = duck_connection(small, ["weather_messages"])
    ok, msg = compare(J.window_averages_batch(spark, small), con, J.WINDOW_AVERAGES_BATCH_SQL)
    assert ok, msg


def test_late_messages_match_ordered_reference(spark, medium):
    con = duck_connection(medium, [])
    con.execute(f"CREATE VIEW weather_messages_ordered AS SELECT * FROM read_parquet("
                f"'{medium}/weather_messages.parquet', file_row_number = true)")
    ok, msg = compare(J.late_messages(spark, medium), con, J.LATE_MESSAGES_SQL)
    assert ok, msg


def test_late_messages_small_chunks_agree(spark, medium):
    whole = spark_rows(J.late_messages(spark, medium))
    chunked = spark_rows(W.late_messages(J.messages(spark, medium), chunk_rows=97))
    assert whole == chunked


def _write_messages(folder, name, rows):
    schema = pa.schema([("sequence_number", pa.int64()), ("partition", pa.string()),
                        ("enqueued_time", pa.timestamp("us", tz="UTC")), ("partition_key", pa.string()),
                        ("body", pa.binary())])
    arrays = list(zip(*rows)) if rows else [[] for _ in schema]
    pq.write_table(pa.table([pa.array(a, t.type) for a, t in zip(arrays, schema)], schema=schema),
                   os.path.join(folder, name))


def _reading(seq, hh, mm, ss, temp):
    # A made-up sensor message for the test.
    body = json.dumps({"temperature": temp, "humidity": 50, "windSpeed": 1, "precipitation": 0}).encode()
    return (seq, "0", dt.datetime(2026, 3, 2, hh, mm, ss, tzinfo=UTC), "st-1", body)


def test_gold_stream_emits_once_and_drops_late_rows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    root = os.path.join(scratch, "layers")
    runs = [
        [_reading(1, 10, 0, 0, 20), _reading(2, 10, 4, 59, 22), _reading(3, 10, 5, 0, 30)],
        [_reading(4, 10, 3, 0, 24), _reading(5, 10, 11, 0, 40)],
        [_reading(6, 10, 1, 0, 99), _reading(7, 10, 21, 0, 50)],
    ]
    expected_new = [set(), {(dt.datetime(2026, 3, 2, 10, 0), 22.0)},
                    {(dt.datetime(2026, 3, 2, 10, 5), 30.0), (dt.datetime(2026, 3, 2, 10, 10), 40.0)}]
    seen = set()
    dropped = 0
    for i, batch in enumerate(runs):
        _write_messages(landing, f"part-{i}.parquet", batch)
        stream = W.to_envelope(W.read_table_stream(spark, landing, J.MESSAGES_SCHEMA))
        result = W.run_medallion(spark, stream, root)
        dropped += result["metrics"]["gold"]["dropped_by_watermark"]
        gold = spark.read.parquet(result["paths"]["gold"])
        now = {(r.start.replace(tzinfo=None), r.temperature) for r in gold.collect()}
        assert now - seen == expected_new[i]
        assert len(now) == gold.count()
        seen = now
        bronze = spark.read.parquet(result["paths"]["bronze"])
        assert bronze.count() == sum(len(b) for b in runs[: i + 1])
    assert dropped >= 1


def test_bronze_restart_neither_loses_nor_repeats(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    rows = [_reading(i, 10, i % 60, 0, i) for i in range(30)]
    out = os.path.join(scratch, "bronze")
    ckpt = os.path.join(scratch, "ckpt")
    for part in range(3):
        _write_messages(landing, f"part-{part}.parquet", rows[part * 10:(part + 1) * 10])
        stream = W.to_envelope(W.read_table_stream(spark, landing, J.MESSAGES_SCHEMA, max_files_per_trigger=1))
        W.run_to_end(W.write_stream(stream, out, ckpt))
    stored = spark.read.parquet(out)
    assert stored.count() == 30
    assert stored.select("sequence_number").distinct().count() == 30


def test_stream_equals_batch_over_closed_windows(spark, small):
    gold = J.medallion_run(spark, small)
    batch = J.window_averages_batch(spark, small)
    last = J.messages(spark, small).agg(F.max("enqueued_time")).first()[0]
    closed = batch.filter(F.col("end") <= F.lit(last) - F.expr("INTERVAL 5 MINUTES"))
    assert spark_rows(gold) == spark_rows(closed)


def test_silver_and_bronze_equal_input(spark, small):
    msgs = J.messages(spark, small)
    bronze = J.bronze_ingest(spark, small)
    assert spark_rows(bronze) == spark_rows(W.to_envelope(msgs))
    assert spark_rows(J.silver_parse(spark, small)) == spark_rows(J.silver_batch(spark, small))


def test_broker_consume_and_publish_round_trip(spark, small):
    consumed = J.broker_topic_consume(spark, small, topics=("weather", "weather-eu"))
    assert consumed.count() == 2 * J.messages(spark, small).count()
    published = J.broker_topic_publish(spark, small)
    parsed = published.select(F.from_json("value", W.SILVER_SCHEMA).alias("j")).select("j.*")
    assert spark_rows(parsed) == spark_rows(J.silver_batch(spark, small))
    assert published.filter(F.col("key").isNotNull()).count() == 0


def test_stream_metrics_cover_every_batch(spark, scratch):
    spark.range(0, 120, 1, 120).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    metrics = W.run_to_end(W.write_stream(stream, f"{scratch}/out", f"{scratch}/checkpoint"))
    assert (metrics["input_rows"], metrics["batches"]) == (120, 120)
