import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from stratum.session import conf
from stratum.sources.extract import extract_source
from stratum.streaming import broker

UTC = dt.timezone.utc


def test_kafka_options_for_secured_subscription():
    # Made-up broker address and credentials, for the option layout only.
    opts = broker.kafka_options("broker-1:9093", ["weather", "alerts"], username="$ConnectionString",
                                password="made-up-secret")
    assert opts["subscribe"] == "weather,alerts"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert "made-up-secret" in opts["kafka.sasl.jaas.config"]
    assert "subscribe" not in broker.kafka_options("broker-1:9093")


def _log(folder, name, first, n):
    # A made-up stored topic log for the test.
    schema = pa.schema([("sequence_number", pa.int64()), ("partition", pa.string()),
                        ("enqueued_time", pa.timestamp("us", tz="UTC")), ("partition_key", pa.string()),
                        ("body", pa.binary())])
    rows = [(i, str(i % 2), dt.datetime(2026, 3, 2, 10, 0, i % 60, tzinfo=UTC), "st", b"{}")
            for i in range(first, first + n)]
    cols = list(zip(*rows))
    pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(cols, schema)], schema=schema),
                   os.path.join(folder, name))


def test_consumer_resumes_after_saved_offsets(spark, scratch):
    topic_log = os.path.join(scratch, "log")
    os.makedirs(topic_log)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    for part in range(3):
        _log(topic_log, f"part-{part}.parquet", part * 5, 5)
        stream = broker.read_topic_log(spark, topic_log, "weather", max_files_per_trigger=1)
        broker.run_consumer(stream, sink, ckpt)
    got = spark.read.parquet(sink)
    assert got.count() == 15
    assert sorted(r.offset for r in got.collect()) == list(range(15))
    assert {r.topic for r in got.collect()} == {"weather"}


def test_publish_to_file_topic_reports_failures(spark, scratch):
    df = spark.createDataFrame([(1, dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC))], "a int, t timestamp")
    msgs = broker.to_text_messages(df)
    assert msgs.first().value == '{"a":1,"t":"2026-03-02T10:00:00.000000Z"}'
    broker.write_topic(msgs, "readings", fmt="parquet", path=scratch)
    assert spark.read.parquet(os.path.join(scratch, "readings")).count() == 1
    try:
        broker.write_topic(msgs, "readings", fmt="no-such-format", path=scratch)
    except broker.DeliveryError as exc:
        assert "readings" in str(exc)
    else:
        raise AssertionError("expected a delivery error")


def test_custom_sql_sees_stored_tables(spark, small):
    row = {"SourceCustomSQL": "SELECT DIV_SID, count(*) AS n FROM invoice_lines GROUP BY DIV_SID",
           "SourceTable": "invoice_lines"}
    out = extract_source(spark, row, small)
    assert out.columns == ["DIV_SID", "n"] and out.count() > 1


def test_event_stream_from_files_normalises_the_envelope(spark, scratch):
    from stratum.streaming import weather as W

    folder = os.path.join(scratch, "events")
    os.makedirs(folder)
    _log(folder, "part-0.parquet", 0, 4)
    stream = W.read_event_stream(spark, "parquet", schema=broker.TOPIC_LOG_SCHEMA, path=folder)
    assert stream.isStreaming and stream.columns == ["partition", "sequence_number", "enqueuedTime", "body"]
    W.run_to_end(W.write_stream(stream, os.path.join(scratch, "bronze"), os.path.join(scratch, "ck")))
    assert spark.read.parquet(os.path.join(scratch, "bronze")).count() == 4


def test_messages_tell_repeated_hours_apart(spark):
    with conf(spark, spark__sql__session__timeZone="America/Los_Angeles"):
        rows = spark.sql("SELECT timestamp_seconds(1762070400 + 3600 * id) AS t FROM range(4)")
        assert len({r.value for r in broker.to_text_messages(rows).collect()}) == 4
