"""Weather jobs over a stored broker log (``weather_messages`` under a root folder).

The stored log stands for one broker topic: ``partition`` is the topic
partition, ``sequence_number`` the offset and ``enqueued_time`` the broker
arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.session import run_dir
from stratum.sources.published import read_published
from stratum.sources.tables import read_named, table_path
from stratum.streaming import weather as W

MESSAGES = "weather_messages"
MESSAGES_SCHEMA = (
    "sequence_number bigint, partition string, enqueued_time timestamp, partition_key string, body binary"
)

# Reference SQL (DuckDB) for the batch window averages over the stored log.
# It restates the parsing rules: exact field names, integers only for the
# numeric readings, and all fields NULL unless the body is one JSON object.
WINDOW_AVERAGES_BATCH_SQL = """
WITH txt AS (
  SELECT enqueued_time, TRY(decode(body)) AS b FROM weather_messages
), obj AS (
  SELECT enqueued_time,
         CASE WHEN json_valid(b) AND json_type(b::JSON) = 'OBJECT' THEN b::JSON END AS j
  FROM txt
), vals AS (
  SELECT enqueued_time,
         CASE WHEN json_type(j, '$."temperature"') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$."temperature"') AS INTEGER) END AS temperature,
         CASE WHEN json_type(j, '$."humidity"') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$."humidity"') AS INTEGER) END AS humidity,
         CASE WHEN json_type(j, '$."windSpeed"') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$."windSpeed"') AS INTEGER) END AS windSpeed,
         CASE WHEN json_type(j, '$."precipitation"') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$."precipitation"') AS INTEGER) END AS precipitation
  FROM obj
), bucketed AS (
  SELECT to_timestamp(floor(epoch_us(enqueued_time) / 300000000) * 300) AS start, *
  FROM vals
)
SELECT start, start + INTERVAL 5 MINUTE AS "end",
       avg(temperature)::DOUBLE AS temperature, avg(humidity)::DOUBLE AS humidity,
       avg(windSpeed)::DOUBLE AS windSpeed, avg(precipitation)::DOUBLE AS precipitation
FROM bucketed GROUP BY start
"""

# Reference SQL (DuckDB) for the streamed gold table: the batch averages of the
# windows that end at least five minutes before the last arrival.
GOLD_WINDOW_AVERAGES_SQL = (
    "SELECT * FROM (" + WINDOW_AVERAGES_BATCH_SQL + ") g "
    "WHERE g.\"end\" <= (SELECT max(enqueued_time) FROM weather_messages) - INTERVAL 5 MINUTE"
)

# Reference SQL (DuckDB) for the late messages, in stored row order.
LATE_MESSAGES_SQL = """
WITH ordered AS (
  SELECT partition, sequence_number, enqueued_time,
         max(enqueued_time) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 5 MINUTE AS watermark,
         to_timestamp(floor(epoch_us(enqueued_time) / 300000000) * 300) AS window_start
  FROM weather_messages_ordered
)
SELECT partition, sequence_number, enqueued_time, window_start, watermark
FROM ordered
WHERE watermark IS NOT NULL AND window_start + INTERVAL 5 MINUTE <= watermark
"""


def _bad_field_sql(name: str) -> str:
    value = f"""'$."{name}"'"""
    read = (f"json_type(j, {value}) = 'VARCHAR'" if f"{name} string" in W.PAYLOAD_SCHEMA else
            f"json_type(j, {value}) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, {value}) AS INTEGER) IS NOT NULL")
    return f"CASE WHEN json_type(j, {value}) <> 'NULL' AND NOT ({read}) THEN '{name}' END"


# Reference SQL (DuckDB) for the messages that can't be read in full.
REJECTS_SQL = f"""
WITH obj AS (
  SELECT *, CASE WHEN json_valid(TRY(decode(body))) AND json_type(TRY(decode(body))::JSON) = 'OBJECT' THEN decode(body)::JSON END AS j
  FROM weather_messages
), bad AS (
  SELECT *, list_filter([{", ".join(map(_bad_field_sql, sorted(W.PAYLOAD_FIELDS)))}], lambda x: x IS NOT NULL) AS fields FROM obj
)
SELECT partition, sequence_number, enqueued_time, body, CASE WHEN j IS NULL THEN 'no_object' ELSE 'bad_value' END AS reason,
       CASE WHEN j IS NOT NULL THEN array_to_string(fields, ',') END AS bad_fields
FROM bad WHERE j IS NULL OR len(fields) > 0
"""


# Reference SQL (DuckDB) for the silences of weather stations.
STATION_SILENCE_SQL = """
SELECT partition_key AS station, enqueued_time AS silent_from, until AS silent_until
FROM (SELECT *, lead(enqueued_time) OVER (PARTITION BY partition_key ORDER BY enqueued_time) AS until FROM weather_messages WHERE partition_key IS NOT NULL)
WHERE until - enqueued_time > INTERVAL 15 MINUTE
"""


# Reference SQL (DuckDB) for the consumed topic: every stored message under the default topic.
BROKER_TOPIC_CONSUME_SQL = """
SELECT 'weather' AS topic, partition, sequence_number AS "offset", enqueued_time AS "timestamp", body AS value
FROM weather_messages
"""


# Reference SQL (DuckDB) for the batch stamp of every distinct arrival instant.
BATCH_STAMP_SQL = """
SELECT DISTINCT enqueued_time,
       date_trunc('hour', timezone('America/Chicago', enqueued_time) + INTERVAL 30 MINUTE) AS batch_ts
FROM weather_messages
"""


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, MESSAGES)


def window_averages_batch(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute averages over every stored message as one batch; no lateness cut."""
    return W.window_averages(W.to_silver(W.to_envelope(messages(spark, root))))


def silver_batch(spark: SparkSession, root: str) -> DataFrame:
    """Silver readings of the whole stored log, computed as a batch."""
    return W.to_silver(W.to_envelope(messages(spark, root)))


def _messages_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = W.read_table_stream(spark, table_path(root, MESSAGES), MESSAGES_SCHEMA, max_files_per_trigger)
    return W.to_envelope(stream)


def bronze_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams the stored log into a bronze table with its own checkpoint; returns bronze."""
    out = out or run_dir(spark, "weather_bronze")
    W.run_to_end(W.write_stream(_messages_stream(spark, root), f"{out}/bronze", f"{out}/_checkpoints/bronze"))
    return spark.read.parquet(f"{out}/bronze")


def silver_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bronze, then silver as a second checkpointed stream tailing bronze; returns silver."""
    out = out or run_dir(spark, "weather_silver")
    W.run_to_end(W.write_stream(_messages_stream(spark, root), f"{out}/bronze", f"{out}/_checkpoints/bronze"))
    W.run_to_end(W.write_stream(W.silver_stream(spark, f"{out}/bronze"), f"{out}/silver", f"{out}/_checkpoints/silver"))
    return spark.read.parquet(f"{out}/silver")


def rejects(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the messages that silver can't read in full into a dead-letter table with its own checkpoint; returns that table.

    With the same ``out`` a later run goes on after the last message judged.
    """
    out = out or run_dir(spark, "weather_rejects")
    stream = W.read_table_stream(spark, table_path(root, MESSAGES), MESSAGES_SCHEMA, max_files_per_trigger)
    W.run_to_end(W.write_stream(W.to_rejects(stream), f"{out}/rejects", f"{out}/_checkpoints/rejects"))
    return spark.read.parquet(f"{out}/rejects")


def station_silence(spark: SparkSession, root: str, out: str | None = None, seconds: int = 900, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams all messages into a table of when stations were heard; returns the silences of more than ``seconds``.

    With the same ``out`` a later run takes only new messages.
    """
    out = out or run_dir(spark, "weather_silence")
    stream = W.read_table_stream(spark, table_path(root, MESSAGES), MESSAGES_SCHEMA, max_files_per_trigger)
    W.run_to_end(W.watch_stations(stream, f"{out}/heard", f"{out}/_checkpoints/heard", seconds))
    return W.silences(read_published(spark, f"{out}/heard"))


def gold_window_averages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Runs the three layers as streams and returns the gold table."""
    return medallion_run(spark, root, out)


def medallion_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Creates the layer namespaces, runs bronze, silver and gold streams, returns gold."""
    from stratum.sources.tables import ensure_layers

    out = out or run_dir(spark, "weather_medallion")
    ensure_layers(spark, ["bronze", "silver", "gold"], location=out)
    result = W.run_medallion(spark, _messages_stream(spark, root), out)
    W.record_metrics(spark, result["metrics"], f"{out}/_metrics")
    return spark.read.parquet(result["paths"]["gold"])


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored messages the gold stream would drop as late."""
    return W.late_messages(messages(spark, root))


def batch_stamps(spark: SparkSession, root: str, zone: str = "America/Chicago") -> DataFrame:
    """Batch stamp of every distinct arrival instant."""
    from stratum.functions.dates import batch_timestamp

    times = messages(spark, root).select("enqueued_time").distinct()
    return times.select("enqueued_time", batch_timestamp("enqueued_time", zone).alias("batch_ts"))


def broker_topic_consume(spark: SparkSession, root: str, topics: tuple[str, ...] = ("weather",),
                         out: str | None = None) -> DataFrame:
    """Consumes the stored topic log of every subscribed topic from the earliest offset."""
    from stratum.streaming import broker

    out = out or run_dir(spark, "broker_consume")
    stream = None
    for topic in topics:
        part = broker.read_topic_log(spark, table_path(root, MESSAGES), topic)
        stream = part if stream is None else stream.unionByName(part)
    broker.run_consumer(stream, f"{out}/messages", f"{out}/_checkpoints/consumer")
    return spark.read.parquet(f"{out}/messages").select(*broker.MESSAGE_COLUMNS)


def broker_topic_publish(spark: SparkSession, root: str, topic: str = "weather-readings",
                         out: str | None = None) -> DataFrame:
    """Publishes every silver reading as an unkeyed JSON text message; returns what the topic holds."""
    from stratum.streaming import broker

    out = out or run_dir(spark, "broker_publish")
    messages = broker.to_text_messages(silver_batch(spark, root))
    broker.write_topic(messages, topic, fmt="parquet", path=f"{out}/topics")
    return spark.read.parquet(f"{out}/topics/{topic}").select("key", "value")
