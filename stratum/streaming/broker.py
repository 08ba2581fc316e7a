"""Broker topics as streams: subscribe from the earliest offset, publish rows as text messages.

With the Kafka connector on the classpath, :func:`read_topics` and
:func:`write_topic` talk to the broker directly, over SASL/SSL when
credentials are given. A stored topic log (one Parquet table per topic, with
``partition``, ``sequence_number`` as the offset, ``enqueued_time`` and
``body``) stands in for the broker where none is reachable; it flows through
the same checkpointed stream, so offsets are saved after each micro-batch and
a restart resumes after the last saved one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.streaming.weather import read_table_stream, run_to_end

TOPIC_LOG_SCHEMA = (
    "sequence_number bigint, partition string, enqueued_time timestamp, partition_key string, body binary"
)
MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def kafka_options(bootstrap: str, topics: list[str] | None = None, username: str | None = None,
                  password: str | None = None, mechanism: str = "PLAIN", starting: str = "earliest") -> dict[str, str]:
    """Source or sink options for the Kafka connector, secured with SASL/SSL when credentials are given."""
    opts = {"kafka.bootstrap.servers": bootstrap}
    if topics:
        opts["subscribe"] = ",".join(topics)
        opts["startingOffsets"] = starting
        opts["failOnDataLoss"] = "true"
    if username is not None:
        module = "org.apache.kafka.common.security.plain.PlainLoginModule"
        opts["kafka.security.protocol"] = "SASL_SSL"
        opts["kafka.sasl.mechanism"] = mechanism
        opts["kafka.sasl.jaas.config"] = f'{module} required username="{username}" password="{password}";'
    return opts


def read_topics(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Messages of the subscribed topics from the broker, with their position."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(F.col("topic"), F.col("partition").cast("string").alias("partition"), F.col("offset"),
                      F.col("timestamp"), F.col("value"))


def read_topic_log(spark: SparkSession, path: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic log as a stream of broker messages of ``topic``."""
    log = read_table_stream(spark, path, TOPIC_LOG_SCHEMA, max_files_per_trigger)
    return log.select(F.lit(topic).alias("topic"), F.col("partition"), F.col("sequence_number").alias("offset"),
                      F.col("enqueued_time").alias("timestamp"), F.col("body").alias("value"))


def consume(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Delivers every message to ``sink``; offsets are committed to ``checkpoint`` after each micro-batch."""
    writer = messages.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def to_text_messages(rows: DataFrame) -> DataFrame:
    """Each row as an unkeyed message whose value is one JSON object of its columns.

    Timestamps are written as ISO-8601 text in UTC, whatever the session's zone; NULL fields are left out.
    """
    in_utc = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"}
    return rows.select(F.lit(None).cast("binary").alias("key"), F.to_json(F.struct(*map(F.col, rows.columns)), in_utc).alias("value"))


class DeliveryError(RuntimeError):
    """Messages could not be delivered to the topic."""


def write_topic(messages: DataFrame, topic: str, options: dict[str, str] | None = None,
                fmt: str = "kafka", path: str | None = None) -> None:
    """Publishes ``key, value`` messages to ``topic``; a failed delivery raises :class:`DeliveryError`.

    ``fmt='kafka'`` writes to the broker; any file format writes the topic's
    messages under ``path`` instead.
    """
    try:
        if fmt == "kafka":
            messages.write.format("kafka").options(**(options or {})).option("topic", topic).save()
        else:
            messages.write.mode("append").format(fmt).save(f"{path}/{topic}")
    except Exception as exc:
        raise DeliveryError(f"delivery to topic {topic} failed: {str(exc).splitlines()[0]}") from exc


def run_consumer(messages: DataFrame, sink: str, checkpoint: str) -> dict:
    return run_to_end(consume(messages, sink, checkpoint))
