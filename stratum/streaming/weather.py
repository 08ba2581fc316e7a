"""Weather sensor medallion: broker messages -> bronze -> silver -> gold.

Bronze stores every broker message unchanged. Silver parses the JSON payload
into typed readings stamped with the broker arrival time. Gold averages the
readings over five-minute tumbling windows of arrival time; as a stream it
waits five minutes past a window's end (the watermark) before emitting it
once, in append mode. The same silver and gold transformations run unchanged
on a batch DataFrame or a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stratum.functions.json import parse_json, unreadable_fields
from stratum.session import conf
from stratum.sources.published import publish_table, read_published

# Payload of a weather message, in message order.
PAYLOAD_SCHEMA = (
    "temperature int, humidity int, windSpeed int, windDirection string, "
    "precipitation int, conditions string"
)
PAYLOAD_FIELDS = ["temperature", "humidity", "windSpeed", "windDirection", "precipitation", "conditions"]
# Readings averaged by the gold layer.
AVERAGED_FIELDS = ["temperature", "humidity", "windSpeed", "precipitation"]
WINDOW = "5 minutes"
LATENESS = "5 minutes"

MOST_STATE_PARTITIONS = 64

# Stored broker message as it lands in bronze.
BRONZE_SCHEMA = "partition string, sequence_number bigint, enqueuedTime timestamp, body binary"
SILVER_SCHEMA = PAYLOAD_SCHEMA + ", timestamp timestamp"


def to_envelope(messages: DataFrame) -> DataFrame:
    """Broker messages in the bronze envelope; nothing parsed, filtered or deduplicated."""
    return messages.select(
        F.col("partition"),
        F.col("sequence_number"),
        F.col("enqueued_time").cast("timestamp").alias("enqueuedTime"),
        F.col("body"),
    )


def to_silver(bronze: DataFrame, schema: StructType | str = PAYLOAD_SCHEMA, time_col: str = "enqueuedTime") -> DataFrame:
    """Typed readings: the JSON payload's fields, then ``timestamp`` = arrival time.

    One row per message; a body that is not one JSON object gives NULL readings.
    """
    parsed = bronze.select(parse_json("body", schema).alias("payload"), F.col(time_col).alias("timestamp"))
    return parsed.select("payload.*", "timestamp")


def to_rejects(messages: DataFrame, schema: StructType | str = PAYLOAD_SCHEMA) -> DataFrame:
    """Messages that :func:`to_silver` can't read in full, unchanged, with the ``reason`` and the ``bad_fields``.

    ``no_object``: the body isn't one JSON object. ``bad_value``: these fields, joined by commas, hold a value of another
    type. Missing fields, JSON nulls and further fields are no fault.
    """
    wrong = messages.withColumn("_bad", unreadable_fields("body", schema)).where("_bad is null or size(_bad) > 0")
    return wrong.select("partition", "sequence_number", "enqueued_time", "body",
                        F.when(F.col("_bad").isNull(), "no_object").otherwise("bad_value").alias("reason"),
                        F.array_join("_bad", ",").alias("bad_fields"))


def window_averages(
    silver: DataFrame,
    time_col: str = "timestamp",
    size: str = WINDOW,
    metrics: list[str] | None = None,
) -> DataFrame:
    """Mean of each metric over tumbling windows of ``time_col``, aligned to the epoch.

    Output: ``start``, ``end`` and one double per metric under the metric's name.
    Works on batch and streaming input alike; the aggregation is partial per
    task before the shuffle on the window.
    """
    metrics = metrics or AVERAGED_FIELDS
    grouped = silver.groupBy(F.window(F.col(time_col), size).alias("w"))
    agg = grouped.agg(*[F.avg(F.col(m)).cast("double").alias(m) for m in metrics])
    return agg.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), *metrics)


def with_lateness(stream: DataFrame, time_col: str = "timestamp", delay: str = LATENESS) -> DataFrame:
    """Watermark: rows older than the greatest time seen minus ``delay`` may be dropped."""
    return stream.withWatermark(time_col, delay)


def finalized_windows(silver_stream: DataFrame, time_col: str = "timestamp", size: str = WINDOW, delay: str = LATENESS) -> DataFrame:
    """Window averages that are emitted once, when the watermark passes a window's end."""
    return window_averages(with_lateness(silver_stream, time_col, delay), time_col, size)


def late_messages(messages: DataFrame, time_col: str = "enqueued_time", delay_seconds: int = 300,
                  window_seconds: int = 300, order: list[Column] | None = None,
                  chunk_rows: int = 1 << 20) -> DataFrame:
    """Messages that arrive after the watermark has passed their window.

    Arrival order is the stored order (file, then row position) unless ``order``
    is given. The watermark of a row is the greatest ``time_col`` among the rows
    before it, minus the delay. The running maximum is computed in two levels so
    no single task sees the whole stream: maxima of fixed-size chunks of the
    arrival order, a prefix maximum over those (one row per chunk), and a running
    maximum inside each chunk.
    """
    if order is None:
        base = messages.select("*", F.col("_metadata.file_path").alias("_file"),
                               F.col("_metadata.row_index").alias("_pos"))
        base = base.withColumn("_chunk", F.floor(F.col("_pos") / chunk_rows))
    else:
        # After a global sort, ids increase along the order; the upper bits name the sorted partition.
        ranked = messages.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
        base = ranked.withColumn("_file", F.lit("")).withColumn("_chunk", F.shiftright(F.col("_pos"), 33))
    t = F.col(time_col)
    chunks = base.groupBy("_file", "_chunk").agg(F.max(t).alias("_chunk_max"))
    prefix_w = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_file", "_chunk", F.max("_chunk_max").over(prefix_w).alias("_before"))
    inner_w = Window.partitionBy("_file", "_chunk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    rows = base.join(chunks, ["_file", "_chunk"]).withColumn("_seen", F.max(t).over(inner_w))
    seen = F.greatest(F.col("_before"), F.col("_seen"))
    watermark = seen - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    secs = F.unix_micros(t)
    start = F.timestamp_micros(secs - F.pmod(secs, F.lit(window_seconds * 1_000_000)))
    end = start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(window_seconds))
    out = rows.select(
        "partition", "sequence_number", F.col(time_col).alias("enqueued_time"),
        start.alias("window_start"), watermark.alias("watermark"), end.alias("_end"),
    )
    return out.filter(F.col("watermark").isNotNull() & (F.col("_end") <= F.col("watermark"))).drop("_end")


# --- streaming plumbing -------------------------------------------------------

def _stream_source_path(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """File streams need a folder; a single stored file is read through its parent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, {}
    return str(hpath.getParent().toString()), {"pathGlobFilter": hpath.getName()}


def read_table_stream(spark: SparkSession, path: str, schema: StructType | str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads a Parquet table's new files incrementally."""
    folder, opts = _stream_source_path(spark, path)
    reader = spark.readStream.schema(schema).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_event_stream(spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
                      schema: StructType | str | None = None, path: str | None = None) -> DataFrame:
    """Unbounded broker messages, normalised to the bronze envelope.

    ``fmt`` is any streaming source (``kafka``, or a file format for replays).
    Kafka records keep ``partition`` and ``offset`` as the message position.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    raw = reader.load(path) if path else reader.load()
    if fmt == "kafka":
        return raw.select(
            F.col("partition").cast("string").alias("partition"),
            F.col("offset").alias("sequence_number"),
            F.col("timestamp").alias("enqueuedTime"),
            F.col("value").alias("body"),
        )
    return to_envelope(raw)


def write_stream(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 query_name: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Checkpointed append sink; ``available_now`` processes what exists, then stops."""
    writer = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def presence(times: DataFrame, seconds: int) -> DataFrame:
    """Stretches (``station``, ``first``, ``last``) in which no two neighbouring signs of life lie more than ``seconds`` apart.

    ``times`` has such stretches, too; a single message is one whose ``first`` and ``last`` are equal. Stretches that
    start in the same ``seconds`` belong together, so a busy station sends few rows to the task that joins them up.
    """
    allowed = F.lit(seconds * 1_000_000)
    start, end = F.unix_micros("first"), F.unix_micros("last")
    near = times.groupBy("station", F.floor(start / allowed).alias("slot")).agg(F.min(start).alias("first"), F.max(end).alias("last"))
    order = Window.partitionBy("station").orderBy("first", "last")
    parted = F.col("first") - F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)) > allowed
    return (near.withColumn("parted", F.coalesce(parted, F.lit(False)).cast("int")).withColumn("stretch", F.sum("parted").over(order))
            .groupBy("station", "stretch").agg(F.timestamp_micros(F.min("first")).alias("first"), F.timestamp_micros(F.max("last")).alias("last"))
            .drop("stretch"))


def silences(stretches: DataFrame) -> DataFrame:
    """The times between the stretches of each station: ``station, silent_from, silent_until``."""
    following = F.lead("first").over(Window.partitionBy("station").orderBy("first"))
    return stretches.select("station", F.col("last").alias("silent_from"), following.alias("silent_until")).where("silent_until is not null")


def watch_stations(messages: DataFrame, table: str, checkpoint: str, seconds: int = 900) -> StreamingQuery:
    """Keeps the published table of stretches at ``table`` up to date with a stream of messages.

    Stretches join up in any order, and a message seen again changes none. So late messages are taken however
    late they come, and a batch repeated after a restart does no harm.
    """
    def take(batch: DataFrame, _: int) -> None:
        new = batch.where("partition_key is not null").select(F.col("partition_key").alias("station"), F.col("enqueued_time").alias("first"), F.col("enqueued_time").alias("last"))
        known = read_published(batch.sparkSession, table)
        publish_table(presence(new if known is None else known.unionByName(new), seconds), table)

    return messages.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_gold(spark: SparkSession, silver_path: str, path: str, checkpoint: str, **options) -> StreamingQuery:
    """Starts the window averages with a state store for each of few partitions.

    Open windows are few whatever the input, while every partition keeps its own store
    and commits it with each micro-batch.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MOST_STATE_PARTITIONS)
    with conf(spark, spark__sql__shuffle__partitions=partitions):
        return write_stream(gold_stream(spark, silver_path), path, checkpoint, **options)


def run_to_end(query: StreamingQuery) -> dict:
    """Waits for a finite stream and returns its metrics summed over all micro-batches.

    Spark keeps the progress of the latest batches only, so it is gathered while the
    stream runs; a batch that went by unseen is an error.
    """
    seen: dict[int, dict] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        seen.update((p["batchId"], p) for p in query.recentProgress)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    if seen and len(seen) != max(seen) - min(seen) + 1:
        raise RuntimeError("the progress of some micro-batches was lost")
    dropped = 0
    rows = 0
    for p in seen.values():
        rows += int(p.get("numInputRows", 0) or 0)
        for op in p.get("stateOperators", []) or []:
            dropped += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return {"input_rows": rows, "dropped_by_watermark": dropped, "batches": len(seen)}


def record_metrics(spark: SparkSession, metrics: dict, path: str) -> None:
    """Appends one row per layer: input rows, micro-batches and rows dropped as late."""
    rows = [(layer, int(m["input_rows"]), int(m["batches"]), int(m["dropped_by_watermark"]))
            for layer, m in metrics.items()]
    df = spark.createDataFrame(rows, "layer string, input_rows bigint, batches int, dropped_by_watermark bigint")
    df.write.mode("append").parquet(path)


def ingest_bronze(messages_stream: DataFrame, dst: str, checkpoint: str) -> StreamingQuery:
    """Lands every message unchanged in the bronze table, in append mode."""
    return write_stream(messages_stream, dst, checkpoint, query_name=None)


def silver_stream(spark: SparkSession, bronze_path: str) -> DataFrame:
    return to_silver(read_table_stream(spark, bronze_path, BRONZE_SCHEMA))


def gold_stream(spark: SparkSession, silver_path: str) -> DataFrame:
    return finalized_windows(read_table_stream(spark, silver_path, SILVER_SCHEMA))


def run_medallion(spark: SparkSession, messages: DataFrame, root: str,
                  layers: tuple[str, str, str] = ("bronze", "silver", "gold")) -> dict:
    """Runs bronze, silver and gold as three chained checkpointed streams to the end.

    ``messages`` is a streaming DataFrame in the bronze envelope. Each layer
    tails the folder the previous one writes and keeps its own checkpoint under
    ``root``; rerunning on the same ``root`` resumes every layer. Returns the
    layer locations and per-layer stream metrics.
    """
    paths = {name: f"{root}/{name}/weather" for name in layers}
    checkpoints = {name: f"{root}/_checkpoints/{name}" for name in layers}
    bronze, silver, gold = layers
    metrics = {}
    metrics[bronze] = run_to_end(write_stream(messages, paths[bronze], checkpoints[bronze]))
    metrics[silver] = run_to_end(write_stream(silver_stream(spark, paths[bronze]), paths[silver], checkpoints[silver]))
    metrics[gold] = run_to_end(start_gold(spark, paths[silver], paths[gold], checkpoints[gold]))
    return {"paths": paths, "checkpoints": checkpoints, "metrics": metrics}


def start_medallion(spark: SparkSession, messages: DataFrame, root: str, every: str = "1 minute",
                    layers: tuple[str, str, str] = ("bronze", "silver", "gold")) -> dict[str, StreamingQuery]:
    """Starts bronze, silver and gold as long-running streams on a processing-time trigger.

    Each layer tails the folder the previous one writes, with its own checkpoint
    under ``root``, so any of them can be stopped and restarted independently.
    Returns the running queries by layer.
    """
    paths = {name: f"{root}/{name}/weather" for name in layers}
    checkpoints = {name: f"{root}/_checkpoints/{name}" for name in layers}
    bronze, silver, gold = layers
    queries = {bronze: write_stream(messages, paths[bronze], checkpoints[bronze], processing_time=every,
                                    query_name=f"{bronze}_weather")}
    _await_first_output(spark, queries[bronze], paths[bronze], BRONZE_SCHEMA)
    queries[silver] = write_stream(silver_stream(spark, paths[bronze]), paths[silver], checkpoints[silver],
                                   processing_time=every, query_name=f"{silver}_weather")
    _await_first_output(spark, queries[silver], paths[silver], SILVER_SCHEMA)
    queries[gold] = start_gold(spark, paths[silver], paths[gold], checkpoints[gold],
                               processing_time=every, query_name=f"{gold}_weather")
    return queries


def _await_first_output(spark: SparkSession, query: StreamingQuery, path: str, schema: str) -> None:
    """Lets a layer drain its current backlog, so the next layer tails a committed folder.

    With no input at all, the folder is created empty with the layer's schema.
    """
    query.processAllAvailable()
    if not path_has_schema(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)


def path_has_schema(spark: SparkSession, path: str) -> bool:
    """True when a folder already exists, so a stream can tail it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
