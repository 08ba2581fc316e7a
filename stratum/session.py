"""Session-level helpers: where intermediate tables and checkpoints live.

Jobs that write intermediate tables (history after each batch, stream
checkpoints, staged copies) place them under the shared folder the cluster
names in ``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so a
rerun never reads or overwrites what another run wrote.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Every task of a shuffle reports on every partition, so their number is bounded.
MOST_SHUFFLE_PARTITIONS = 50_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/stratum/{job}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def conf(spark: SparkSession, **settings: object) -> Iterator[None]:
    """Temporarily set Spark SQL settings (dots written as ``__``), then restore them."""
    previous: dict[str, str | None] = {}
    for key, value in settings.items():
        name = key.replace("__", ".")
        previous[name] = spark.conf.get(name, None)
        spark.conf.set(name, str(value).lower() if isinstance(value, bool) else str(value))
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Session settings for a run over ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    (at least two per core, and larger ones where there would be more than
    ``MOST_SHUFFLE_PARTITIONS``); adaptive execution then merges small partitions
    and splits skewed ones toward the same size. Scans split files at the same
    size, and streaming state lives in RocksDB so it is not bound by the JVM heap.
    """
    partitions = min(max(2 * cores, -(-int(input_bytes) // target_partition_bytes)), MOST_SHUFFLE_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Sets each setting on the session (stream state settings apply to new checkpoints only)."""
    for key, value in settings.items():
        spark.conf.set(key, value)
