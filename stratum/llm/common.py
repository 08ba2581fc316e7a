"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: What separates words: space, tab, line feed, vertical tab, form feed and carriage return.
#: ``bytes.split()`` without arguments splits on exactly these.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Writes ``df`` as Parquet under ``path`` and reads it back, which cuts its lineage; ``options`` are the writer's."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Smaller views of Arrow batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; a null text counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")
