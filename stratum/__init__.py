"""stratum: layered batch and streaming warehouse pipelines on Apache Spark.

The package turns broker events into typed tables and watermarked window
aggregates, runs metadata-driven incremental loads with audit logs, keeps
type-2 history and keyed upserts, builds purchase-order and inventory facts,
and joins heavily skewed data. Every operator is a function over Spark
DataFrames or Columns; paths, clocks and keys are arguments.
"""

__version__ = "0.1.0"
