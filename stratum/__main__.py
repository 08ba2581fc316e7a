"""Command line: run one job over a folder of stored tables.

    python -m stratum <job> <root> [--out PATH] [--show N]
    PYTHONPATH=. spark-submit stratum/__main__.py <job> <root> [--out PATH]

The job's result is written as Parquet to ``--out`` when given, otherwise
computed into Spark's no-op sink; the row count is printed either way.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession

from stratum.plans import (
    control_jobs,
    history_jobs,
    load_jobs,
    skew_jobs,
    storage_jobs,
    warehouse_jobs,
    weather_jobs,
)
from stratum.sources.tables import materialize, write_overwrite

MODULES = [weather_jobs, skew_jobs, warehouse_jobs, history_jobs, control_jobs, load_jobs, storage_jobs]


def jobs() -> dict:
    """Every public ``(spark, root)`` job of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "root")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stratum", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name (use 'list' to see them)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            print(name)
        return
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root")
    spark = SparkSession.builder.appName(f"stratum-{args.job}").getOrCreate()
    start = time.perf_counter()
    df = available[args.job](spark, args.root)
    if args.out:
        write_overwrite(df, args.out)
        rows = spark.read.parquet(args.out).count()
    else:
        materialize(df)
        rows = df.count()
    if args.show:
        df.show(args.show, truncate=False)
    print(f"{args.job}: {rows} rows in {time.perf_counter() - start:.1f}s")


if __name__ == "__main__":
    main()
