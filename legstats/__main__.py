"""Run one job from the command line and store its result.

    python -m legstats top_carriers s3a://bucket/flight-legs s3a://bucket/out/top_carriers
    python -m legstats --list

or the whole batch job, from delivered CSV files to a stored table of cleaned legs
and the traffic report:

    python -m legstats etl s3a://bucket/deliveries s3a://bucket/legs --fraction 1.0

The session comes from the environment (``spark-submit`` settings, or
local mode when run directly).  The result is written as Parquet (or CSV
with ``--format csv``) to an output path that must not exist yet; the
command never replaces existing data.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from legstats import jobs
from legstats.pipeline import run_etl
from legstats.sources.csv_tree import DELIVERY_ENCODING, DELIVERY_SEPARATOR


def available_jobs() -> dict:
    """Every public ``(spark, tables_root) -> DataFrame`` function of
    ``legstats.jobs``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="legstats", description="Run a legstats job and store its result.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding flight_legs.parquet and the other tables")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of a job's result")
    etl = parser.add_argument_group("etl")
    etl.add_argument("--source-format", choices=["csv", "parquet"], default="csv")
    etl.add_argument("--fraction", type=float, default=0.02, help="share of the raw legs to sample")
    etl.add_argument("--encoding", default=DELIVERY_ENCODING)
    etl.add_argument("--separator", default=DELIVERY_SEPARATOR)
    etl.add_argument("--timestamp-format")
    etl.add_argument("--overwrite", action="store_true", help="replace an existing output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job == "etl":
        report = run_etl(
            SparkSession.builder.appName("legstats-etl").getOrCreate(),
            args.tables,
            args.output,
            fraction=args.fraction,
            source_format=args.source_format,
            mode="overwrite" if args.overwrite else "errorifexists",
            encoding=args.encoding,
            sep=args.separator,
            timestamp_format=args.timestamp_format,
        )
        for name, table in report.items():
            print(name)
            table.show()
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"legstats-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
