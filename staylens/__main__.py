"""Command line: run the scheduled load, a warehouse refresh, or one job.

    python -m staylens load-and-refresh --warehouse W --dimensions D --listings L [L ...]
    python -m staylens run JOB --tables T [--warehouse W] [--output PATH]
    python -m staylens list

Works the same under ``spark-submit``; Spark settings come from the usual
configuration (``--conf``, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from staylens import jobs
from staylens.plans.warehouse import Warehouse, load_and_refresh


def job_names() -> list[str]:
    """Every job of :mod:`staylens.jobs` that takes ``(spark, tables_dir)``."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="staylens")
    commands = parser.add_subparsers(dest="command", required=True)

    load = commands.add_parser("load-and-refresh", help="load new files, then rebuild all tables")
    load.add_argument("--warehouse", required=True)
    load.add_argument("--dimensions", required=True, help="landing folder of the dimension files")
    load.add_argument("--listings", required=True, nargs="+", help="landing folders of listing files")

    run = commands.add_parser("run", help="run one job and write or show its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder of the input Parquet tables")
    run.add_argument("--warehouse", help="read typed tables from this refreshed warehouse")
    run.add_argument("--output", help="write the result here as Parquet instead of showing it")

    commands.add_parser("list", help="list the jobs")
    parser.add_argument("--ui", action="store_true", help="start the Spark web UI (off by default)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    spark = (
        SparkSession.builder.appName(f"staylens {args.command}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    if args.command == "load-and-refresh":
        counts = load_and_refresh(Warehouse(spark, args.warehouse), args.dimensions, args.listings)
        counts.show(100, truncate=False)
        return 0

    job = getattr(jobs, args.job)
    kwargs = {}
    if args.warehouse and "typed" in inspect.signature(job).parameters:
        kwargs["typed"] = jobs.Typed.from_warehouse(Warehouse(spark, args.warehouse))
    result = job(spark, args.tables, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
