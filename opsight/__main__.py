"""Command line: list the jobs, or run one over a folder of tables.

    python -m opsight list
    python -m opsight run revenue_by_category --tables /data/restaurant --out /reports/revenue
    python -m opsight run layoff_extremes --tables /data/restaurant --show 20

``--out`` writes the result as Parquet (a new folder; an existing one is an
error). Without it the first rows are printed. Jobs that write their own
output (reports, table versions) put it under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from opsight.jobs import layoffs, orders, restaurant, tables


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job taking (spark, tables_dir), by name."""
    found = {}
    for module in (restaurant, orders, layoffs, tables):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.endswith("_to"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="opsight", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet for each table")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0

    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m opsight list`", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"opsight-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
