"""Command line: run one job over a folder of tables and write its result.

    python -m tillroll --list
    python -m tillroll rank /data/retail /data/out/rank
    python -m tillroll top_items_per_outlet /data/retail /data/out/top --format csv --mode overwrite
"""

from __future__ import annotations

import argparse
import inspect

from tillroll.plans import analysis, columns, commercial, completeness, curated, drivers, filtering, loading, ranking, records, reports, staff

PLAN_MODULES = [loading, records, curated, columns, filtering, reports, ranking, staff, drivers, analysis, completeness, commercial]


def jobs() -> dict:
    """Every job of the plans modules by name: functions taking (spark, base_dir)."""
    found = {}
    for mod in PLAN_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, orc)")
    parser.add_argument("--mode", default="errorifexists", help="save mode: errorifexists, overwrite, append, ignore")
    parser.add_argument("--master", default=None, help="Spark master when no cluster session is configured")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name}: {' '.join((fn.__doc__ or '').split('.')[0].split())}")
        return
    if not (args.base_dir and args.output):
        parser.error("job, base_dir and output are required")
    from pyspark.sql import SparkSession

    from tillroll.sinks.files import csv_ready, write_files

    builder = SparkSession.builder.appName(f"tillroll-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = table[args.job](spark, args.base_dir)
    if args.format == "csv":
        result = csv_ready(result)
    write_files(result, args.output, args.format, args.mode, {"header": "true"} if args.format == "csv" else None)


if __name__ == "__main__":
    main()
