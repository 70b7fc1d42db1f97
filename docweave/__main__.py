"""Run one job over a folder of tables.

    python -m docweave JOB FOLDER [--out PATH] [--rows N]

Prints the first rows of the job's result, or writes the whole result as
Parquet to PATH. `python -m docweave --list` names every job.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docweave.plans import (
    catalog_jobs,
    change_jobs,
    history_jobs,
    hit_jobs,
    order_jobs,
    query_log_jobs,
    request_jobs,
    restore_jobs,
    schema_jobs,
    search_jobs,
    stream_jobs,
    text_jobs,
)

_MODULES = (
    catalog_jobs, search_jobs, change_jobs, request_jobs, restore_jobs, order_jobs, query_log_jobs, hit_jobs, stream_jobs,
    text_jobs, history_jobs, schema_jobs,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job: public functions of the plan modules that need only (spark, base_dir)."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if needed == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m docweave", description=__doc__.split("\n")[1])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the whole result as Parquet here")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    spark = SparkSession.builder.appName(f"docweave {args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
