"""Command line: run one job over a folder of tables and write its result.

    python -m ledgerwatch JOB BASE --out PATH [--format parquet|csv] [--master URL]
    python -m ledgerwatch --list

On a cluster, leave out ``--master``: the session comes from ``spark-submit``
and gets the recommended settings.  ``--master`` builds a session for a local
run.  The result is written by the executors; nothing passes through the driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerwatch import entrypoints
from ledgerwatch.session import apply_recommended_conf, build_session


def jobs() -> dict:
    """Public functions of :mod:`ledgerwatch.entrypoints` taking (spark, base)."""
    found = {}
    for name, fn in inspect.getmembers(entrypoints, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != entrypoints.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerwatch", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.base or not args.out:
        parser.error("give a known JOB, BASE and --out (see --list)")
    if args.master:
        spark = build_session(args.master)
    else:
        spark = SparkSession.builder.getOrCreate()
        apply_recommended_conf(spark)
    result = available[args.job](spark, args.base)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
