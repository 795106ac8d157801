"""Command-line runner: ``python -m reelflow JOB DATA_DIR [--out FOLDER] [--master URL]``.

Runs one named job from :mod:`reelflow.plans` over the tables in DATA_DIR and writes its result
as Parquet to FOLDER (or prints the row count). ``python -m reelflow --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelflow.plans import (applicants, baskets, cells, daily_jobs, exports, graph, job_logs, recommendation,
                            stats, streams, video_log)

MODULES = [recommendation, video_log, daily_jobs, stats, cells, job_logs, applicants, baskets, exports, graph,
           streams]


def jobs() -> dict:
    """Plan functions that take (spark, data_dir) with every other argument optional."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="folder for the result as Parquet")
    parser.add_argument("--master", default=None, help="Spark master; the session default when omitted")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    from pyspark.sql import SparkSession

    from reelflow.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"reelflow-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
