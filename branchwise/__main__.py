"""Command line: run the daily jobs or write one report.

    python -m branchwise run --bronze RAW --out ROOT --run-ts TS [--resume]
    python -m branchwise silver --bronze RAW --out ROOT --run-ts TS

    python -m branchwise report NAME --bronze RAW --to PATH

Runs write under ROOT/run=<run_ts> (silver alone: ROOT/silver/run=<run_ts>),
one folder per attempt; ``jobs.RunFolders.published`` finds the complete one.

``spark-submit -m``-style launchers work the same way; the session comes
from the launcher's configuration (master, ``spark.checkpoint.dir``, ...).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from branchwise.plans import (
    account_states, accounts, activity, audits, complaint_times, dimensions, jobs, kpis, overviews, period_statistics,
    segments, spending,
)

REPORT_MODULES = (kpis, activity, audits, dimensions, accounts, overviews, spending, complaint_times, account_states,
                  period_statistics, segments)


def find_report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="branchwise")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="bronze to silver to gold under one load time")
    run.add_argument("--bronze", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--run-ts", required=True)
    run.add_argument("--resume", action="store_true", help="skip tables a stopped run already wrote")
    silver = sub.add_parser("silver", help="bronze to silver only")
    silver.add_argument("--bronze", required=True)
    silver.add_argument("--out", required=True)
    silver.add_argument("--run-ts", required=True)
    report = sub.add_parser("report", help="write one report as Parquet")
    report.add_argument("name")
    report.add_argument("--bronze", required=True)
    report.add_argument("--to", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"branchwise-{args.command}").getOrCreate()
    if args.command == "run":
        result = jobs.bronze_to_gold(spark, args.bronze, args.out, args.run_ts, resume=args.resume)
    elif args.command == "silver":
        result = jobs.bronze_to_silver(spark, args.bronze, args.out, args.run_ts)
    else:
        find_report(args.name)(spark, args.bronze).write.mode("overwrite").parquet(args.to)
        result = spark.read.parquet(args.to).groupBy().count()
    result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
