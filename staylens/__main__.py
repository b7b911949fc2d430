"""Command line: run the whole flow on a cluster.

    spark-submit --py-files staylens.zip -m staylens refresh \
        --input s3://bucket/housing/raw --output s3://bucket/housing/out [--format csv] [--run-id 2021-06]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from staylens.jobs.refresh import run_full_refresh
from staylens.settings import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staylens")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="raw tables to staging, mart, merged tables, key checks and views")
    refresh.add_argument("--input", required=True, help="folder holding <table>.parquet or <table>.csv")
    refresh.add_argument("--output", required=True, help="folder for staging, mart and merged tables")
    refresh.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    refresh.add_argument("--run-id", default=None, help="id of a stopped run to resume")
    refresh.add_argument("--shuffle-partitions", type=int, default=2000)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName("staylens-refresh"), args.shuffle_partitions).getOrCreate()
    checks = run_full_refresh(spark, args.input, args.output, fmt=args.format, run_id=args.run_id)
    checks.show(truncate=False)
    failed = checks.where("passed = false").count()
    spark.stop()
    if failed:
        raise SystemExit(f"{failed} key checks failed")


if __name__ == "__main__":
    main()
