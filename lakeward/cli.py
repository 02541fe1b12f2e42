"""Command-line runner.

    python -m lakeward.cli daily-refresh --tables /landing/parquet --root s3a://lake/lakeward [--as-of 2026-01-01]
    python -m lakeward.cli run report_quality_scores --tables /landing/parquet [--output /out/scores]

``daily-refresh`` writes the silver, quarantine and gold tables under
``--root`` and prints their sizes.  ``run`` executes any job of
``lakeward.plans.queries`` by name, prints its result, or writes it as
Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lakeward.config import AS_OF_SETTING


def _session(app: str, as_of: str | None) -> SparkSession:
    spark = SparkSession.builder.appName(app).getOrCreate()
    if as_of:
        spark.conf.set(AS_OF_SETTING, as_of)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeward", description="Data-quality and governance jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-refresh", help="refresh silver and quarantine, then gold")
    daily.add_argument("--tables", required=True, help="folder holding the landed <name>.parquet tables")
    daily.add_argument("--root", required=True, help="storage root of the warehouse namespaces")
    daily.add_argument("--prefix", default="", help="prefix of the namespace names")
    daily.add_argument("--as-of", default=None, help="run date (YYYY-MM-DD); default today")
    run = sub.add_parser("run", help="run one job or report by name")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding the landed <name>.parquet tables")
    run.add_argument("--as-of", default=None, help="run date (YYYY-MM-DD); default today")
    run.add_argument("--output", default=None, help="write the result here as Parquet instead of printing it")
    args = parser.parse_args(argv)

    if args.command == "daily-refresh":
        from lakeward.plans import refresh
        from lakeward.plans.queries import ALL_BRONZE
        from lakeward.sources.tables import Warehouse, read_tables

        spark = _session("lakeward-daily-refresh", args.as_of)
        wh = Warehouse(spark, args.root, prefix=args.prefix)
        refresh.daily_refresh(wh, read_tables(spark, args.tables, ALL_BRONZE)).show(truncate=False)
        return 0

    from lakeward.plans import queries

    job = getattr(queries, args.name, None)
    if args.name.startswith("_") or getattr(job, "__module__", None) != queries.__name__:
        parser.error(f"unknown job {args.name!r}")
    spark = _session(f"lakeward-{args.name}", args.as_of)
    result = job(spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
