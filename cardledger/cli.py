"""Command line for scheduled runs, e.g. ``spark-submit cardledger/cli.py month-end ...``.

``month-end`` runs the month-end steps for one as-of time over a Parquet
source (or a JDBC source whose credentials come from the environment).
``job`` runs one job of :mod:`cardledger.jobs` by module and name over a
folder of input tables and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import json
import sys

from pyspark.sql import SparkSession

from cardledger import session
from cardledger.functions.periods import Period
from cardledger.plans import month_end
from cardledger.sources import jdbc

JOB_MODULES = ("reports", "quality", "changes", "analytics", "loads", "models")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cardledger")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("month-end", help="provision, load last month and write both reports")
    run.add_argument("--as-of", required=True, type=dt.datetime.fromisoformat)
    run.add_argument("--root", required=True, help="folder holding the table and report folders")
    run.add_argument("--db", default="cards")
    run.add_argument("--table", default="transactions")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--source-parquet", help="Parquet source rows")
    source.add_argument("--source-jdbc", help="JDBC URL of the source database")
    run.add_argument("--source-table", default="CreditCardTransactions")
    run.add_argument("--fail-rules", default=None, help="comma-separated rules that stop the load")
    run.add_argument("--cluster", action="store_true", help="apply the large-cluster sizing")
    job = sub.add_parser("job", help="run one job and write its result")
    job.add_argument("name", help="module.function, e.g. analytics.merchant_monthly_totals")
    job.add_argument("data_dir")
    job.add_argument("output")
    job.add_argument("--cluster", action="store_true")
    return parser.parse_args(argv)


def resolve_job(name: str):
    module, _, function = name.partition(".")
    if module not in JOB_MODULES or not function:
        raise SystemExit(f"unknown job {name!r}; use <module>.<function> with module in {JOB_MODULES}")
    return getattr(importlib.import_module(f"cardledger.jobs.{module}"), function)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"cardledger-{args.command}").getOrCreate()
    session.configure(spark, cluster=args.cluster)
    if args.command == "job":
        resolve_job(args.name)(spark, args.data_dir).write.mode("overwrite").parquet(args.output)
        return 0
    if args.source_parquet:
        source = spark.read.parquet(args.source_parquet)
    else:
        source = jdbc.jdbc_extract(spark, jdbc.Source(args.source_jdbc, args.source_table), Period.before(args.as_of))
    rules = tuple(r for r in args.fail_rules.split(",") if r) if args.fail_rules is not None else None
    layout = month_end.Layout(args.db, args.table, args.root.rstrip("/"))
    results = month_end.month_end_run(spark, source, layout, args.as_of, money_scale=2, fail_rules=rules)
    print(json.dumps([r.__dict__ for r in results]))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
