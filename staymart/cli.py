"""Build, refresh and analyse a warehouse of short-stay rental listings."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymart.plans.catalog import register
from staymart.plans.reconcile import reconcile
from staymart.plans.refresh import RunPolicy, refresh, row_counts
from staymart.registry import PACKAGES, all_jobs, discover_jobs
from staymart.session import build_session
from staymart.sources.landing import Landing
from staymart.sources.scratch import materialise
from staymart.sources.store import WAREHOUSE_SETTING, Warehouse
from staymart.warehouse.current import CURRENT_ROWS_SETTING


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    line_separator = "\r\n" if args.crlf else "\n"
    warehouse = Warehouse(spark, args.warehouse)
    landing = Landing(
        spark, args.landing, line_separator, not args.split_files
    ).as_of_now()
    policy = RunPolicy(retries=args.retries, retry_delay_seconds=args.retry_delay)
    tables = refresh(landing, warehouse, policy, args.rebuild)
    if not args.reconcile:
        return row_counts(tables)
    checks = materialise(reconcile(landing, warehouse, tables))
    if failed_checks := checks.filter("NOT agrees").collect():
        raise SystemExit(f"control totals disagree: {failed_checks}")
    return checks


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    session = spark.newSession()
    if args.warehouse:
        session.conf.set(WAREHOUSE_SETTING, args.warehouse)
    if args.current_rows:
        session.conf.set(CURRENT_ROWS_SETTING, args.current_rows)
    return all_jobs()[args.job](session, args.data_dir)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    register(Warehouse(spark, args.warehouse))
    return spark.sql(args.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staymart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs and what they are for")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=25, help="rows to print otherwise"
        )
        return subparser

    subparser = add_command(
        "refresh", _refresh, "build, refresh or resume a warehouse from CSV files"
    )
    subparser.add_argument("landing", help="folder with the delivered files")
    subparser.add_argument("warehouse", help="folder for the stored layers")
    subparser.add_argument(
        "--rebuild", action="store_true", help="replace up-to-date tables too"
    )
    subparser.add_argument(
        "--reconcile", action="store_true", help="fail unless totals agree"
    )
    subparser.add_argument(
        "--crlf", action="store_true", help="records end with CR and LF"
    )
    subparser.add_argument(
        "--split-files", action="store_true", help="no field holds a line break"
    )
    subparser.add_argument("--retries", type=int, default=RunPolicy.retries)
    subparser.add_argument(
        "--retry-delay", type=float, default=RunPolicy.retry_delay_seconds
    )

    subparser = add_command("run", _run_job, "run one job on a market's data folder")
    subparser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="see `staymart jobs`"
    )
    subparser.add_argument("data_dir", help="folder with the market's tables")
    subparser.add_argument(
        "--warehouse", help="folder for the tables that the job stores"
    )
    subparser.add_argument(
        "--current-rows", help="warehouse whose monthly_readings to analyse"
    )

    subparser = add_command(
        "sql", _run_query, "query datamart.est_rev, raw_listing, quarantine and others"
    )
    subparser.add_argument("warehouse", help="folder with the stored layers")
    subparser.add_argument("statement", help="a Spark SQL statement")
    return parser


def _list_jobs() -> None:
    for package in PACKAGES:
        print(package)
        for name, job in discover_jobs(package).items():
            print(f"  {name:32}{job.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staymart").setLevel(logging.INFO)
    result = args.action(build_session(f"staymart {args.command}"), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=40)
