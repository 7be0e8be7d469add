"""Command-line interface for scheduled jobs and report previews. Exits with 1 if an error-severity check fails."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tapmart.analytics.monthly import build_monthly_report
from tapmart.functions.columns import sql_name
from tapmart.jobs import JOBS
from tapmart.plans.bronze import Bronze, ingest_csv
from tapmart.plans.review import diff_rebuild
from tapmart.plans.runs import rebuild, refresh_dashboards
from tapmart.plans.silver import PrebuiltSource, publish_silver_view
from tapmart.quality.checks import parse_checks
from tapmart.quality.failures import check_all_models
from tapmart.quality.profile import estimated_profile, profile
from tapmart.quality.runner import run_checks, summary
from tapmart.session import build_session
from tapmart.sources.catalog import write_table
from tapmart.sources.storage import Warehouse, open_table
from tapmart.streaming.layers import ingest_new_files

_PREVIEW_ROWS = 40


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if arguments.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    spark = spark or build_session(f"tapmart {arguments.command}")
    warehouse = Warehouse(
        spark, arguments.target, arguments.database, arguments.table_format
    )
    _output_result(arguments.action(warehouse, arguments), arguments)
    return int(bool(warehouse.failed_checks))


def _run(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS[arguments.job]
    data_dir = arguments.data_dir
    if arguments.built:
        data_dir = PrebuiltSource(
            data_dir, Warehouse(warehouse.spark, arguments.built, fmt=warehouse.fmt)
        )
    accepts_target = "target" in inspect.signature(job).parameters
    return job(
        warehouse.spark, data_dir, **({"target": warehouse} if accepts_target else {})
    )


def _handle_ingest(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    (ingest_new_files if arguments.new_files else ingest_csv)(
        arguments.landing, warehouse
    )
    return Bronze(warehouse).ledger()


def _handle_rebuild(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    if arguments.review:
        return diff_rebuild(
            _load_bronze_records(warehouse, arguments), warehouse, arguments.grain
        )
    return rebuild(
        _load_bronze_records(warehouse, arguments), warehouse, arguments.grain
    ).report()


def _handle_failures(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    return check_all_models(_load_bronze_records(warehouse, arguments), warehouse)


def _handle_refresh(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    return refresh_dashboards(arguments.landing, warehouse).report()


def _handle_report(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    return build_monthly_report(
        warehouse,
        arguments.month and datetime.strptime(arguments.month, "%Y-%m").date(),
    )


def _handle_view(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    publish_silver_view(
        warehouse.spark, arguments.source, arguments.view, arguments.grain
    )
    return warehouse.spark.sql(f"DESCRIBE {arguments.view}")


def _handle_check(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    locations, checks = parse_checks(arguments.file.read_text(encoding="utf-8"))
    spark, tables = warehouse.spark, {}
    for name, location in locations.items():
        table = warehouse.table(name)
        tables[name] = (
            table.read()
            if location == name and table.exists()
            else open_table(spark, location)
        )
    return summary(
        spark, run_checks(checks, tables, warehouse, f"{arguments.file.stem}_failures")
    )


def _handle_profile(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    df = open_table(warehouse.spark, arguments.table, warehouse.fmt)
    return (estimated_profile if arguments.estimate else profile)(df)


def _load_bronze_records(
    warehouse: Warehouse, arguments: argparse.Namespace
) -> DataFrame:
    if arguments.source:
        return open_table(warehouse.spark, arguments.source)
    if not Bronze(warehouse).table.exists():
        raise SystemExit(
            f"{warehouse.location} holds no bronze table; ingest one, or name a --source"
        )
    return Bronze(warehouse).records()


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save_as:
        write_table(result, arguments.save_as, arguments.format)
    elif arguments.save_to:
        result.write.save(arguments.save_to, arguments.format)
    else:
        # Key columns come first in every result. Spark takes the top N rows per partition, avoiding a global sort.
        result.orderBy(*map(sql_name, result.columns)).show(_PREVIEW_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    destination = output.add_mutually_exclusive_group()
    destination.add_argument(
        "--save-as", metavar="TABLE", help="replace this catalog table with the result"
    )
    destination.add_argument(
        "--save-to", metavar="FOLDER", help="write the result to this new folder"
    )
    output.add_argument(
        "--format", default="parquet", help="the format of the saved result"
    )
    output.add_argument(
        "--table-format", default="parquet", help="the format of stored tables"
    )
    output.add_argument(
        "--database", help="give stored tables lasting names in this catalog database"
    )
    warehouse = argparse.ArgumentParser(add_help=False, parents=[output])
    warehouse.add_argument(
        "--target", required=True, help="the folder of the warehouse"
    )
    source = argparse.ArgumentParser(add_help=False, parents=[warehouse])
    source.add_argument(
        "--source", help="bronze as a catalog table or path, if not the warehouse's own"
    )
    grain = argparse.ArgumentParser(add_help=False)
    grain.add_argument("--grain", choices=("card", "transaction"), default="card")

    parser = argparse.ArgumentParser(prog="tapmart", description=__doc__)
    parser.set_defaults(target=None)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")

    command = commands.add_parser(
        "run", parents=[output], help="run one job over the source tables"
    )
    command.add_argument("job", choices=JOBS, metavar="job")
    command.add_argument("data_dir", help="the folder of the source tables")
    command.add_argument("--target", help="where a job that stores tables keeps them")
    command.add_argument(
        "--built",
        metavar="FOLDER",
        help="read trips from this built trip star instead of bronze",
    )
    command.set_defaults(action=_run)

    command = commands.add_parser(
        "ingest", parents=[warehouse], help="load landed CSV files into bronze"
    )
    command.add_argument("landing", help="the folder of the files")
    command.add_argument(
        "--new-files",
        action="store_true",
        help="append each file once instead of reloading all",
    )
    command.set_defaults(action=_handle_ingest)

    command = commands.add_parser(
        "rebuild",
        parents=[source, grain],
        help="rebuild and check silver and a star schema",
    )
    command.add_argument(
        "--review", action="store_true", help="only list what would change in the marts"
    )
    command.set_defaults(action=_handle_rebuild)

    command = commands.add_parser(
        "failures", parents=[source], help="list what fails the card star's checks"
    )
    command.set_defaults(action=_handle_failures)

    command = commands.add_parser(
        "report", parents=[warehouse], help="the corridor report from a built trip star"
    )
    command.add_argument("--month", metavar="YYYY-MM", help="only this month")
    command.set_defaults(action=_handle_report)

    command = commands.add_parser(
        "view",
        parents=[output, grain],
        help="publish silver as a view that follows bronze",
    )
    command.add_argument("source", help="bronze's name in the catalog")
    command.add_argument("view", help="the view's name, with its database")
    command.set_defaults(action=_handle_view)

    command = commands.add_parser(
        "refresh",
        parents=[warehouse],
        help="go from landed CSV files to the dashboards",
    )
    command.add_argument("landing", help="the folder of the files")
    command.set_defaults(action=_handle_refresh)

    command = commands.add_parser(
        "check", parents=[warehouse], help="run the checks that a TOML file declares"
    )
    command.add_argument(
        "file", type=Path, help="its name also names the table of failures"
    )
    command.set_defaults(action=_handle_check)

    command = commands.add_parser(
        "profile", parents=[output], help="profile every column of a table"
    )
    command.add_argument(
        "table", help="a catalog table, or the path of Parquet or .csv files"
    )
    command.add_argument(
        "--estimate",
        action="store_true",
        help="estimate distinct counts and medians in one scan",
    )
    command.set_defaults(action=_handle_profile)
    return parser
