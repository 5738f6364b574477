"""Command-line interface: one subcommand per job, ``sql`` for ad-hoc queries and ``unused`` for housekeeping."""

import argparse
import inspect
import logging
from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from showledger.catalog import JOBS, get_job_options
from showledger.functions.dates import utc_now
from showledger.session import build_session
from showledger.sources.landing import LandingFolder
from showledger.storage.files import FileSystem
from showledger.storage.store import Store
from showledger.views import register_views
from showledger.warehouse import Warehouse


def day(text: str) -> date:
    """Parse an ISO date such as 2024-03-21, or "today" for the current UTC date."""
    return utc_now().date() if text == "today" else date.fromisoformat(text)


def moment(text: str) -> datetime:
    """Parse a UTC timestamp such as 2024-03-21T06:00, or "now" for the current time."""
    return utc_now() if text == "now" else datetime.fromisoformat(text)


_OPTION_TYPES = {int: int, float: float, date: day, datetime: moment}


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("showledger").setLevel(logging.INFO)
    run_command(build_session(args.master, dict(args.conf)), args)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the command line. A job's date and timestamp options are required when ``--work-dir`` is set."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command in JOBS and args.work_dir:
        for option in get_job_options(JOBS[args.command]):
            if option.annotation in (date, datetime) and option.name not in args:
                parser.error(
                    f"{_option_flag(option)} is required together with --work-dir"
                )
    return args


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "unused":
        for path in _find_unused_paths(spark, args.work_dir):
            print(path)
    elif args.command == "sql":
        register_views(Warehouse(spark, args.data_dir, args.work_dir))
        _output_result(spark.sql(args.statement), args)
    else:
        job = JOBS[args.command]
        options = {
            option.name: getattr(args, option.name, option.default)
            for option in get_job_options(job)
        }
        _output_result(job(spark, args.data_dir, args.work_dir, **options), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "showledger", description="A Spark warehouse for live-event listings."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = _add_common_options(
            subparsers.add_parser(name, help=summary, description=description)
        )
        for option in get_job_options(job):
            option_type = _OPTION_TYPES.get(option.annotation, str)
            help_text = f"default: {option.default}"
            job_parser.add_argument(
                _option_flag(option),
                type=option_type,
                default=argparse.SUPPRESS,
                help=help_text,
            )
    sql_parser = _add_common_options(
        subparsers.add_parser(
            "sql", help="Query the history and the published star in SQL."
        )
    )
    sql_parser.add_argument("statement")
    unused_parser = subparsers.add_parser(
        "unused", help="Print the superseded data folders and expired landed objects."
    )
    unused_parser.add_argument("--work-dir", required=True)
    return parser


def _find_unused_paths(spark: SparkSession, work_dir: str) -> Iterator[str]:
    """Yield paths that are safe to delete once no job or reader is running. Jobs never delete earlier runs' data."""
    for entry in FileSystem(spark, work_dir).entries(work_dir):
        if (store := Store(spark, entry.path)).head.number:
            yield from store.unused_folders()
    now = utc_now()
    for landed_object in LandingFolder(spark, f"{work_dir}/landing").objects():
        if landed_object.is_expired(now):
            yield landed_object.path


def _add_common_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--data-dir", required=True, help="folder with the input tables"
    )
    parser.add_argument(
        "--work-dir", help="folder for what jobs store; without it nothing is kept"
    )
    parser.add_argument(
        "--output",
        help="new folder to write the whole result to, as Parquet, instead of showing it",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="result rows to print; default: 20",
    )
    return parser


def _option_flag(option: inspect.Parameter) -> str:
    return f"--{option.name.replace('_', '-')}"


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    elif args.show:
        df.show(args.show, truncate=40)
