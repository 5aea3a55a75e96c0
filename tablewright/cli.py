"""The command line: run the restaurant project, or any single job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from tablewright.jobs import all_jobs
from tablewright.jobs.restaurant import run_restaurant_project
from tablewright.session import build_session


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    result_df = all_jobs()[options.name](build_session(options.master), options.data)
    if options.output:
        result_df.write.parquet(options.output, mode="errorifexists")
    else:
        result_df.show(truncate=False)


def _run_restaurant(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    _, loads = run_restaurant_project(
        spark, options.data, options.location, options.start, options.execution_time
    )
    for load in loads:
        print(load.model, load.period, load.audits.violations if load.audits else "")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="the folder that holds the raw tables"
    )
    common.add_argument(
        "--master", help="the Spark master; by default the one of spark-submit"
    )

    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the jobs").set_defaults(run=_list_jobs)

    job = subparsers.add_parser("job", parents=[common], help="run one job")
    job.add_argument("name", choices=sorted(all_jobs()), metavar="name")
    job.add_argument(
        "--output", help="a new folder for the result; by default some rows are shown"
    )
    job.set_defaults(run=_run_job)

    project = subparsers.add_parser(
        "restaurant", parents=[common], help="run the whole project"
    )
    project.add_argument(
        "--location", required=True, help="the folder of the warehouse"
    )
    project.add_argument("--start", required=True, help="the first day to cover")
    project.add_argument(
        "--execution-time", default=datetime.now(UTC), help="by default, now"
    )
    project.set_defaults(run=_run_restaurant)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    options.run(options)
