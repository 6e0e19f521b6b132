"""Run a job: ``python -m salesflow <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime

from salesflow.jobs import Job, all_jobs
from salesflow.plans.browser.overview import list_schema
from salesflow.plans.browser.pages import browse_page
from salesflow.session import session_builder

# Read-only commands that need no input directory.
_CATALOG_READERS = {"list_schema": list_schema, "browse_page": browse_page}
_CONVERTERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as CLI arguments."""
    parser = argparse.ArgumentParser(
        prog="salesflow", description="Marketplace sales jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (all_jobs() | _CATALOG_READERS).items():
        description = inspect.getdoc(job)
        summary = description.split("\n\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--result-dir", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        param_type = next(iter(typing.get_args(hints[name])), hints[name])
        if parameter.default is parameter.empty:
            subparser.add_argument(name)
            continue
        arg_options = {"type": _CONVERTERS.get(param_type, param_type)}
        if param_type is bool:
            arg_options = {"action": argparse.BooleanOptionalAction}
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        subparser.add_argument(
            flag, default=default, help="default: %(default)s", **arg_options
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job, result_dir, rows_to_show = (
        options.pop(name, None) for name in ("job", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("salesflow").setLevel(logging.INFO)
    spark = session_builder(f"salesflow {job.__name__}").getOrCreate()
    result_df = job(spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    if rows_to_show:
        result_df.show(rows_to_show)


if __name__ == "__main__":
    main()
