"""Run a job from the command line: `ebbwatch JOB --source FOLDER [--target FOLDER] [settings]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import get_args, get_type_hints

from ebbwatch.catalog import Job, all_jobs
from ebbwatch.runtime import tune_shuffle_partitions, start_session

_PARSERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ebbwatch", description="Distributor churn analytics on Spark."
    )
    dispatch_command(parser, all_jobs(), argv)


def dispatch_command(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Job], argv: Sequence[str] | None
) -> None:
    """Add a subcommand for each job, parse the arguments and run the selected job."""
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
            ),
            job,
        )
    settings = vars(parser.parse_args(argv))
    name, output_path, rows_to_show = (
        settings.pop(option) for option in ("job", "output", "show")
    )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ebbwatch").setLevel(logging.INFO)
    spark = start_session()
    tune_shuffle_partitions(spark, settings["source"])
    result_df = jobs[name](spark, **settings)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(rows_to_show, truncate=False)


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add the common CLI options, plus one for each job parameter after the session and source."""
    subparser.add_argument(
        "--source", required=True, help="folder of the tables to read"
    )
    _, _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        hint = get_type_hints(job)[parameter.name]
        param_type, *_ = get_args(hint) or [hint]
        option = f"--{parameter.name.replace('_', '-')}"
        option_kwargs = (
            {"action": "store_true"}
            if param_type is bool
            else {"type": _PARSERS[param_type]}
        )
        subparser.add_argument(
            option,
            **option_kwargs,
            default=parameter.default,
            help="default: %(default)s",
        )
    subparser.add_argument(
        "--output",
        help="new path to write the result to as Parquet, instead of showing it",
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows of the result to show; default: %(default)s",
    )
