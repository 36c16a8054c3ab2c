"""Run a job from the command line: ``python -m parcelworks JOB SOURCE [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from parcelworks.jobs import JOBS
from parcelworks.plans.acquisition import AcquisitionOptions, read_acquired
from parcelworks.session import get_session
from parcelworks.sources.csv import write_csv


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job, and show or save its result."""
    options = vars(_build_parser().parse_args(argv))
    job_name, output_dir, file_format, num_rows = (
        options.pop(key) for key in ("job", "save", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("parcelworks").setLevel(logging.INFO)
    try:
        result_df = JOBS[job_name](get_session(f"parcelworks {job_name}"), **options)
    except ValueError as error:
        raise SystemExit(f"parcelworks {job_name}: {error}") from error
    if output_dir is None:
        result_df.show(num_rows, truncate=40)
    elif file_format == "csv":
        write_csv(result_df, output_dir)
    else:
        result_df.write.parquet(output_dir)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="parcelworks")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job_name, help=summary, description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv"], default="parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.kind is parameter.VAR_KEYWORD:
        for name in AcquisitionOptions.__annotations__:
            _add_argument(parser, inspect.signature(read_acquired).parameters[name])
        return
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    is_string = parameter.annotation.startswith("str")
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=str if is_string else _parse_json_or_string,
        nargs="*" if "Sequence" in parameter.annotation else None,
        default=argparse.SUPPRESS,
        help=f"default: {parameter.default}",
    )


def _parse_json_or_string(argument: str) -> Any:
    try:
        return json.loads(argument)
    except ValueError:
        return argument
