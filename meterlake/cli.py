"""Command-line interface: one subcommand per job, with an option for each of its parameters."""

import argparse
import inspect
import sys
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import functions as F

from meterlake.catalog import JOBS, Job
from meterlake.session import build_session
from meterlake.sources.scratch import materialize


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one job, show or save its result, and return the process exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, show_rows, save_path, check_column = map(
        options.pop, ("job", "show", "save_as", "fail_unless")
    )
    if "output" in options and options["output"] is None:
        print(
            "No --output: the tables that this job writes will not be kept.",
            file=sys.stderr,
        )

    spark = build_session(f"meterlake {job_name}")
    result = jobs[job_name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    else:
        result = result if check_column is None else materialize(result)
        result.show(show_rows, truncate=False)
    if check_column is None:
        return 0
    return int(not result.filter(~F.col(check_column).eqNullSafe(True)).isEmpty())


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterlake", description="Runs one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("--source", required=True, help="where the job's input is")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        optional_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            **(
                {"required": True}
                if parameter.default is parameter.empty
                else optional_kwargs
            ),
            **_get_argument_options(parameter.annotation),
        )
    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    result_group.add_argument(
        "--save-as", metavar="PATH", help="write it to a new Parquet folder"
    )
    result_group.add_argument(
        "--fail-unless",
        metavar="COLUMN",
        help="exit with status 1 unless it is true in every row",
    )


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` options that parse a string into the annotated type."""
    if get_origin(annotation) is UnionType:
        return _get_argument_options(
            next(arg for arg in get_args(annotation) if arg is not NoneType)
        )
    if get_origin(annotation) is tuple:
        return {"nargs": "+", "type": get_args(annotation)[0]}
    return {
        "type": {date: date.fromisoformat, datetime: _parse_timestamp}.get(
            annotation, annotation
        )
    }


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
