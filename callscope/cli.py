"""Command-line interface: `callscope <job> --source ... --output ...`, with one option per job parameter."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import get_args, get_origin

from callscope.catalog import JOBS
from callscope.errors import JobError
from callscope.session import build_session
from callscope.sources.lookups import LookupService
from callscope.sources.outputs import Output, log
from callscope.streaming.runner import Schedule


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the requested job and return the exit status."""
    settings = vars(_build_parser(jobs).parse_args(argv))
    name = settings.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        _run_job(name, jobs[name], settings)
    except JobError as error:
        print(f"callscope {name}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(name: str, job: Callable, settings: dict) -> None:
    spark = build_session()
    parameters = inspect.signature(job).parameters
    if "schedule" in parameters:
        schedule_args = {
            key: settings.pop(key)
            for key in ("every", "max_files", "max_bytes")
            if key in settings
        }
        settings["schedule"] = Schedule(**schedule_args)
    if "output" in parameters:
        job(spark, **settings)
        return
    output = Output(spark, settings.pop("output"))
    file_format = settings.pop("format")
    result_df = job(spark, **settings)
    if file_format == "csv":
        output.write_report(name, result_df)
    else:
        output.write_table(name, result_df)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="callscope", description="Run one Spark job and save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_job_options(job_parser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument("--output", required=True, help="the folder to save in")
    if "output" not in parameters:
        parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    for name, parameter in parameters.items():
        if name == "source":
            parser.add_argument(
                "--source",
                required=True,
                help="a folder of tables, or catalog:<namespace>",
            )
        elif name == "as_of":
            parser.add_argument(
                "--as-of",
                required=True,
                type=_parse_timestamp,
                help="a moment in UTC, or 'now'",
            )
        elif LookupService in get_args(parameter.annotation):
            parser.add_argument(
                f"--{name}",
                type=_resolve_lookup,
                help="module:function that asks about one address",
            )
        elif name == "schedule":
            parser.add_argument(
                "--every", help="keep running at an interval such as '5 minutes'"
            )
            parser.add_argument(
                "--max-files", type=int, help="the most files in one increment"
            )
            parser.add_argument(
                "--max-bytes", type=int, help="the most bytes in one increment"
            )
        elif name not in ("spark", "output"):
            _add_plain_option(parser, parameter)


def _add_plain_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_types = get_args(parameter.annotation) or (parameter.annotation,)
    required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=next(
            (
                numeric_type
                for numeric_type in (int, float)
                if numeric_type in param_types
            ),
            str,
        ),
        nargs="*" if get_origin(parameter.annotation) is Sequence else None,
        required=required,
        help=None if required else f"default: {parameter.default}",
    )


def _parse_timestamp(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def _resolve_lookup(name: str) -> LookupService:
    try:
        return LookupService(pkgutil.resolve_name(name))
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
