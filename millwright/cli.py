"""Command-line interface: `python -m millwright JOB DATA_DIR [options]`.

A job's keyword arguments become CLI options, as do the fields of a config dataclass such as `WindowShape`.
"""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import datetime, timedelta, timezone
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from millwright.plans import (
    anomalies,
    exports,
    faults,
    housekeeping,
    ingest,
    live,
    models,
    monitoring,
    preparation,
    serving,
    training,
    validation,
)
from millwright.session import build_session

JOB_MODULES = (
    ingest,
    exports,
    monitoring,
    preparation,
    training,
    models,
    serving,
    validation,
    anomalies,
    faults,
    live,
)

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `JOB_MODULES`, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or 'now'. Jobs treat a timestamp without an offset as UTC."""
    return datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)


def duration(text: str) -> timedelta:
    """Parse a duration such as 10s, 60m, 720h or 90d."""
    if not re.fullmatch(r"\d+(\.\d+)?[smhd]", text):
        raise ValueError(text)
    return timedelta(**{_UNITS[text[-1]]: float(text[:-1])})


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="millwright", description="Run a condition-monitoring job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _get_commands().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the report to print",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole report to this new Parquet folder",
        )
        for param in _get_job_parameters(job):
            _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = _get_commands()[args["job"]]
    spark = build_session(f"millwright {args['job']}")
    job_kwargs = {
        param.name: _get_option_value(args, param.name, param.default)
        for param in _get_job_parameters(job)
    }
    report = job(spark, args["data_dir"], **job_kwargs)
    if args["save"]:
        report.write.parquet(args["save"])
        report = spark.read.parquet(args["save"])
    report.show(args["show"], truncate=False)


def _get_commands() -> dict[str, Callable[..., DataFrame]]:
    return {**discover_jobs(), "compact_table": housekeeping.compact_table}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
) -> None:
    if is_dataclass(default):
        for field in fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    kwargs = {"default": default, "help": "default: %(default)s"}
    is_optional = get_origin(arg_type) is UnionType
    if is_optional:
        arg_type = get_args(arg_type)[0]
    if get_origin(arg_type) is Sequence:
        arg_type, kwargs["nargs"] = get_args(arg_type)[0], "+"
    convert = {datetime: moment, timedelta: duration}.get(arg_type, arg_type)

    def option_value(text: str) -> Any:
        return (
            None
            if is_optional and arg_type is not str and text == "none"
            else convert(text)
        )

    kwargs |= (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": option_value}
    )
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _get_option_value(args: Mapping[str, Any], name: str, default: Any) -> Any:
    if is_dataclass(default):
        overrides = {
            field.name: _get_option_value(
                args, field.name, getattr(default, field.name)
            )
            for field in fields(default)
        }
        return replace(default, **overrides)
    return args[name]
