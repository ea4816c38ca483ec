"""Run one job on a warehouse. Every job is a command, and its parameters are the options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from travel_mart.plans import (
    airports,
    demand,
    estimates,
    history,
    housekeeping,
    incremental,
    journeys,
    loads,
    models,
    network,
    quality,
    reports,
    runs,
    staging,
    upkeep,
)
from travel_mart.session import build_session
from travel_mart.streaming import ingest
from travel_mart.streaming import reports as live_reports
from travel_mart.streaming import runs as live_runs

JOB_MODULES = (
    runs,
    airports,
    staging,
    loads,
    reports,
    incremental,
    quality,
    history,
    demand,
    journeys,
    network,
    estimates,
    models,
    live_runs,
    ingest,
    live_reports,
    housekeeping,
    upkeep,
)
JOB_SIGNATURE = ["spark", "location"]


def discover_jobs() -> dict[str, Callable]:
    """Map command names to functions whose first parameters are ``spark`` and ``location``."""
    return {
        name.replace("_", "-"): member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == JOB_SIGNATURE
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="travel-mart", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "location", help="the warehouse's base folder, or an export"
        )
        for parameter in _get_job_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("travel_mart").setLevel(logging.INFO)

    job_kwargs = {
        parameter.name: _get_option_value(args, parameter)
        for parameter in _get_job_parameters(args.job)
    }
    spark = build_session(f"travel_mart {args.job.__name__}")
    result = args.job(spark, args.location, **job_kwargs)
    if not isinstance(result, DataFrame):
        return
    if args.output:
        result.write.parquet(args.output)
    elif args.show:
        result.show(args.show, truncate=60)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[len(JOB_SIGNATURE) :]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add a CLI option for a job parameter, or one per field for a dataclass such as ``Market``."""
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    kwargs = {"type": annotation if annotation in (int, float) else str}
    if isinstance(default, Mapping):
        kwargs = {"type": _assignment, "nargs": "+", "metavar": "NAME=VALUE"}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    if default is inspect.Parameter.empty:
        kwargs |= {"required": True}
    else:
        kwargs |= {"default": default, "help": f"default: {default}"}
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=")
    return name, value


def _get_option_value(args: argparse.Namespace, parameter: inspect.Parameter) -> object:
    default = parameter.default
    if dataclasses.is_dataclass(default):
        field_names = [field.name for field in dataclasses.fields(default)]
        return dataclasses.replace(
            default, **{name: getattr(args, name) for name in field_names}
        )
    value = getattr(args, parameter.name)
    return dict(value) if isinstance(default, Mapping) else value
