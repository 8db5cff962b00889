"""Command-line interface: ``python -m ordercast JOB DATA_DIR [options]``.

Every job in ``ordercast.plans`` is a subcommand, and its keyword arguments are the options.
"""

import argparse
import dataclasses
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from ordercast.plans import (
    behaviour,
    estimates,
    evaluation,
    exploration,
    features,
    forecasting,
    ingestion,
    live,
    modelling,
)
from ordercast.session import get_session

PLAN_MODULES = (
    forecasting,
    features,
    ingestion,
    evaluation,
    exploration,
    behaviour,
    modelling,
    live,
    estimates,
)
MAX_DISPLAY_ROWS = 50

# Option value formats: ISO dates, callables as ``module:function``, and mappings as JSON.
ARG_PARSERS = {
    date: date.fromisoformat,
    Callable: pkgutil.resolve_name,
    Mapping: json.loads,
}


def discover_jobs(
    modules: Sequence[ModuleType] = PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function annotated to return a DataFrame."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
        if inspect.signature(member).return_annotation is DataFrame
    }


def _get_keyword_params(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if type_hint is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    value_type = (get_args(type_hint) or [type_hint])[0]
    is_tuple = get_origin(type_hint) is tuple
    parser.add_argument(
        flag,
        type=ARG_PARSERS.get(value_type, value_type),
        nargs="*" if is_tuple else None,
        default=default,
        metavar=value_type.__name__.upper(),
        help=f"default: {' '.join(map(str, default)) if is_tuple else default}",
    )


def build_parser(
    modules: Sequence[ModuleType] = PLAN_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, expanding dataclass fields into options."""
    parser = argparse.ArgumentParser(
        prog="ordercast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        for param in _get_keyword_params(job):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    """Build a job's keyword arguments from the parsed command-line arguments."""

    def resolve_arg(name: str, default: object = None) -> object:
        if dataclasses.is_dataclass(default):
            return type(default)(
                *[resolve_arg(field.name) for field in dataclasses.fields(default)]
            )
        value = getattr(args, name)
        return tuple(value) if isinstance(value, list) else value

    return {
        param.name: resolve_arg(param.name, param.default)
        for param in _get_keyword_params(job)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = PLAN_MODULES
) -> None:
    """Run one job, then write its result or show the first rows."""
    args = build_parser(modules).parse_args(argv)
    job = discover_jobs(modules)[args.job]
    spark = get_session(f"ordercast {args.job}")
    result_df = job(spark, args.data_dir, **build_job_kwargs(job, args))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
