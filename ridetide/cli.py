"""Command-line interface. Each job's arguments come from its signature and its help text from its docstring."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from ridetide.periods import Period, Split
from ridetide.plans import (
    audits,
    catalog,
    comparisons,
    evaluation,
    exploration,
    features,
    flows,
    ingest,
    learners,
    linear,
    upkeep,
)
from ridetide.runtime import start_session
from ridetide.sources import stores
from ridetide.streaming import jobs as streams

_BATCH_JOBS = (
    catalog,
    ingest,
    audits,
    flows,
    exploration,
    features,
    evaluation,
    linear,
    learners,
    comparisons,
)

_PARSERS = {date: date.fromisoformat, Period: Period.parse, Split: Split.parse}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules that take a `spark` parameter, keyed by name."""
    return {
        name: job
        for module in (*_BATCH_JOBS, upkeep, streams)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(job).parameters
    }


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    type_args = get_args(parameter.annotation)
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    if NoneType in type_args:
        parse = _PARSERS.get(type_args[0], type_args[0])
        return {"type": lambda text: None if text == "None" else parse(text)}
    if is_dataclass(param_type) and param_type not in _PARSERS:
        return {
            "type": lambda text: replace(parameter.default, **json.loads(text)),
            "metavar": "JSON",
        }
    return {"type": _PARSERS.get(param_type, param_type)}


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
    else:
        option = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            option,
            default=parameter.default,
            help="default: %(default)s",
            **_get_argument_options(parameter),
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridetide", description="Hourly ride demand on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(start_session(job.__name__), **options)
    if output_path:
        stores.write_new(result_df, output_path)
    else:
        result_df.show()
