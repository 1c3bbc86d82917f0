"""Command-line interface with one subcommand per job, generated from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from civitide.plans import all_plans, intake
from civitide.session import build_session


def _switch(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise argparse.ArgumentTypeError("expected true or false")
    return text.lower() == "true"


_ARGUMENT_PARSERS = {
    bool: _switch,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser for the ``job`` to run and its arguments. Includes all jobs by default."""
    parser = argparse.ArgumentParser(
        prog="civitide", description="Spark jobs for civic data."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((jobs or all_plans() | intake.JOBS).items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run one job. The master and all Spark settings come from Spark's own configuration."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job: Callable[..., DataFrame] = arguments.pop("job")
    output_path = arguments.pop("output")
    num_rows = arguments.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    result_df = job(build_session(f"civitide {job.__name__}"), **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a CLI argument.

    Parameters without a default are positional. Nullable scalars parse ``none`` as None.
    """
    types = (parameter.annotation,)
    if isinstance(parameter.annotation, UnionType):
        types = get_args(parameter.annotation)
    is_list = get_origin(types[0]) is Sequence
    value_type = get_args(types[0])[0] if is_list else types[0]

    def parse_value(text: str):
        if text == "none" and NoneType in types and not is_list:
            return None
        return _ARGUMENT_PARSERS.get(value_type, value_type)(text)

    options = {"type": parse_value, "nargs": "+" if is_list else None}
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, help="(%(default)s)", **options
        )
