"""Command-line interface for corpus preparation, with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from linkloom.core import files
from linkloom.core.scratch import cleanup_scratch
from linkloom.core.session import get_or_create_session
from linkloom.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in its own Spark session, then clean up its scratch tables."""
    parser = build_parser()
    args = parser.parse_args(argv)
    with get_or_create_session(f"linkloom {args.job.__name__}") as spark:
        try:
            run(spark, **vars(args))
        except (ValueError, FileNotFoundError, FileExistsError) as error:
            parser.exit(2, f"{parser.prog}: {error}\n")
        finally:
            cleanup_scratch(spark)


def run(
    spark: SparkSession, job: Callable, source: str, output: str, **options
) -> None:
    """Run a job, raising an error if its input is missing or its output already exists."""
    files.require_inputs(spark, source=source)
    files.require_new_outputs(spark, output=output)
    job(spark, source, output, **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, using job docstrings as help and parameters after ``spark`` as options."""
    parser = argparse.ArgumentParser(
        "linkloom.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        return {"type": parameter.annotation, "required": True}
    help_text = f"default: {parameter.default}"
    return {
        "type": parameter.annotation,
        "default": parameter.default,
        "help": help_text,
    }
