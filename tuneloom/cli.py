"""CLI that exposes each function in `tuneloom.commands` as a subcommand with the same arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tuneloom.commands import batch, streams
from tuneloom.plans.listing import get_public_functions
from tuneloom.session import build_session
from tuneloom.workspace import cleanup_scratch

COMMANDS = {
    name.replace("_", "-"): function
    for name, function in get_public_functions(batch, streams).items()
}


def parse_command(
    argv: Sequence[str] | None = None,
) -> Callable[[SparkSession], int | None]:
    """Parse command-line arguments and return the job as a callable that takes a SparkSession."""
    parser = argparse.ArgumentParser(
        prog="tuneloom",
        epilog="Without --every, such as '5 seconds', a stream job catches up and then ends.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    arguments = vars(parser.parse_args(argv))
    function = COMMANDS[arguments.pop("command")]
    return lambda spark: function(spark, **arguments)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job in its own SparkSession and return the exit code."""
    job = parse_command(argv)
    logging.basicConfig(format="%(asctime)s - %(name)s - %(levelname)s - %(message)s")
    logging.getLogger("tuneloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        return job(spark) or 0
    finally:
        cleanup_scratch()
        spark.stop()


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a parameter as an option typed by its default, or as a positional if it has no default."""
    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif default in (None, ""):
        parser.add_argument(option, default=default)
    elif isinstance(default, bool):
        parser.add_argument(option, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            option, type=int, nargs="+", default=default, help=f"default {default}"
        )
    else:
        parser.add_argument(
            option, type=type(default), default=default, help=f"default {default}"
        )
