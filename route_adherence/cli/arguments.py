"""Argument parsing helpers shared by all commands."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

Handler = Callable[[SparkSession, Namespace], int | None]


class Commands:
    """Subcommand registry for an argument parser."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._parsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self, name: str, handler: Handler, *, reads_data: bool = True
    ) -> ArgumentParser:
        """Register a subcommand, using the handler's docstring as its help text."""
        parser = self._parsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(handler=handler, reject=parser.error)
        parser.add_argument(
            "--conf",
            type=pair,
            action="append",
            default=[],
            help="a Spark property, as NAME=VALUE",
        )
        if reads_data:
            parser.add_argument("--data", help="the folder that holds <table>.parquet")
        return parser


def pair(text: str) -> tuple[str, str]:
    """Parse an argument of the form NAME=VALUE."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
