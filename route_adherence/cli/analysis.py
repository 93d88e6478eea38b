"""Commands that run analytical queries and display or write the results."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from route_adherence.catalog import discover_queries
from route_adherence.cli.arguments import Commands, pair
from route_adherence.dataset import Dataset
from route_adherence.reporting.ranges import GRAINS, adherence_between


def register(commands: Commands) -> None:
    """Register the analysis subcommands."""
    query = commands.add("query", _run_query)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--option",
        type=pair,
        action="append",
        default=[],
        help="such as area=Trad or chains=false",
    )

    adherence = commands.add("adherence", _measure_adherence)
    adherence.add_argument("--start", type=date.fromisoformat, required=True)
    adherence.add_argument(
        "--end", type=date.fromisoformat, required=True, help="the first day left out"
    )
    adherence.add_argument("--by", choices=list(GRAINS), default="area")
    adherence.add_argument(
        "--only", type=pair, action="append", default=[], help="such as area=Trad"
    )

    for parser in (query, adherence):
        parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        parser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show without --output",
        )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the built-in queries."""
    query = discover_queries()[args.name]
    defaults = query.__kwdefaults__ or {}
    try:
        options = {
            name: _parse_query_param(defaults[name], text) for name, text in args.option
        }
    except (KeyError, ValueError) as error:
        args.reject(
            f"bad option ({error}); {args.name} takes: {', '.join(defaults) or 'none'}"
        )
    _write_or_show(query(spark, args.data, **options), args)


def _measure_adherence(spark: SparkSession, args: Namespace) -> None:
    """Measure adherence over a date range."""
    result = adherence_between(Dataset(spark, args.data), args.start, args.end, args.by)
    for key, value in args.only:
        if key not in GRAINS[args.by]:
            args.reject(f"adherence by {args.by} has no key {key}")
        result = result.filter(result[key] == value)
    _write_or_show(result, args)


def _parse_query_param(default: object, text: str) -> object:
    if isinstance(default, bool):
        return {"true": True, "false": False}[text]
    if isinstance(default, int):
        return int(text)
    return date.fromisoformat(text) if isinstance(default, date) else text


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
