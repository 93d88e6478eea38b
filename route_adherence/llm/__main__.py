"""Apply a corpus operator to its table in a data folder, and store the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from route_adherence.llm import queries
from route_adherence.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the predefined corpus queries."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m route_adherence.llm", description=__doc__
    )
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="a new Parquet folder")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
