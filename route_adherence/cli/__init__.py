"""Command-line interface. Exits with 0 on success, 1 if no leader is found and 2 for invalid input or usage."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from route_adherence.cli import analysis, loading, reports, streams
from route_adherence.cli.arguments import Commands
from route_adherence.session import build_session
from route_adherence.sources.readers import SourceError

log = logging.getLogger("route_adherence")

EXIT_BAD_INPUT = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="route-adherence", description=__doc__)
    commands = Commands(parser)
    for module in (reports, analysis, loading, streams):
        module.register(commands)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.handler(build_session(dict(args.conf)), args) or 0
    except (SourceError, FileExistsError) as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT
