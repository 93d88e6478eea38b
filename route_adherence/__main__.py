"""CLI entry point for ``python -m route_adherence`` and ``spark-submit``."""

import sys

from route_adherence.cli import main

if __name__ == "__main__":
    sys.exit(main())
