"""Reference SQL for cross-checking query results against DuckDB.

Each statement is a file in the ``sql`` directory next to its query. A ``-- uses: a, b`` line declares
the statements it depends on. Input tables must be registered as views under their own names.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Load the named SQL statement with its dependencies prepended as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    paths = {
        path.stem: path
        for directory in search_dirs
        for path in directory.glob("*/sql/*.sql")
    }
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in sql_by_name:
            sql = paths[cte_name].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
