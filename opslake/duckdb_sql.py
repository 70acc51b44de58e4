"""Reference DuckDB queries for testing the Spark jobs, written independently of the Spark code.

Each statement is a file in the ``sql`` directory next to its job, named after its result. It reads
the raw feeds as views and declares dependencies on other statements in ``-- uses:`` lines.
The connection's time zone must be UTC.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/**/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all SQL statements."""
    return list(_find_sql_files())


def statement(name: str) -> str:
    """Build a single query for the named statement, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
