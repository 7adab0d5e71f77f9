"""DuckDB reference implementations of the queries, for validating results on data that fits on one machine.

Each statement is in the ``sql`` folder next to the query's code and reads views named after the tables. A
``-- uses: a, b`` line declares dependencies on other statements, which are included as CTEs of the same name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_find_sql_files())


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    statements = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}


def build_statement(name: str) -> str:
    """Build an executable query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
