"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, one file per result. They specify the expected
output without regard to scale, and the tests compare the Spark results against them. A definition
can reference another by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8") for path in _PACKAGE_DIR.glob("*/sql/*.sql")
    }


def has_definition(name: str) -> bool:
    """Return whether a query has a SQL definition. Approximate queries and ML models do not."""
    return name in _load_definitions()


def get_sql_definition(name: str) -> str:
    """Return a query's definition as a single SQL statement over the input tables."""
    return prepend_definitions(_load_definitions()[name])


def prepend_definitions(statement: str) -> str:
    """Make a statement self-contained by prepending the definitions it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _load_definitions() and name not in ctes:
                collect_dependencies(_load_definitions()[name])
                ctes[name] = _load_definitions()[name]

    collect_dependencies(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
