"""Reference SQL for cross-checking query results in a second engine.

Each statement is stored in the ``sql`` directory of its query's package and runs in DuckDB over views
named after the source tables. A ``-- uses: a, b`` directive declares the statements it depends on, and
``-- with: table = c`` overrides a source table with the result of ``c`` for the statement and its dependencies.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path


def load_statements(root: Path = Path(__file__).parent) -> dict[str, str]:
    """Load the SQL statements from the packages under ``root``, keyed by name."""
    return {path.stem: path.read_text() for path in sorted(root.glob("*/sql/*.sql"))}


def crosscheck_sql(name: str) -> str:
    """Return the reference SQL for the named query, including its dependencies."""
    return compose(load_statements()[name])


def compose(statement: str, known: Mapping[str, str] | None = None) -> str:
    """Resolve the dependencies and table overrides of ``statement`` from ``known`` and prepend them as CTEs."""
    known = known or load_statements()
    table_overrides = dict(
        entry.split(" = ") for entry in _parse_directive(statement, "with")
    )
    statement = _prepend_ctes(_resolve_dependencies(statement, known), statement)
    statement = _prepend_ctes(
        {table: f"SELECT * FROM {name}\n" for table, name in table_overrides.items()},
        statement,
    )
    return _prepend_ctes(
        {name: compose(known[name], known) for name in table_overrides.values()},
        statement,
    )


def _parse_directive(statement: str, keyword: str) -> list[str]:
    match = re.search(rf"^-- {keyword}: (.*)$", statement, re.MULTILINE)
    return match[1].split(", ") if match else []


def _resolve_dependencies(statement: str, known: Mapping[str, str]) -> dict[str, str]:
    dependencies = {}
    for name in _parse_directive(statement, "uses"):
        dependencies |= _resolve_dependencies(known[name], known) | {name: known[name]}
    return dependencies


def _prepend_ctes(definitions: Mapping[str, str], statement: str) -> str:
    if not definitions:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in definitions.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
