"""Load the plain SQL definitions (DuckDB dialect) stored alongside the queries.

A definition references input tables by name and other definitions as ``{{name}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.parent.rglob("sql/*.sql")}


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_find_sql_files())


def expand_sql(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with its definition as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )


def load_definition(name: str) -> str:
    """Load the named SQL definition with all placeholders expanded."""
    return expand_sql(_find_sql_files()[name].read_text(encoding="utf-8"))
