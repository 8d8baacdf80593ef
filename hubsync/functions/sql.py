"""Builders for SQL literals and conditional expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# The dollar sign is escaped because Spark substitutes ${...} even inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | None) -> str:
    """Return an escaped SQL string literal, or a typed null for ``None``."""
    return "CAST(NULL AS STRING)" if value is None else f"'{value.translate(_ESCAPES)}'"


def is_in(expr: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate, or ``false`` if there are no values."""
    in_list = ", ".join(map(literal, values))
    return f"({expr} IN ({in_list}))" if in_list else "false"


def all_not_null(columns: Iterable[str]) -> str:
    """Check whether all columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def first_matching_label(
    conditions: Mapping[str, str], default: str | None = None
) -> str:
    """Return the label of the first true condition, or ``default`` if none is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {literal(default)} END" if branches else literal(default)
    )


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return an array of the labels of all true conditions, in the given order."""
    elements = ", ".join(
        f"IF({condition}, {literal(label)}, '')"
        for label, condition in conditions.items()
    )
    return f"array_remove(array({elements}), '')"


def recode(expr: str, mapping: Mapping[str, str], default: str | None = None) -> str:
    """Map values by exact match; null and unmapped values become ``default``."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return (
        f"CASE {expr} {branches} ELSE {literal(default)} END"
        if mapping
        else literal(default)
    )
