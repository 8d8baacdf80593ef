"""Shared filters and SQL expressions for triaged rows and import records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hubsync.functions.keyvalue import DATA_VALUE_LIST
from hubsync.settings import Settings

# A plain cast formats large scores in scientific notation, which the hub can't parse as a number.
_TEXT_FORMAT_EXPRS = {
    "score": "IF(abs(score) < 1e7, CAST(score AS STRING), format_number(score, '0.0#'))"
}


def filter_accepted(triaged: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``."""
    return triaged.filter("reason IS NULL")


def filter_rejected(triaged: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return triaged.filter("reason IS NOT NULL")


def record_id_exprs(existing_id_expr: str, new_id_expr: str) -> list[str]:
    """Return expressions for ``existing_id`` and ``record_id``, which falls back to the new id."""
    return [
        f"{existing_id_expr} AS existing_id",
        f"coalesce({existing_id_expr}, {new_id_expr}) AS record_id",
    ]


def data_values(settings: Settings, columns: Sequence[str]) -> str:
    """Build an event's ``data_values`` expression, pairing non-null values with element ids."""
    element_ids = {
        _TEXT_FORMAT_EXPRS.get(column, column): settings.elements[column]
        for column in columns
    }
    return f"{DATA_VALUE_LIST.from_columns(element_ids)} AS data_values"
