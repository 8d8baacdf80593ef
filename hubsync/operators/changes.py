"""Change detection between a source row and its matching target row, stored in a struct column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hubsync.functions.sql import all_matching_labels


def get_changed_rows(
    df: DataFrame, match_col: str, columns: Sequence[str], *, nulls_clear: bool
) -> DataFrame:
    """Return unmatched or changed rows, listing the columns that differ in ``changed_columns``.

    If ``nulls_clear`` is true, the source is authoritative, so a null replacing a stored value
    counts as a change. Otherwise a source null means "unknown" and never counts as a change.
    """
    conditions = {
        column: f"NOT ({column} <=> {match_col}.{column})" for column in columns
    }
    if not nulls_clear:
        conditions = {
            column: f"({column} IS NOT NULL AND {condition})"
            for column, condition in conditions.items()
        }
    changed = df.filter(" OR ".join([f"{match_col} IS NULL", *conditions.values()]))
    return changed.selectExpr(
        "*", f"{all_matching_labels(conditions)} AS changed_columns"
    )
