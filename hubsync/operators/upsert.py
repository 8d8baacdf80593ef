"""Upserts on a unique key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def align_to_schema(df: DataFrame, target: DataFrame) -> DataFrame:
    """Select exactly the columns of ``target``, filling missing ones with typed nulls."""
    null_exprs = {
        name: f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in target.dtypes
    }
    return df.selectExpr(
        *(name if name in df.columns else null_exprs[name] for name in null_exprs)
    )


def get_upserted_rows(
    target: DataFrame, source: DataFrame, key: str, updates: Mapping[str, str]
) -> DataFrame:
    """Return the rows that an upsert inserts or updates.

    Both inputs must be unique on ``key``. Unmatched source rows are inserted as is. For matched
    rows, ``updates`` maps each column to update to a SQL expression over the structs
    ``old`` (target) and ``new`` (source).
    """
    row_struct = f"struct({', '.join(target.columns)})"
    source_rows = align_to_schema(source, target).selectExpr(
        key, f"{row_struct} AS new"
    )
    joined = source_rows.join(
        target.selectExpr(key, f"{row_struct} AS old"), key, "left"
    )
    return joined.selectExpr(
        *(
            f"IF(old IS NULL, new.{c}, {updates.get(c, 'old.' + c)}) AS {c}"
            for c in target.columns
        )
    )


def get_upsert_delta(
    target: DataFrame, source: DataFrame, key: str, updates: Mapping[str, str]
) -> DataFrame:
    """Apply ``get_upserted_rows`` to a full table, without shuffling it if source keys are few."""
    return get_upserted_rows(
        target.join(source.select(key), key, "left_semi"), source, key, updates
    )


def upsert(
    target: DataFrame, source: DataFrame, key: str, updates: Mapping[str, str]
) -> DataFrame:
    """Return the full table after the upsert: ``get_upsert_delta`` plus the unchanged rows.

    Unlike a full outer join, this doesn't shuffle the target when the source has few keys.
    """
    unchanged = target.join(source.select(key), key, "left_anti")
    return get_upsert_delta(target, source, key, updates).unionByName(unchanged)
