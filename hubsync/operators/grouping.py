"""Aggregation, deduplication and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate_by(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by the key expressions and compute the aggregate expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key when sorted by ``order_by``, with nulls first.

    Using an aggregate allows partial aggregation before the shuffle, so even a heavily skewed key
    shuffles only one row per input partition.
    """
    value_cols = ", ".join(column for column in df.columns if column not in keys)
    deduplicated = aggregate_by(
        df, keys, f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS _row"
    )
    return deduplicated.selectExpr(
        *(c if c in keys else f"_row.{c} AS {c}" for c in df.columns)
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
