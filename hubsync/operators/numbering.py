"""Exact row numbers and lag/lead values for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hubsync.operators.grouping import aggregate_by
from hubsync.session import stage

MAX_WINDOW_ROWS = 10_000


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Assign consecutive zero-based row numbers within each group, sorted by ``order_cols``.

    A window would sort each group in a single task. Instead, rows are range-partitioned and
    offsets are computed from row counts per partition and group. The partitions are staged
    because their boundaries are sampled and could change if recomputed.
    ``group_cols`` must be non-null, and ``order_cols`` must have no ties within a group.
    """
    sorted_rows = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    partitioned = stage(
        sorted_rows.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        ),
        "ranges",
    )
    partition_stats = aggregate_by(
        partitioned,
        [*group_cols, "_range"],
        "min(_serial) AS _first",
        "count(*) AS _rows",
    )
    preceding_count = f"sum(_rows) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _range) - _rows"
    offsets = partition_stats.selectExpr(
        *group_cols, "_range", f"{preceding_count} - _first AS _offset"
    )
    # Stage the offsets, or Spark estimates them at their input's size and reshuffles the rows.
    return partitioned.join(
        stage(offsets, "offsets"), [*group_cols, "_range"]
    ).selectExpr(*df.columns, f"_serial + _offset AS {output_col}")


def with_neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    lag_col: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add zero-based ``place``, ``previous_<lag_col>`` and ``next_<order_col>`` within each group.

    Rows are deduplicated on ``group_cols`` and ``order_col``. Groups of up to ``max_window_rows``
    rows use one shuffle and a window. Larger groups are numbered across multiple tasks and
    self-joined on row number, which gives the same result.
    """
    group_sizes = aggregate_by(df, group_cols, "count(*) AS _rows")
    large_groups = stage(
        group_sizes.filter(f"_rows > {max_window_rows}").select(*group_cols),
        "large-groups",
    )
    if large_groups.isEmpty():
        return _neighbours_by_window(df, group_cols, order_col, lag_col)
    small_group_rows, large_group_rows = (
        df.join(large_groups, [*group_cols], how) for how in ("left_anti", "left_semi")
    )
    return _neighbours_by_window(
        small_group_rows, group_cols, order_col, lag_col
    ).unionByName(_neighbours_by_join(large_group_rows, group_cols, order_col, lag_col))


def _neighbours_by_window(
    df: DataFrame, group_cols: Sequence[str], order_col: str, lag_col: str
) -> DataFrame:
    window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_col})"
    deduplicated = df.repartition(*group_cols).dropDuplicates([*group_cols, order_col])
    return deduplicated.selectExpr(
        "*",
        f"row_number() {window} - 1L AS place",
        f"lag({lag_col}) {window} AS previous_{lag_col}",
        f"lead({order_col}) {window} AS next_{order_col}",
    )


def _neighbours_by_join(
    df: DataFrame, group_cols: Sequence[str], order_col: str, lag_col: str
) -> DataFrame:
    numbered = number_rows(
        df.dropDuplicates([*group_cols, order_col]), group_cols, [order_col], "place"
    )
    lags = numbered.selectExpr(
        *group_cols, "place + 1 AS place", f"{lag_col} AS previous_{lag_col}"
    )
    leads = numbered.selectExpr(
        *group_cols, "place - 1 AS place", f"{order_col} AS next_{order_col}"
    )
    return numbered.join(lags, [*group_cols, "place"], "left").join(
        leads, [*group_cols, "place"], "left"
    )
