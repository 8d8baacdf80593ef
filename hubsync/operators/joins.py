"""Skew-tolerant lookup joins."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hubsync.functions.sql import all_not_null
from hubsync.operators.grouping import aggregate_by
from hubsync.sinks import files

MAX_BROADCAST_FILES = 32
MAX_BROADCAST_BYTES = 4 * 2**20

# Keys with fewer rows never cause straggler tasks, whatever their share of the table.
MIN_HOT_ROWS = 1000


def lookup(
    df: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
    hot_keys: bool = True,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key. Null keys never match.

    Adaptive query execution (AQE) splits skewed partitions only if both sides of the join come
    directly from a shuffle, which a table just aggregated on the join key does not. Null-safe
    equality forces Spark to reshuffle the aggregated table, enabling the split. Null keys are
    filtered out of the lookup table, so the result is the same as with plain equality. If Spark
    measures the table as small, it is broadcast instead.

    If null keys are common, set ``spread_by`` to a salt column that distributes those rows across
    all partitions. Set ``hot_keys=False`` to skip the extra shuffle when ``df`` has no skew.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        f"{key} {'<=>' if hot_keys else '='} {alias}"
        for key, alias in key_aliases.items()
    ]
    if spread_by:
        # The lookup side's salt is always 0, but Spark would not use a literal as a join key.
        salt = f"IF({all_not_null(keys)}, 0L, xxhash64({spread_by}))"
        conditions.append(
            f"{salt} <=> IF({all_not_null(key_aliases.values())}, 0L, 1L)"
        )
    right = lookup_table.filter(all_not_null(keys)).withColumnsRenamed(key_aliases)
    return df.join(right, expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether any key, including null, fills at least half an average shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = f"greatest({MIN_HOT_ROWS}, sum(_rows) / {2 * num_partitions})"
    counts = aggregate_by(df, [key], "count(*) AS _rows")
    return counts.selectExpr(f"(max(_rows) >= {threshold}) IS TRUE").first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files are small. ``df`` must be no larger than its inputs.

    Spark estimates a join's output size as the product of its input sizes. Without the hint, it
    would shuffle a large table before finding that the other side, a join of two lookups, is tiny.
    """
    input_files = df.inputFiles()
    if not 0 < len(input_files) <= MAX_BROADCAST_FILES:
        return df
    total_bytes = sum(
        files.size(df.sparkSession, unquote(path)) for path in input_files
    )
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


def with_membership_flag(
    df: DataFrame, members: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column marking rows whose key is in ``members``, which must be deduplicated."""
    flagged = lookup(df, members.selectExpr(*keys, f"true AS {flag_col}"), keys)
    return flagged.withColumn(flag_col, expr(f"{flag_col} IS NOT NULL"))
