"""A distributed prefix scan over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id

from hubsync.session import stage


def prefix_scan(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``: the running sum or maximum over the group's preceding rows.

    The first row gets 0 for a sum and null for a maximum. To avoid processing a whole group in one
    task, the rows are range-partitioned and the partition totals are scanned first. Each partition
    is then scanned from a seed row that aggregates all earlier partitions. Range partitioning
    reads ``df`` twice.
    """
    aggregations = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    staged = stage(partitioned, "ranges")

    totals = staged.groupBy(*group_by, "_range").agg(
        *(agg(c).alias(c) for c, agg in aggregations.items())
    )
    partition_window = _preceding_rows_window([lit(0), *group_by], ["_range"])
    seeds = totals.withColumns(
        {c: agg(c).over(partition_window) for c, agg in aggregations.items()}
    )

    seeded = staged.withColumn("_own", lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    row_window = _preceding_rows_window([*group_by, "_range"], ["_own", *order_by])
    scan_columns = {
        f"{c}_before": coalesce(F.sum(c).over(row_window), lit(0)) for c in sums
    }
    scan_columns |= {f"{c}_before": F.max(c).over(row_window) for c in maxima}
    return seeded.withColumns(scan_columns).filter("_own").drop("_own", "_range")


def _preceding_rows_window(partition_by: Sequence, order_by: Sequence[str]):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
