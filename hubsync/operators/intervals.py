"""Interval merging and as-of joins. Both pre-aggregate by key and time to keep windows small."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubsync.operators.grouping import stack, aggregate_by
from hubsync.operators.joins import lookup
from hubsync.session import stage

_SECONDS_PER_DAY = 86_400


def merge_intervals(
    intervals: DataFrame, key: str, weight_col: str, gap: int
) -> DataFrame:
    """Merge each key's intervals (``started``, ``ended``, in seconds) less than ``gap`` apart.

    Weights are summed, and the result can be merged incrementally with later intervals. Intervals
    that start in the same ``gap``-second bucket always merge, so they are pre-aggregated. This
    limits the window to one row per bucket, even for hot keys.
    """
    agg_exprs = (
        "min(started) AS started",
        "max(ended) AS ended",
        f"sum({weight_col}) AS {weight_col}",
    )
    buckets = aggregate_by(
        intervals, [key, f"floor(started / {gap}) AS slot"], *agg_exprs
    )
    window = f"PARTITION BY {key} ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND"
    is_within_gap = f"started - max(ended) OVER ({window} 1 PRECEDING) < {gap}"
    numbered = buckets.selectExpr(
        "*", f"IF({is_within_gap}, 0, 1) AS opens"
    ).selectExpr("*", f"sum(opens) OVER ({window} CURRENT ROW) AS span")
    return aggregate_by(numbered, [key, "span"], *agg_exprs).drop("span")


def asof_join(
    left: DataFrame, right: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Add to each left row its key's latest right ``value`` at or before ``time`` (in seconds).

    A left row that precedes all right rows for its key gets the earliest value. Timestamp ties
    resolve to the minimum value. To avoid a range join, values are forward-filled within each day,
    which has a bounded number of distinct seconds, and across days using a daily summary.
    """
    combined = stack([left.selectExpr(key, time), right.selectExpr(key, time, value)])
    per_second = aggregate_by(combined, [key, time], f"min({value}) AS mark")
    per_second = stage(
        per_second.selectExpr("*", f"floor({time} / {_SECONDS_PER_DAY}) AS day"),
        "seconds",
    )
    value_time = f"IF(mark IS NULL, NULL, {time})"
    per_day = aggregate_by(
        per_second,
        [key, "day"],
        f"min_by(mark, {value_time}) AS opening",
        f"max_by(mark, {value_time}) AS closing",
    )
    window = f"PARTITION BY {key} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND"
    daily_fill_values = per_day.selectExpr(
        key,
        "day",
        f"""coalesce(last(closing, true) OVER ({window} 1 PRECEDING),
            first(opening, true) OVER ({window} UNBOUNDED FOLLOWING)) AS carried""",
    )
    intraday_value = f"last(mark, true) OVER (PARTITION BY {key}, day ORDER BY {time})"
    filled = per_second.join(daily_fill_values.hint("merge"), [key, "day"]).selectExpr(
        key, time, f"coalesce({intraday_value}, carried) AS {value}"
    )
    # Use a sort-merge join: row counts are similar even if the left was exploded from small files.
    return lookup(left, filled.hint("merge"), [key, time])
