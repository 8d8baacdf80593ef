"""Approximate event metrics. Sketches use fixed memory per group, regardless of cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubsync.functions.times import parse_utc_date
from hubsync.operators.grouping import aggregate_by
from hubsync.plans.hub.events import explode_element_values, get_live_events
from hubsync.sources.hub import Hub

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Tracking this many values overestimates a count by at most 0.35% of the total. The threshold
# therefore keeps all values with a frequency of 5% or more and none below 4%, so at most 25 pass.
TRACKED_VALUES = 750
COMMON_SHARE = 0.045
MAX_COMMON_VALUES = 25


def estimate_distinct_persons(hub: Hub) -> DataFrame:
    """Count events and estimate distinct persons per program by month, by year and overall.

    Only monthly sketches are built from events; yearly and overall estimates use their unions.
    """
    month_expr = "replace(left(occurred_at, 7), '-') AS month"
    live_events = get_live_events(
        hub,
        ["program", month_expr, "xxhash64(tracked_entity) AS person"],
        f"tracked_entity IS NOT NULL AND {parse_utc_date('occurred_at')} IS NOT NULL",
    )
    monthly_sketches = aggregate_by(
        live_events,
        ["program", "month"],
        "count(*) AS events",
        f"hll_sketch_agg(person, {DISTINCT_SKETCH_BITS}) AS sketch",
    )
    return aggregate_by(
        monthly_sketches.selectExpr(
            "*", "explode(array(month, left(month, 4), 'all')) AS span"
        ),
        ["program", "span"],
        "sum(events) AS events",
        "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(events)) AS people",
    )


def find_frequent_values(hub: Hub) -> DataFrame:
    """Find values with a frequency of about 5% or more per program and data element."""
    element_values = explode_element_values(
        get_live_events(hub, ["program", "data_values"]), ["program"]
    )
    top_values = aggregate_by(
        element_values.filter("value IS NOT NULL"),
        ["program", "data_element"],
        f"approx_top_k(value, {MAX_COMMON_VALUES}, {TRACKED_VALUES}) AS frequent",
        "count(*) AS total",
    )
    candidates = top_values.selectExpr(
        "program", "data_element", "inline(frequent) AS (value, occurrences)", "total"
    )
    return candidates.filter(f"occurrences >= {COMMON_SHARE} * total")
