"""Completeness, gaps, outliers and totals of the monthly facility values.

A series is collected into one array where that avoids shuffles. Duplicates are removed before the
shuffle and only monthly periods are included, so each array has at most twelve entries per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubsync.functions.arrays import sorted_median
from hubsync.functions.months import MonthRange
from hubsync.functions.text import NUMBER_PATTERN, is_full_match
from hubsync.functions.times import parse_utc_date, is_month, month_number, format_month
from hubsync.operators.grouping import aggregate_by
from hubsync.operators.hierarchy import build_ancestor_chains
from hubsync.plans.hub.metadata import ID_LISTS, members, names, get_metadata_objects
from hubsync.sources.hub import Hub
from hubsync.sources.schemas import SERIES_KEY, VALUE_KEY

DUE_DAY = 15
MIN_SERIES_VALUES = 12
OUTLIER_MADS = 5


def monthly_amounts(values: DataFrame) -> DataFrame:
    """Return the key and ``amount`` of each numeric monthly value, without deduplicating."""
    valid_values = values.filter(
        f"{is_month('period')} AND {is_full_match('value', NUMBER_PATTERN)}"
    )
    return valid_values.selectExpr(*VALUE_KEY, "try_cast(value AS DOUBLE) AS amount")


def build_amount_series(values: DataFrame) -> DataFrame:
    """Collect each series' distinct (month number, amount) pairs into ``points``, oldest first."""
    point_expr = f"struct({month_number('period')} AS month, amount)"
    return aggregate_by(
        monthly_amounts(values),
        SERIES_KEY,
        f"sort_array(collect_set({point_expr})) AS points",
    )


def compute_reporting_completeness(hub: Hub, months: MonthRange) -> DataFrame:
    """Count the expected, reporting and on-time org units per data set and month."""
    created_date = parse_utc_date("created")
    base_due_date = f"make_date(0, 2, {DUE_DAY})"
    is_on_time = (
        f"{created_date} <= add_months({base_due_date}, {month_number('period')})"
    )
    reports = (
        hub.values.filter(f"value <> '' AND {months.contain('period')}")
        .selectExpr("data_element", "period", "org_unit", f"{is_on_time} AS on_time")
        .join(members(hub, "data_set", "data_element"), "data_element")
        .join(
            members(hub, "data_set", "org_unit"), ["data_set", "org_unit"], "left_semi"
        )
    )
    group_cols = ["data_set", "period"]
    reporting_units = aggregate_by(
        reports, [*group_cols, "org_unit"], "bool_or(on_time) AS on_time"
    )
    counts = aggregate_by(
        reporting_units,
        group_cols,
        "count(*) AS reported",
        "count_if(on_time) AS on_time",
    )
    assigned_count = f"array_size(array_except({ID_LISTS['org_unit']}, array(NULL)))"
    expected = (
        get_metadata_objects(hub, "data_set")
        .selectExpr("id AS data_set", f"CAST({assigned_count} AS BIGINT) AS expected")
        .filter("expected > 0")
        .selectExpr("*", f"explode({months.as_array()}) AS period")
    )
    completeness = (
        expected.join(counts, group_cols, "left")
        .fillna(0)
        .withColumnRenamed("data_set", "data_set_id")
    )
    return completeness.selectExpr("*", "reported / expected AS rate")


def find_reporting_gaps(values: DataFrame) -> DataFrame:
    """Find ranges of missing months between two reported months of each series."""
    reported = values.filter(f"value <> '' AND {is_month('period')}")
    months_expr = f"sort_array(collect_set({month_number('period')})) AS present"
    month_pairs = (
        aggregate_by(reported, SERIES_KEY, months_expr)
        .selectExpr("*", "posexplode(present) AS (place, month)")
        .selectExpr(*SERIES_KEY, "month", "get(present, place + 1) AS next")
    )
    return month_pairs.filter("next > month + 1").selectExpr(
        *SERIES_KEY,
        f"{format_month('month + 1')} AS first_missing",
        f"{format_month('next - 1')} AS last_missing",
        "next - month - 1 AS months",
    )


def find_outliers(values: DataFrame) -> DataFrame:
    """Find values more than five median absolute deviations from their series' median."""
    series = build_amount_series(values).filter(f"size(points) >= {MIN_SERIES_VALUES}")
    deviations_expr = "sort_array(transform(amounts, amount -> abs(amount - median)))"
    series_stats = (
        series.selectExpr("*", "sort_array(points.amount) AS amounts")
        .selectExpr("*", f"{sorted_median('amounts')} AS median")
        .selectExpr("*", f"{deviations_expr} AS distances")
        .selectExpr("*", f"{sorted_median('distances')} AS mad")
    )
    outliers_expr = f"filter(points, p -> mad > 0 AND abs(p.amount - median) > {OUTLIER_MADS} * mad)"
    outliers = series_stats.selectExpr(
        *SERIES_KEY, f"inline({outliers_expr})", "median", "mad"
    )
    with_period = outliers.selectExpr("*", f"{format_month('month')} AS period")
    return with_period.selectExpr(*VALUE_KEY, "amount", "median", "mad")


def build_org_unit_paths(hub: Hub) -> DataFrame:
    """Return each org unit's top-down path of ids and names, and why its traversal ended."""
    path_nodes = build_ancestor_chains(
        get_metadata_objects(hub, "org_unit")
    ).selectExpr(
        "id AS org_unit", "ending", "posexplode(reverse(chain)) AS (level, step)"
    )
    paths = aggregate_by(
        path_nodes.join(names(hub, "org_unit", "step", "name"), "step"),
        ["org_unit", "ending"],
        "sort_array(collect_list(struct(level, step, name))) AS steps",
    )
    return paths.selectExpr(
        "org_unit",
        "size(steps) AS depth",
        "steps[0].step AS top_id",
        "steps.step AS path",
        "array_join(steps.name, ' / ') AS path_names",
        "ending",
    )


def roll_up_values(hub: Hub) -> DataFrame:
    """Sum values per data element and month for each org unit, including its descendants.

    Values are summed per facility before being exploded to its ancestors. Totals for the large
    units near the root are partially aggregated within each partition.
    """
    group_cols = ["org_unit", "data_element", "period"]
    facility_totals = aggregate_by(
        monthly_amounts(hub.values).distinct(),
        group_cols,
        "sum(amount) AS total",
        "count(*) AS counted",
    )
    chains = build_ancestor_chains(get_metadata_objects(hub, "org_unit")).selectExpr(
        "id AS org_unit", "chain"
    )
    contributions = facility_totals.join(chains, "org_unit", "left").selectExpr(
        "explode(coalesce(chain, array(org_unit))) AS org_unit",
        *group_cols[1:],
        "total",
        "counted",
    )
    return aggregate_by(
        contributions,
        group_cols,
        "sum(total) AS total",
        "sum(counted) AS value_count",
        "count(*) AS facilities",
    )
