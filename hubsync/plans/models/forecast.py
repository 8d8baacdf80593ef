"""Forecast monthly facility values.

Each value is modeled on a log scale as the series level plus its data element's monthly seasonal
effect. A single series is too short and noisy to estimate seasonality, so effects are pooled across
facilities. Deviations are clipped so that data entry errors don't distort the level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubsync.functions.arrays import sorted_median, array_sum
from hubsync.functions.months import MonthRange
from hubsync.functions.times import format_month
from hubsync.operators.grouping import aggregate_by
from hubsync.operators.joins import lookup
from hubsync.plans.analytics.facilities import MIN_SERIES_VALUES, build_amount_series
from hubsync.session import stage
from hubsync.sources.schemas import SERIES_KEY, VALUE_KEY

# Clip values to within a factor of e^1.2 (about 3.3) of the series median.
MAX_DEVIATION = 1.2
# Per-month exponential decay of the weights used to estimate the level.
DECAY_FACTOR = 0.95
# Seasonal smoothing: the weight of each adjacent month, and a pseudo-count that shrinks toward zero.
NEIGHBOUR_WEIGHT = 0.25
SEASON_SHRINKAGE = 1


def _build_histories(values: DataFrame, horizon: MonthRange) -> DataFrame:
    """Compute the log median and clipped monthly deviations for series with enough history."""
    series = build_amount_series(values).selectExpr(
        *SERIES_KEY,
        f"filter(points, p -> p.month < {horizon.first}) AS known",
        f"filter(points, p -> p.month BETWEEN {horizon.first} AND {horizon.last}) AS later",
    )
    deviation = "log1p(greatest(p.amount, 0)) - centre"
    clipped = f"least(greatest({deviation}, -{MAX_DEVIATION}), {MAX_DEVIATION})"
    point = f"struct(p.month AS month, {clipped} AS deviation)"
    return (
        series.filter(f"size(known) >= {MIN_SERIES_VALUES}")
        .selectExpr("*", "sort_array(known.amount) AS amounts")
        .selectExpr("*", f"log1p(greatest({sorted_median('amounts')}, 0)) AS centre")
        .selectExpr(
            *SERIES_KEY,
            "centre",
            f"transform(known, p -> {point}) AS deviations",
            "element_at(known, -1) AS latest",
            "map_from_entries(later) AS actuals",
        )
    )


def _estimate_seasonal_effects(histories: DataFrame) -> DataFrame:
    """Return a map from month of year (0 to 11) to seasonal effect for each data element."""
    key = ["data_element", "month_of_year"]
    points = histories.selectExpr("data_element", "inline(deviations)")
    monthly_totals = aggregate_by(
        points,
        ["data_element", "month % 12 AS month"],
        "sum(deviation) AS total",
        "count(*) AS n",
    )
    contributions = monthly_totals.selectExpr(
        "*", "explode(array(-1, 0, 1)) AS shift"
    ).selectExpr(
        "*",
        "pmod(month + shift, 12) AS month_of_year",
        f"IF(shift = 0, 1D, {NEIGHBOUR_WEIGHT}) AS w",
    )
    effects = aggregate_by(
        contributions,
        key,
        f"sum(w * total) / (sum(w * n) + {SEASON_SHRINKAGE}) AS effect",
    )
    season_expr = (
        "map_from_entries(collect_list(struct(month_of_year, effect))) AS season"
    )
    return aggregate_by(effects, ["data_element"], season_expr)


def forecast_values(values: DataFrame, horizon: MonthRange) -> DataFrame:
    """Forecast ``horizon`` from earlier months only; include the last known and actual values."""
    histories = stage(_build_histories(values, horizon), "histories")
    weight = f"pow({DECAY_FACTOR}, latest.month - p.month)"
    weighted_residual = f"{weight} * (p.deviation - season[p.month % 12])"
    level_offset = f"{array_sum('deviations', 'p', weighted_residual)} / {array_sum('deviations', 'p', weight)}"
    df = (
        lookup(
            histories,
            stage(_estimate_seasonal_effects(histories), "seasons"),
            ["data_element"],
        )
        .selectExpr("*", f"centre + {level_offset} AS level")
        .selectExpr("*", f"explode(sequence({horizon.first}, {horizon.last})) AS month")
        .selectExpr("*", f"{format_month('month')} AS period")
    )
    return df.selectExpr(
        *VALUE_KEY,
        "greatest(expm1(level + coalesce(season[month % 12], 0)), 0) AS forecast",
        "latest.amount AS last_known",
        "actuals[month] AS actual",
    )


def compute_forecast_errors(forecasts: DataFrame) -> dict:
    """Return the total absolute errors of the forecast and a naive last-value baseline."""
    errors = forecasts.selectExpr(
        "count(actual) AS compared",
        "sum(abs(forecast - actual)) AS forecast_error",
        "sum(abs(last_known - actual)) AS last_known_error",
    )
    return errors.first().asDict()
