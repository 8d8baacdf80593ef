"""Panel data relating staff training to monthly facility metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubsync.functions.times import month_number
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.operators.joins import lookup
from hubsync.plans.analytics.facilities import monthly_amounts
from hubsync.session import stage
from hubsync.sources.exports import TableSource

_COUNT_COLUMNS = ("staff", "enrolled", "certified")


def build_training_panel(values: DataFrame, snapshots: TableSource) -> DataFrame:
    """Return totals per org unit, data element and month, with the unit's month-end staff counts.

    A user increments each count in a single month, and counts are running sums per org unit. This
    avoids a cross join of users and months and limits each window partition to one row per month.
    """
    group_cols = ["org_unit", "data_element", "period"]
    totals = aggregate_by(
        monthly_amounts(values).distinct(), group_cols, "sum(amount) AS total"
    )
    monthly_totals = stage(totals, "totals").selectExpr(
        "*", f"{month_number('period')} AS month"
    )
    increments = aggregate_by(
        stack(
            [
                monthly_totals.select("org_unit", "month"),
                _get_status_start_months(snapshots),
            ]
        ),
        ["org_unit", "month"],
        *(f"count_if(becomes = '{status}') AS {status}" for status in _COUNT_COLUMNS),
    )
    running_sums = (
        f"sum({c}) OVER (PARTITION BY org_unit ORDER BY month) AS {c}"
        for c in _COUNT_COLUMNS
    )
    staff_counts = increments.selectExpr("org_unit", "month", *running_sums)
    return lookup(monthly_totals, staff_counts, ["org_unit", "month"]).drop("month")


def _get_status_start_months(snapshots: TableSource) -> DataFrame:
    """Return the start month of each status (staff, enrolled, certified) per user and org unit."""
    training_records = [
        snapshots("enrollments").select("user_id", "enrollment_date"),
        snapshots("certificates").select("user_id", "issue_date"),
    ]
    agg_exprs = ("min(enrollment_date) AS enrolled", "min(issue_date) AS certified")
    first_dates = aggregate_by(stack(training_records), ["user_id"], *agg_exprs)
    staff = snapshots("users").selectExpr(
        "user_id", "org_unit", "time_created AS staff"
    )
    unpivot_args = ", ".join(f"'{status}', {status}" for status in _COUNT_COLUMNS)
    status_times = lookup(
        staff.dropna().distinct(), first_dates, ["user_id"]
    ).selectExpr(
        "org_unit",
        "staff",
        f"stack({len(_COUNT_COLUMNS)}, {unpivot_args}) AS (becomes, since)",
    )
    start_date = (
        "date_from_unix_date(int(floor(unix_seconds(greatest(staff, since)) / 86400)))"
    )
    return status_times.filter("since IS NOT NULL").selectExpr(
        "org_unit",
        f"year({start_date}) * 12 + month({start_date}) - 1 AS month",
        "becomes",
    )
