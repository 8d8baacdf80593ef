"""Test that skew handling adds shuffles only for hot user keys and preserves sync output."""

from __future__ import annotations

import pytest

from hubsync.operators.joins import has_hot_key
from hubsync.plans.extract.snapshots import open_snapshots
from hubsync.plans.sync import courses, grades, users
from hubsync.sources.hub import open_hub
from tests.support import assert_results_equal, options, measure_shuffle_rows


@pytest.mark.parametrize(
    ("count", "key", "hot"),
    [
        (0, "id", False),
        (900, "0", False),
        (90_000, "id % 60", False),
        (9000, "IF(id % 3 = 0, 0, id)", True),
        (9000, "IF(id % 3 = 0, NULL, id)", True),
    ],
)
def test_hot_key_requires_high_row_count_and_share(spark, count, key, hot):
    assert has_hot_key(spark.range(count).selectExpr(f"{key} AS key"), "key") is hot


@pytest.mark.parametrize("flow", ["users", "grades", "enrollments"])
def test_triage_without_skew_handling_returns_same_rows_in_fewer_shuffles(
    spark, untidy_dir, flow
):
    snapshots = open_snapshots(spark, untidy_dir)
    hub = open_hub(spark, untidy_dir)

    def run_triage(hot_users: bool):
        if flow == "grades":
            lookups = grades.build_grade_lookups(snapshots("courses"), hub)
            return grades.triage_grades(snapshots("grades"), lookups, hot_users)
        users_df = users.triage_users(snapshots("users"), hub, hot_users)
        if flow == "users":
            return users_df
        return courses.triage_course_enrollments(
            snapshots, users_df, hub, hot_users=hot_users
        )

    with options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline_df = run_triage(False)
        skew_aware_df = run_triage(True)
        assert len(measure_shuffle_rows(baseline_df)) < len(
            measure_shuffle_rows(skew_aware_df)
        )
        assert_results_equal(baseline_df, skew_aware_df)
