"""Test metrics and audits on synthetic datasets small enough to verify by hand."""

from __future__ import annotations

import pytest

from hubsync.plans.analytics import learning, queries
from hubsync.plans.audits.queries import (
    event_version_history,
    learner_identity_clusters,
)
from tests.clinic import entity
from tests.support import collect_sorted_rows


def value(period: str, raw_value: str | None, org_unit: str = "Ou1", **fields) -> dict:
    key = {"data_element": "De1", "org_unit": org_unit, "category_option_combo": "Coc1"}
    return {**key, "period": period, "value": raw_value, **fields}


def unit(unit_id: str, parent_id: str | None) -> dict:
    return {"id": unit_id, "kind": "org_unit", "name": unit_id, "parent": parent_id}


def test_reporting_gap_spans_year_boundary_and_empty_values(spark, export):
    values_by_period = {
        "202310": None,
        "202311": "x",
        "202312": "",
        "2024W1": "1",
        "202403": "2",
    }
    data_dir = export(
        facility_values=[value(*entry) for entry in values_by_period.items()] * 2
    )
    gaps = queries.reporting_gaps(spark, data_dir).select(
        "first_missing", "last_missing", "months"
    )
    assert collect_sorted_rows(gaps) == [("202312", "202402", 3)]


def test_outliers_must_exceed_five_median_absolute_deviations(spark, export):
    amounts = [10] * 5 + [12] * 5 + [6, 17]
    rows = [
        value(f"2024{month:02d}", str(amount))
        for month, amount in enumerate(amounts, 1)
    ]
    short_series = [row | {"org_unit": "Ou2"} for row in rows[1:]]
    actual = queries.value_outliers(
        spark, export(facility_values=(rows + short_series) * 2)
    )
    assert collect_sorted_rows(
        actual.select("org_unit", "amount", "median", "mad")
    ) == [("Ou1", 17, 11, 1)]


def test_rollup_counts_value_once_per_unit_in_cyclic_hierarchy(spark, export):
    units = [unit("Ou1", "A"), unit("A", "B"), unit("B", "A"), unit("Ou2", "Gone")]
    rows = [
        value("202401", text, key)
        for key, text in {"Ou1": "1", "B": "2", "Ou2": "4"}.items()
    ]
    actual = queries.value_rollup(
        spark, export(hub_metadata=units, facility_values=rows * 2)
    )
    totals = collect_sorted_rows(actual.select("org_unit", "total", "facilities"))
    assert totals == [("A", 3, 2), ("B", 3, 2), ("Ou1", 1, 1), ("Ou2", 4, 1)]


def test_course_difficulty_after_one_iteration(spark):
    grades = spark.sql(
        "VALUES (1, 1, 80D), (2, 2, 20D) AS grades(user_id, course_id, score)"
    )
    # The global mean is 50, user effects are +/- 30 / 6, and course effects are +/- (30 - 5) / 6.
    actual = (
        learning.estimate_course_difficulty(grades, sweeps=1)
        .sort("course_id")
        .collect()
    )
    assert [row.adjusted_score for row in actual] == pytest.approx(
        [50 + 25 / 6, 50 - 25 / 6]
    )


def test_version_history_treats_missing_element_as_null(spark, export):
    versions = {
        "1": [("a", "x"), ("b", "x"), ("c", None)],
        "2": [("a", "y"), ("a", "x"), ("b", "x")],
        "3": [("a", "x"), ("a", None), ("b", "X"), ("d", "")],
    }
    events = [
        {
            "event": "Ev1",
            "updated_at": updated_at,
            "data_values": [
                {"data_element": key, "value": text} for key, text in entries
            ],
        }
        for updated_at, entries in versions.items()
    ]
    actual = event_version_history(spark, export(tracker_events=events[::-1] * 2))
    history = collect_sorted_rows(
        actual.select("version", "valid_to", "changed_values")
    )
    assert history == [(1, "2", 2), (2, "3", 0), (3, None, 3)]


def test_identity_clusters_link_transitively_by_user_id_and_name(spark, export):
    entities = [
        entity(1, "Ou1"),
        entity(2, "Ou2", AtUserId000="001", AtFirstName="Ana"),
        entity(3, "Ou2", AtFirstName=" ANA "),
        entity(4, "Ou2", AtFirstName="Ána"),
        entity(5, "Ou3", AtFirstName="Ana", AtUserId000="0"),
    ]
    assert collect_sorted_rows(
        learner_identity_clusters(spark, export(tracked_entities=entities))
    ) == [
        ("Te1", "Te1", 3, 2),
        ("Te2", "Te1", 3, 2),
        ("Te3", "Te1", 3, 2),
        ("Te4", "Te4", 1, 1),
        ("Te5", "Te5", 1, 0),
    ]
