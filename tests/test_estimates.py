"""Test that sketch-based estimates match exact results within their error bounds."""

from __future__ import annotations

import json
import os
from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from hubsync.plans.analytics import queries
from hubsync.plans.definitions import load_definition, expand_sql
from hubsync.plans.transfer.queries import approx_transfer_overlap
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["untidy", "large"])
def data_dir(request, untidy_dir) -> str:
    """Return the input directory. The large dataset forces the sketches into estimation mode."""
    large_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    return untidy_dir if request.param == "untidy" else str(large_dir)


def test_approx_people_reached_is_within_five_percent(spark, data_dir):
    actual = collect_sorted_rows(queries.approx_people_reached(spark, data_dir))
    exact = collect_sorted_rows(
        run_sql(load_definition("exact_people_reached"), data_dir)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(actual, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_observed_scores_within_one_percent_rank_error(
    spark, data_dir
):
    scores_sql = """SELECT course_id, list(score ORDER BY score) FROM {{extract_grades}}
        WHERE course_id IS NOT NULL AND score IS NOT NULL GROUP BY ALL"""
    scores_by_course = dict(
        collect_sorted_rows(run_sql(expand_sql(scores_sql), data_dir))
    )
    actual = queries.approx_score_quantiles(spark, data_dir).collect()
    assert sorted(row.course_id for row in actual) == sorted(scores_by_course)
    for row in actual:
        scores = scores_by_course[row.course_id]
        assert (row.grades, row.min_score, row.max_score) == (
            len(scores),
            scores[0],
            scores[-1],
        )
        assert row.p10 <= row.p50 <= row.p90
        for quantile, score in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = range(
                bisect_left(scores, score) + 1, bisect_right(scores, score) + 1
            )
            assert any(
                abs(rank - quantile * row.grades) <= 0.01 * row.grades + 1
                for rank in ranks
            )


def test_frequent_answers_include_all_at_five_percent_and_none_below_four(
    spark, data_dir
):
    counts_sql = """SELECT program, data_element, value, count(*) AS n,
            sum(n) OVER (PARTITION BY program, data_element)::BIGINT AS total
        FROM {{read_event_values}} WHERE value IS NOT NULL GROUP BY 1, 2, 3
        QUALIFY n >= 0.04 * total"""
    exact = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(run_sql(expand_sql(counts_sql), data_dir))
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(queries.approx_common_answers(spark, data_dir))
    }
    assert {
        key for key, (n, total) in exact.items() if n >= 0.05 * total
    } <= actual.keys()
    for key, (estimate, total) in actual.items():
        assert total == exact[key][1] and abs(estimate - exact[key][0]) <= 0.01 * total


def test_approx_overlap_is_within_five_percent(spark, data_dir):
    actual = collect_sorted_rows(approx_transfer_overlap(spark, data_dir))
    exact = collect_sorted_rows(
        run_sql(load_definition("exact_transfer_overlap"), data_dir)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for (_, _, distinct, overlap), (_, _, exact_distinct, exact_overlap) in zip(
        actual, exact
    ):
        tolerance = max(2, 0.05 * exact_distinct)
        assert (
            abs(distinct - exact_distinct) <= tolerance
            and abs(overlap - exact_overlap) <= tolerance
        )
        assert 0 <= overlap <= distinct


def test_approx_overlap_is_exact_for_small_country_and_large_hub(spark, export):
    hub_key = {
        "data_element": "De1",
        "period": "202501",
        "category_option_combo": "Coc1",
    }
    source_key = {
        "dataElement": "De1",
        "period": "202501",
        "categoryOptionCombo": "Coc1",
    }
    body = json.dumps(
        {"dataValues": [source_key | {"orgUnit": f"Ou{n}"} for n in range(-10, 30)] * 2}
    )
    export_dir = export(
        facility_values=[hub_key | {"org_unit": f"Ou{n}"} for n in range(300_000)],
        national_responses=[
            {"response_id": 1, "country": "A", "status": 200, "body": body}
        ],
    )
    assert collect_sorted_rows(approx_transfer_overlap(spark, export_dir)) == [
        ("A", 80, 40, 30)
    ]
