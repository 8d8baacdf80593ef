"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime

import pytest
from pyspark.ml import PipelineModel

from hubsync.plans.definitions import expand_sql
from hubsync.plans.models.queries import (
    certificate_prediction,
    entity_user_matching,
    value_forecast,
)
from tests.clinic import entity
from tests.support import assert_results_equal, collect_sorted_rows, run_sql
from tests.untidy import generate_dirty_tables


def quality(output_dir) -> dict:
    (metrics_path,) = output_dir.glob("*/*.quality.json")
    return json.loads(metrics_path.read_text())


def test_certificate_prediction_meets_auc_threshold(spark, sample_dir, tmp_path):
    rows = certificate_prediction(spark, sample_dir, str(tmp_path)).collect()
    positives, negatives = (
        [r.probability for r in rows if r.certified is c] for c in (True, False)
    )
    u_statistic = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
    auc = u_statistic / (len(positives) * len(negatives))
    assert auc >= 0.7
    assert quality(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.001)
    assert PipelineModel.load(str(*tmp_path.glob("predictions/*.model"))).stages


def test_predictions_cover_holdout_enrollments_without_label_leakage(
    spark, untidy_dir, export
):
    holdout_sql = """SELECT user_id, course_id FROM {{extract_enrollments}} WHERE course_id IS NOT NULL
        GROUP BY ALL HAVING min(enrollment_date) >= '2024-01-01'"""
    result_df = certificate_prediction(spark, untidy_dir)
    assert_results_equal(
        result_df.select("user_id", "course_id"),
        run_sql(expand_sql(holdout_sql), untidy_dir),
    )
    certified_keys = {
        (row.user_id, row.course_id) for row in result_df.filter("certified").collect()
    }
    assert (
        certified_keys
        and result_df.filter("(probability BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    )
    tables = generate_dirty_tables(seed=1)
    remaining_certificates = [
        row
        for row in tables["lms_certificates"]
        if (row["userid"], row["courseid"]) not in certified_keys
    ]
    unlabeled_df = certificate_prediction(
        spark, export(**tables | {"lms_certificates": remaining_certificates})
    )
    assert_results_equal(unlabeled_df.drop("certified"), result_df.drop("certified"))


def test_forecast_outperforms_naive_baseline(spark, sample_dir, tmp_path):
    rows = (
        value_forecast(spark, sample_dir, str(tmp_path))
        .filter("actual IS NOT NULL")
        .collect()
    )
    forecast_error, baseline_error = (
        sum(abs(row[c] - row.actual) for row in rows)
        for c in ("forecast", "last_known")
    )
    assert forecast_error <= 0.8 * baseline_error
    expected = {
        "compared": len(rows),
        "forecast_error": forecast_error,
        "last_known_error": baseline_error,
    }
    assert quality(tmp_path) == pytest.approx(expected)


def test_forecasts_cover_eligible_series_without_future_leakage(
    spark, untidy_dir, export
):
    expected_sql = """SELECT data_element, period, org_unit, category_option_combo, last_known,
            amount AS actual
        FROM (SELECT data_element, org_unit, category_option_combo,
                max_by(amount, period) AS last_known
            FROM {{monthly_amounts}} WHERE period <= '202409' GROUP BY ALL HAVING count(*) >= 12)
        CROSS JOIN unnest(['202410', '202411', '202412']) AS ahead(period)
        LEFT JOIN {{monthly_amounts}}
            USING (data_element, period, org_unit, category_option_combo)"""
    result_df = value_forecast(spark, untidy_dir)
    assert_results_equal(
        result_df.drop("forecast"), run_sql(expand_sql(expected_sql), untidy_dir)
    )
    assert all(0 <= row.forecast < math.inf for row in result_df.collect())
    history = [
        row
        for row in generate_dirty_tables(seed=1)["facility_values"]
        if row["period"] <= "202409"
    ]
    unlabeled_df = value_forecast(spark, export(facility_values=history))
    assert_results_equal(unlabeled_df.drop("actual"), result_df.drop("actual"))


def test_user_matching_meets_accuracy_threshold(spark, sample_dir, tmp_path):
    user_ids = set(run_sql("SELECT id FROM lms_users", sample_dir)["id"].to_pylist())
    rows = entity_user_matching(spark, sample_dir, str(tmp_path)).collect()
    correct = [
        row.proposed_user_id == row.stated_user_id
        for row in rows
        if row.stated_user_id in user_ids
    ]
    assert sum(correct) >= 0.95 * len(correct) > 100
    assert quality(tmp_path)["share_right"] == pytest.approx(
        sum(correct) / len(correct)
    )
    assert all(
        (row.confidence is None) == (row.proposed_user_id is None) for row in rows
    )


def test_user_matching_covers_holdout_entities_without_label_leakage(
    spark, untidy_dir, export
):
    expected_sql = """SELECT tracked_entity, e.user_id AS stated_user_id
        FROM {{learner_attributes}} LEFT JOIN {{read_entities}} e USING (tracked_entity)
        WHERE (e.created_at < '2024-01-01') IS NOT TRUE"""
    result_df = entity_user_matching(spark, untidy_dir)
    assert_results_equal(
        result_df.select("tracked_entity", "stated_user_id"),
        run_sql(expand_sql(expected_sql), untidy_dir),
    )
    tables = generate_dirty_tables(seed=1)
    holdout_ids = {row.tracked_entity for row in result_df.collect()}
    for entity in tables["tracked_entities"]:
        if entity["tracked_entity"] in holdout_ids and entity["attributes"]:
            entity["attributes"].append({"attribute": "AtUserId000", "value": None})
    unlabeled_df = entity_user_matching(spark, export(**tables))
    assert_results_equal(
        unlabeled_df.drop("stated_user_id"), result_df.drop("stated_user_id")
    )


def match_users_at_one_clinic(
    spark, export, accounts: list[dict], entities: list[dict]
) -> list[tuple]:
    export_dir = export(
        lms_users=accounts,
        lms_memberships=[
            {"kind": "cohort", "userid": a["id"], "cohortid": 1} for a in accounts
        ],
        lms_catalog=[{"id": 1, "kind": "cohort", "idnumber": "Clinic"}],
        tracked_entities=entities,
    )
    return collect_sorted_rows(
        entity_user_matching(spark, export_dir).select(
            "tracked_entity", "proposed_user_id"
        )
    )


def test_user_matching_disambiguates_identical_names_at_same_facility(spark, export):
    # Synthetic doctor/nurse pairs sharing a name. Their entities are created after both accounts.
    profiles = [("1", "Doctor", "MALE", "DOCTOR"), ("2", "Nurse", "FEMALE", "NURSE")]
    accounts, entities = [], []
    for user_id in range(2, 44):
        pair_id, (gender, cadre, *codes) = user_id // 2, profiles[user_id % 2]
        created_at = datetime(2003 + pair_id, 6, 1, tzinfo=UTC)
        account = {
            "id": user_id,
            "firstname": f"N{pair_id}",
            "lastname": "L",
            "deleted": 0,
        }
        timestamps = {"timecreated": int(created_at.timestamp()) + 60 * (user_id % 2)}
        accounts.append(account | timestamps | {"gender": gender, "cadre": cadre})
        attributes = dict(
            zip(("AtGender000", "AtPosition0"), codes), AtFirstName=f"N{pair_id}"
        )
        entities.append(
            entity(user_id, "Clinic", **attributes)
            | {"created_at": f"{created_at:%F}T01:00:00.000"}
        )
    assert match_users_at_one_clinic(spark, export, accounts, entities) == [
        ("Te42", 42),
        ("Te43", 43),
    ]


def test_user_matching_prefers_similar_name_over_newer_accounts(spark, export):
    # Synthetic trios sharing a last name and profile. Each entity's first name is one edit off.
    spellings = [
        ("Mariana", "Marana"),
        ("Josephine", "Josephina"),
        ("Gertrud", "Gertrude"),
    ]
    accounts, entities = [], []
    for user_id in range(3, 66):
        group_id, (name, misspelled) = user_id // 3, spellings[user_id % 3]
        created_at = datetime(2003 + group_id, 6, 1, tzinfo=UTC)
        account = {
            "id": user_id,
            "firstname": name,
            "lastname": chr(64 + group_id) * 4,
            "deleted": 0,
        }
        accounts.append(
            account | {"timecreated": int(created_at.timestamp()) + 60 * (user_id % 3)}
        )
        names = {"AtFirstName": misspelled, "AtLastName0": account["lastname"]}
        entities.append(
            entity(user_id, "Clinic", **names)
            | {"created_at": f"{created_at:%F}T01:00:00.000"}
        )
    matches = match_users_at_one_clinic(spark, export, accounts, entities)
    assert matches == [("Te63", 63), ("Te64", 64), ("Te65", 65)]


@pytest.mark.parametrize("unit", ["Clinic", "Elsewhere"])
def test_user_matching_handles_typos_in_both_names_at_any_facility(spark, export, unit):
    # Synthetic trios sharing a profile. Each entity's first and last names are both one edit off.
    spellings = [
        ("Jejari", "Nanyite", "Jeari", "Nayite"),
        ("Josephine", "Okello", "Josephina", "Okella"),
        ("Gertrud", "Mbabazi", "Gertrude", "Mbabazzi"),
    ]
    accounts, entities = [], []
    for user_id in range(3, 66):
        group_id = user_id // 3
        first, last, *misspelled = (
            chr(64 + group_id) * 3 + name for name in spellings[user_id % 3]
        )
        created_at = datetime(2003 + group_id, 6, 1, tzinfo=UTC)
        account = {"id": user_id, "firstname": first, "lastname": last, "deleted": 0}
        accounts.append(
            account | {"timecreated": int(created_at.timestamp()) + 60 * (user_id % 3)}
        )
        entity_row = entity(
            user_id, unit, **dict(zip(("AtFirstName", "AtLastName0"), misspelled))
        )
        owners = [{"org_unit": unit}]
        entities.append(
            entity_row
            | {"created_at": f"{created_at:%F}T01:00:00.000", "program_owners": owners}
        )
    matches = match_users_at_one_clinic(spark, export, accounts, entities)
    assert matches == [("Te63", 63), ("Te64", 64), ("Te65", 65)]


@pytest.mark.parametrize("blank", ["AtFirstName", "AtLastName0", "firstname"])
def test_user_matching_handles_one_missing_and_one_misspelled_name(
    spark, export, blank
):
    # Synthetic trios sharing a profile. Only the last group (the holdout) has missing names.
    names = [("Jejari", "Nanyite"), ("Josephine", "Okello"), ("Gertrud", "Mbabazi")]
    accounts, entities = [], []
    for user_id in range(3, 66):
        group_id = user_id // 3
        first, last = (chr(64 + group_id) * 3 + name for name in names[user_id % 3])
        created_at = datetime(2003 + group_id, 6, 1, tzinfo=UTC)
        account = {"id": user_id, "firstname": first, "lastname": last, "deleted": 0}
        misspelled = {"AtFirstName": first[:-1], "AtLastName0": f"{last}e"}
        if user_id >= 63:
            (account if blank in account else misspelled)[blank] = ""
        accounts.append(
            account | {"timecreated": int(created_at.timestamp()) + 60 * (user_id % 3)}
        )
        entities.append(
            entity(user_id, "Clinic", **misspelled)
            | {"created_at": f"{created_at:%F}T01:00:00.000"}
        )
    matches = match_users_at_one_clinic(spark, export, accounts, entities)
    assert matches == [("Te63", 63), ("Te64", 64), ("Te65", 65)]


@pytest.mark.parametrize(
    "query", [certificate_prediction, value_forecast, entity_user_matching]
)
def test_models_handle_empty_input_and_reused_output_dir(
    spark, export, tmp_path, query
):
    for _ in range(2):
        assert query(spark, export(), str(tmp_path)).isEmpty()
    assert len(list(tmp_path.glob("*/*.quality.json"))) == 2
