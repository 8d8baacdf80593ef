"""Tests for import validation: rule violations, ID conflicts and mismatched source exports."""

from __future__ import annotations

import pytest

from hubsync.plans.hub.events import get_learning_events
from hubsync.plans.hub.store import HubStore
from hubsync.plans.sync import imports, queries
from hubsync.plans.sync.validation import ImportFailed
from hubsync.session import create_report_df
from hubsync.sinks.files import TermsChanged
from hubsync.sinks.tables import Table
from hubsync.sources.hub import ENTITIES, open_hub
from tests.clinic import EPOCH, build_clinic_tables, entity
from tests.support import assert_results_equal, collect_sorted_rows, write_export

RECORD_SCHEMA = """record_id string, existing_id string, org_unit string, tracked_entity_type string,
    attributes array<struct<attribute: string, value: string>>, tracked_entity string,
    program string, program_stage string, status string, enrolled_at string, enrollment string,
    occurred_at string, data_values array<struct<data_element: string, value: string>>"""
VALID_RECORD = {
    "org_unit": "Clinic",
    "tracked_entity_type": "TypeLearner",
    "attributes": [{"attribute": "AtUserId000", "value": "7"}],
    "tracked_entity": "Te2",
    "program": "PrgLearning",
    "enrolled_at": EPOCH,
    "enrollment": "En2",
    "occurred_at": EPOCH,
    "data_values": [{"data_element": "DeCourseId0", "value": "5"}],
}


@pytest.fixture(scope="module")
def hub(spark, tmp_path_factory):
    return open_hub(
        spark, write_export(tmp_path_factory.mktemp("clinic"), **build_clinic_tables())
    )


def records(spark, **overrides_by_id: dict):
    rows = (
        VALID_RECORD | {"record_id": key} | overrides
        for key, overrides in overrides_by_id.items()
    )
    return create_report_df(spark, rows, RECORD_SCHEMA)


@pytest.mark.parametrize(
    ("target", "rules"),
    [
        (imports.ENTITY_TARGET, ["bad_user_id", "unknown_org_unit"]),
        (
            imports.ENROLLMENT_TARGET,
            ["bad_date", "unassigned_org_unit", "unknown_entity"],
        ),
        (imports.EVENT_TARGET, ["bad_date", "unassigned_org_unit", "wrong_enrollment"]),
    ],
)
def test_validation_modes(spark, hub, tmp_path, target, rules):
    null_fields = dict.fromkeys(("attributes", "enrolled_at", "occurred_at"))
    input_df = records(
        spark,
        good={},
        bad=null_fields | {"org_unit": "Nowhere", "tracked_entity": "Te9"},
    )
    report = Table(spark, str(tmp_path))
    assert imports.admitted(input_df, hub, target, "SKIP", report) is input_df
    with pytest.raises(ImportFailed, match="Record bad"):
        imports.admitted(input_df, hub, target, "FAIL_FAST", report)
    assert report.location() is None
    valid_df = imports.admitted(input_df, hub, target, "FULL", report)
    assert collect_sorted_rows(valid_df.select("record_id")) == [("good",)]
    assert collect_sorted_rows(report.read()) == [
        ("bad", rule, "Nowhere") for rule in rules
    ]


def test_import_without_rejects_validates_and_counts_in_one_query(
    spark, hub, tmp_path, monkeypatch
):
    input_df = records(spark, new={}, known={"existing_id": "known"})
    queries_run = []
    collect = type(input_df).collect
    monkeypatch.setattr(
        type(input_df), "collect", lambda df: queries_run.append(df) or collect(df)
    )
    monkeypatch.setattr(
        type(input_df), "isEmpty", lambda _: pytest.fail("A second query ran.")
    )
    report = Table(spark, str(tmp_path))
    applied_df, summary = imports.validate_import(
        input_df, hub, imports.EVENT_TARGET, report, strategy="CREATE", mode="FAIL_FAST"
    )
    assert len(queries_run) == 1 and report.location() is None
    assert summary == {
        "created": 1,
        "updated": 0,
        "deleted": 0,
        "ignored": 1,
        "skipped": False,
    }
    assert collect_sorted_rows(applied_df.select("record_id")) == [("new",)]


def test_entity_upsert_rejects_id_reassigned_to_another_user(spark, export, tmp_path):
    tables = build_clinic_tables()
    tables["tracked_entities"][0]["tracked_entity"] = "Y0000000001"
    result_df = queries.entity_upsert(spark, export(**tables), str(tmp_path))
    assert collect_sorted_rows(
        result_df.select("existing_id", "user_id", "action", "first_name")
    ) == [
        ("Te3", 3, "updated", "F3"),
        ("Y0000000001", 2, "updated", "F2"),
    ]
    rejects_df = Table(spark, f"{tmp_path}/hub/{ENTITIES}/rejects").read()
    assert collect_sorted_rows(rejects_df) == [("Y0000000001", "id_taken", "Clinic")]


def test_enrollment_upsert_creates_separate_enrollment_for_newer_entity(spark, export):
    tables = build_clinic_tables()
    older_entity = entity(1, "Clinic") | {
        "tracked_entity": "Y0000000001",
        "updated_at": EPOCH,
    }
    tables["tracked_entities"] = [older_entity, entity(1, "Clinic")]
    completed = {
        "enrollment": "Z0000000001",
        "tracked_entity": "Y0000000001",
        "status": "COMPLETED",
    }
    tables["tracker_enrollments"][0] |= completed
    result_df = queries.enrollment_upsert(spark, export(**tables))
    assert collect_sorted_rows(
        result_df.select("tracked_entity", "existing_id", "action", "status")
    ) == [
        ("Te1", None, "created", "ACTIVE"),
        ("Y0000000001", "Z0000000001", "untouched", "COMPLETED"),
    ]
    assert result_df.select("enrollment").distinct().count() == 2


def test_new_enrollment_cannot_reuse_existing_id(spark, hub, tmp_path):
    store = HubStore(spark, str(tmp_path), hub)
    input_df = records(spark, En2={"tracked_entity": "Te3"})
    summary = imports.import_records(store, imports.ENROLLMENT_TARGET, input_df).summary
    assert (summary["created"], summary["ignored"]) == (0, 1)
    assert_results_equal(store.hub().enrollments, hub.enrollments)


def test_rejects_event_id_collisions_between_learners(spark, hub, tmp_path):
    store = HubStore(spark, str(tmp_path), hub)
    other_learner = {"tracked_entity": "Te3"}
    input_df = records(spark, Ev2=other_learner, New={}).union(
        records(spark, New=other_learner)
    )
    states = []
    for _ in range(2):
        summary = imports.import_records(store, imports.EVENT_TARGET, input_df).summary
        assert (summary["created"], summary["updated"], summary["ignored"]) == (1, 0, 2)
        stored_df = get_learning_events(store.hub())
        states.append(
            collect_sorted_rows(stored_df.select("event", "tracked_entity", "score"))
        )
    assert (
        states[0] == states[1]
        and states[0][0] == ("Ev2", "Te2", 10)
        and len(states[0]) == 2
    )
    rejects_df = (
        store.rejects(imports.EVENT_TARGET.table).read().select("record_id", "rule")
    )
    assert collect_sorted_rows(rejects_df) == [("Ev2", "id_taken"), ("New", "id_taken")]


def test_store_rejects_mismatched_source_export(spark, tmp_path):
    def open_store(*user_ids: int) -> HubStore:
        export_dir = write_export(
            tmp_path, tracked_entities=[entity(n, "Clinic") for n in user_ids]
        )
        return HubStore(spark, f"{tmp_path}/hub", open_hub(spark, export_dir))

    initial_store = open_store(1)
    initial_store.commit(ENTITIES, initial_store.hub().entities)
    with pytest.raises(TermsChanged, match="export"):
        open_store(1, 2, 3).hub().entities.count()
