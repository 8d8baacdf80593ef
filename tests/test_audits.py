"""Test audits and reports on synthetic datasets small enough to verify by hand."""

from __future__ import annotations

import json
from datetime import UTC, datetime

from hubsync.plans.analytics import queries as analytics
from hubsync.plans.audits import queries as audits
from hubsync.plans.hub.events import get_live_events
from hubsync.plans.hub.store import HubStore
from hubsync.plans.sync import queries as sync
from hubsync.plans.transfer import queries as transfer
from hubsync.sources.hub import open_hub
from tests.clinic import EPOCH, FUTURE, build_clinic_tables, entity
from tests.support import collect_sorted_rows

DATA_ELEMENT = "DeVisits001"


def event(key: str, program: str, updated_at: str = EPOCH, **fields) -> dict:
    values = [
        {"data_element": k, "value": v} for k, v in fields.items() if k.startswith("De")
    ]
    columns = {
        "event": key,
        "program": program,
        "org_unit": "Clinic",
        "updated_at": updated_at,
    }
    return columns | fields | {"data_values": values}


def make_response(response_id: int, *entries: dict, status: int = 200) -> dict:
    key = {
        "dataElement": DATA_ELEMENT,
        "period": "202501",
        "orgUnit": "Ou1",
        "categoryOptionCombo": "C",
    }
    return {
        "response_id": response_id,
        "country": "A",
        "fetched_at": datetime(2025, 3, response_id, tzinfo=UTC),
        "status": status,
        "body": json.dumps({"dataValues": [key | entry for entry in entries]}),
    }


def country(*element_ids: str) -> dict:
    transfer_lists = {
        "organisation_units": [{"id": unit} for unit in ("Ou1", "Ou2", "Ou2", "")],
        "elements": [
            {"data_element": {"id": element_id}} for element_id in element_ids
        ],
    }
    return {"id": "A", "kind": "country", "name": "A", **transfer_lists}


def test_course_event_upsert_preserves_fields_missing_from_source(spark, export):
    existing = {
        "DeUserId000": "2",
        "DeCourseId0": "5",
        "DeFirstName": "Old",
        "DeCategory0": "MEDICAL",
    }
    events = [
        event("Ev1", "PrgCourses1", **existing),
        event("Ev9", "PrgCourses1", DeUserId000="9"),
    ]
    tables = build_clinic_tables() | {"tracker_events": events}
    tables["lms_memberships"][-1]["userid"] = 2
    actual = sync.course_event_upsert(spark, export(**tables))
    assert collect_sorted_rows(
        actual.select("existing_id", "action", "first_name", "module", "category")
    ) == [
        ("Ev1", "updated", "F2", 9, "MEDICAL"),
        ("Ev9", "untouched", None, None, None),
    ]


def test_sync_reports_changed_fields(spark, export):
    assert collect_sorted_rows(
        sync.sync_changed_fields(spark, export(**build_clinic_tables()))
    ) == [
        ("grades", "score", 1, 1),
        ("users", "first_name", 1, 0),
        ("users", "org_unit", 1, 1),
        ("users", "position", 1, 0),
    ]


def test_duplicate_events_resolve_to_latest_live_event(spark, export):
    natural_key = {"DeUserId000": "1", "DeCourseId0": "5"}
    events = [
        event("Old", "PrgCourses1", **natural_key),
        event("Padded", "PrgCourses1", **natural_key | {"DeUserId000": "01"}),
        event("New", "PrgCourses1", "2024-01-01T00:00:00.000", **natural_key),
        event("Gone", "PrgCourses1", FUTURE, deleted=True, **natural_key),
        event("Away", "PrgCourses1", org_unit="Elsewhere", **natural_key),
        *(
            event(key, "PrgLearning", tracked_entity="Te1", DeCourseId0="5")
            for key in "AB"
        ),
    ]
    actual = audits.duplicate_event_report(spark, export(tracker_events=events * 2))
    assert collect_sorted_rows(actual.drop("program", "org_unit")) == [
        ("Old", "New", 3),
        ("Padded", "New", 3),
    ]


def test_orphan_events_report_first_matching_reason(spark, export):
    tables = build_clinic_tables()
    tables["lms_users"][2]["deleted"] = 1
    users = {"fine": "1", "incomplete_key": "x", "unknown_user": "9"}
    users |= {"deleted_user": "3", "not_enrolled": "2", "other_org_unit": "1"}
    events = [
        event(k, "PrgCourses1", DeUserId000=v, DeCourseId0="5")
        for k, v in users.items()
    ]
    events[-1]["org_unit"] = "Elsewhere"
    actual = audits.orphan_course_events(
        spark, export(**tables | {"tracker_events": events})
    )
    assert collect_sorted_rows(actual.select("event", "reason")) == sorted(
        (k, k) for k in users if k != "fine"
    )


def test_reconciliation_classifies_all_source_and_hub_users(spark, export):
    users = [
        {"id": n, "firstname": f"F{n}", "lastname": "L", "deleted": int(n > 4)}
        for n in range(1, 7)
    ]
    entities = [entity(n, "Clinic") for n in (1, 3, 5, 7)]
    entities += [
        entity(2, "Clinic", AtLastName0="l"),
        entity(8, "Clinic", AtUserId000="3"),
    ]
    actual = audits.user_entity_reconciliation(
        spark, export(lms_users=users, tracked_entities=entities)
    )
    assert collect_sorted_rows(actual) == [
        (1, "in_step", 1, "Te1"),
        (2, "name_differs", 1, "Te2"),
        (3, "several_entities", 2, "Te8"),
        (4, "not_in_hub", 0, None),
        (5, "deleted_in_source", 1, "Te5"),
        (6, "retired", 0, None),
        (7, "unknown_user", 1, "Te7"),
    ]


def test_learning_gain_uses_latest_attempt_and_requires_both_tests(spark, export):
    tables = build_clinic_tables()
    tables["lms_catalog"] += [
        {"id": 3, "kind": "grade_item", "name": "Post-test", "courseid": 5}
    ]
    enrollments = tables["tracker_enrollments"]
    enrollments.append(enrollments[0] | {"enrollment": "En3", "tracked_entity": "Te3"})
    attempts = [(2, 1, 4.0), (2, 3, 9.0), (2, 3, 7.0), (3, 1, 1.0)]
    tables["lms_grades"] = [
        {
            "userid": user,
            "itemid": item,
            "rawgrade": grade,
            "rawgrademax": 10.0,
            "timemodified": ts,
        }
        for ts, (user, item, grade) in enumerate(attempts)
    ]
    assert collect_sorted_rows(analytics.learning_gain(spark, export(**tables))) == [
        ("course", 5, "", 1, 40, 70, 1),
        ("org_unit", 5, "Clinic", 1, 40, 70, 1),
    ]


def test_uptake_deduplicates_enrollments_and_excludes_unenrolled_users(spark, export):
    tables = build_clinic_tables()
    tables["lms_memberships"] += [{"kind": "enrolment", "userid": 2, "enrolid": 1}] * 2
    tables["lms_catalog"].append(
        {"id": 4, "kind": "course_module", "courseid": 5, "module": 18}
    )
    tables["lms_completions"] = [
        {"userid": user, "coursemoduleid": 4, "completionstate": user - 1}
        for user in (1, 2, 3)
    ]
    tables["lms_certificates"] = [{"userid": user, "courseid": 5} for user in (2, 2, 3)]
    actual = analytics.course_uptake_by_facility(spark, export(**tables))
    assert collect_sorted_rows(actual) == [("Clinic", "OTHER", 2, 2, 1, 1)]


def test_training_panel_counts_staff_as_of_month_end(spark, export):
    tables = build_clinic_tables()
    feb_start = int(datetime(2024, 2, 1, tzinfo=UTC).timestamp())
    tables["lms_users"][1]["timecreated"] = feb_start - 1
    tables["lms_users"][2]["timecreated"] = feb_start
    tables["lms_certificates"] = [{"userid": 3, "timecreated": 0}] * 2
    columns = ("org_unit", "period", "category_option_combo", "value")
    rows = [("Clinic", "202401", "a", "1.5"), ("Clinic", "202401", "b", "2")] * 2
    rows += [("Clinic", "202403", "a", "4"), ("Clinic", "202402", "a", "x")]
    rows += [("Ou", "202401", "a", "0")]
    tables["facility_values"] = [
        dict(zip(columns, row), data_element="De") for row in rows
    ]
    assert collect_sorted_rows(
        analytics.facility_training_panel(spark, export(**tables))
    ) == [
        ("Clinic", "De", "202401", 3.5, 2, 1, 0),
        ("Clinic", "De", "202403", 4.0, 3, 1, 1),
        ("Ou", "De", "202401", 0.0, 0, 0, 0),
    ]


def test_reverted_value_counts_as_two_revisions(spark, export):
    unchanged = {"orgUnit": "Ou2", "value": "1"}
    responses = [
        make_response(day, {"value": text}, unchanged)
        for day, text in enumerate("5575", 1)
    ]
    actual = transfer.value_revisions(spark, export(national_responses=responses[::-1]))
    assert collect_sorted_rows(actual) == [
        ("A", DATA_ELEMENT, "202501", "Ou1", "C", 4, 2, "5", "5")
    ]


def test_transfer_list_audit_returns_one_verdict_per_id(spark, export):
    elements = [
        {"id": key, "kind": "data_element", "name": key}
        for key in (DATA_ELEMENT, "DeSilent001")
    ]
    country_row = country(
        DATA_ELEMENT, DATA_ELEMENT, "DeSilent001", "DeStrange01", "short"
    )
    data_dir = export(
        national_responses=[make_response(1, {}, {}, {})],
        hub_metadata=[country_row, *elements],
    )
    assert collect_sorted_rows(
        transfer.transfer_list_audit(spark, data_dir).drop("country")
    ) == [
        ("DeSilent001", 1, 0, "never_delivered"),
        ("DeStrange01", 1, 0, "unknown_to_hub"),
        (DATA_ELEMENT, 2, 3, "ok"),
        ("short", 1, 0, "malformed"),
    ]


def test_coverage_includes_empty_months_and_counts_only_listed_facilities(
    spark, export
):
    entries = [{}, {}, {"orgUnit": "Ou9"}, {"orgUnit": "Ou2", "deleted": True}]
    entries += [{"period": "202503"}]
    data_dir = export(
        national_responses=[make_response(1, *entries)], hub_metadata=[country()]
    )
    actual = collect_sorted_rows(transfer.transfer_period_coverage(spark, data_dir))
    assert [row[1] for row in actual] == [
        *map(str, range(202401, 202413)),
        "202501",
        "202502",
    ]
    assert [row for row in actual if row[2:] != (2, 0, 0)] == [("A", "202501", 2, 1, 2)]


def test_entity_merge_relinks_to_surviving_records_and_is_idempotent(
    spark, export, tmp_path
):
    columns = ("enrollment", "tracked_entity", "program", "enrolled_at")
    enrollments = [
        ("En1", "Te1", "P", EPOCH),
        ("En2", "Te2", "P", None),
        ("En3", "Te3", "P", EPOCH),
    ]
    data_dir = export(
        tracked_entities=[
            entity(1, "Ou"),
            entity(2, "Ou", AtUserId000="01"),
            entity(3, "Ou"),
        ],
        tracker_enrollments=[dict(zip(columns, row)) for row in enrollments],
        tracker_events=[
            event("Ev1", "P", FUTURE, tracked_entity="Te1", enrollment="En1"),
            event("Ev2", "P", enrollment="En2"),
            event("Ev3", "P", tracked_entity="Te1"),
            event("Ev3", "P", FUTURE, tracked_entity="Te3"),
            event("Ev4", "P", tracked_entity="Te1", deleted=True),
        ],
    )
    assert collect_sorted_rows(
        audits.duplicate_entity_merge(spark, data_dir, str(tmp_path))
    ) == [
        ("enrollment", "En1", "relinked", "Te2", "En1"),
        ("enrollment", "En2", "merged", "Te2", "En1"),
        ("entity", "Te1", "merged", "Te2", None),
        ("event", "Ev1", "relinked", "Te2", "En1"),
        ("event", "Ev2", "relinked", None, "En1"),
    ]
    hub = HubStore(spark, f"{tmp_path}/hub", open_hub(spark, data_dir)).hub()
    assert collect_sorted_rows(hub.entities.select("tracked_entity")) == [
        ("Te2",),
        ("Te3",),
    ]
    assert collect_sorted_rows(hub.enrollments.select(*columns[:2])) == [
        ("En1", "Te2"),
        ("En3", "Te3"),
    ]
    links = collect_sorted_rows(get_live_events(hub, ["tracked_entity", "enrollment"]))
    assert links == [("Ev1", "Te2", "En1"), ("Ev2", None, "En1"), ("Ev3", "Te3", None)]
    assert audits.duplicate_entity_merge(spark, data_dir, str(tmp_path)).isEmpty()
