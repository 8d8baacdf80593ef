"""Input tables for a test clinic with three synthetic users.

User 1 is not yet in the hub. User 2 exists there with an outdated name and score. User 3 was
transferred to the clinic from another org unit.
"""

from __future__ import annotations

EPOCH = "1970-01-01T00:00:00.000"
FUTURE = "2099-01-01T00:00:00.000"


def entity(user_id: int, org_unit: str, **overrides: str) -> dict:
    attributes = {
        "AtUserId000": str(user_id),
        "AtFirstName": f"F{user_id}",
        "AtLastName0": "L",
    }
    attributes |= {"AtGender000": "UNKNOWN", "AtIsSister0": "NO", **overrides}
    return {
        "tracked_entity": f"Te{user_id}",
        "tracked_entity_type": "TypeLearner",
        "created_at": EPOCH,
        "updated_at": FUTURE,
        "org_unit": org_unit,
        "program_owners": [{"org_unit": "Clinic"}],
        "attributes": [
            {"attribute": key, "value": value} for key, value in attributes.items()
        ],
    }


def build_clinic_tables() -> dict[str, list[dict]]:
    program = {"kind": "program", "name": "P", "organisation_units": [{"id": "Clinic"}]}
    account = {"lastname": "L", "timecreated": 0, "lastaccess": 0, "deleted": 0}
    grade = {"rawgrade": 8.0, "rawgrademax": 10.0, "timemodified": 60}
    hub_values = {
        "DeCourseId0": "5",
        "DeStage0000": "PRE_TEST",
        "DeScore0000": "10",
        "DeComplete0": "1",
    }
    foreign_keys = {
        "tracked_entity": "Te2",
        "org_unit": "Clinic",
        "program": "PrgLearning",
        "enrollment": "En2",
    }
    return {
        "lms_users": [
            {"id": user, "firstname": f"F{user}", **account} for user in (1, 2, 3)
        ],
        "lms_memberships": [
            *(
                {
                    "id": n,
                    "kind": "cohort",
                    "userid": n,
                    "cohortid": 1,
                    "timecreated": 0,
                }
                for n in (1, 2, 3)
            ),
            {"id": 1, "kind": "enrolment", "userid": 1, "enrolid": 1, "timecreated": 0},
        ],
        "lms_grades": [
            {"id": 1, "userid": 1, "itemid": 2, **grade},
            {"id": 2, "userid": 2, "itemid": 1, **grade},
        ],
        "lms_catalog": [
            {"id": 1, "kind": "cohort", "idnumber": "Clinic"},
            {"id": 5, "kind": "course", "name": "Triage", "category": 9},
            {"id": 9, "kind": "category", "name": "Care"},
            {"id": 1, "kind": "enrol", "courseid": 5},
            {"id": 1, "kind": "grade_item", "name": "Pre-test", "courseid": 5},
            {"id": 2, "kind": "grade_item", "name": "Homework", "courseid": 5},
        ],
        "hub_metadata": [
            {"id": "PrgLearning", "program_type": "WITH_REGISTRATION", **program},
            {"id": "PrgCourses1", **program},
            *(
                {"id": unit, "kind": "org_unit", "name": unit}
                for unit in ("Clinic", "Elsewhere")
            ),
        ],
        "tracked_entities": [
            entity(
                2, "Clinic", AtFirstName="Old", AtPosition0="NURSE", AtPhone0000="1"
            ),
            entity(3, "Elsewhere"),
        ],
        "tracker_enrollments": [
            {**foreign_keys, "status": "ACTIVE", "enrolled_at": EPOCH}
        ],
        "tracker_events": [
            {
                **foreign_keys,
                "event": "Ev2",
                "program_stage": "StgLearning",
                "created_at": EPOCH,
                "updated_at": FUTURE,
                "data_values": [
                    {"data_element": key, "value": value}
                    for key, value in hub_values.items()
                ],
            }
        ],
    }
