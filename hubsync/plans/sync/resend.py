"""Build records for a full resend, skipping change detection, to repair unreliable hub data.

Users are joined on user id and org unit here, so a user at two facilities has an entity at each.
Existing events are reused regardless of their org unit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hubsync.functions.ids import stable_id
from hubsync.functions.times import format_iso_timestamp
from hubsync.operators.grouping import latest, aggregate_by
from hubsync.operators.joins import lookup
from hubsync.plans.hub.entities import RECENCY_ORDER, get_linked_learners
from hubsync.plans.hub.metadata import get_program_org_units
from hubsync.plans.sync.courses import build_course_records, triage_course_enrollments
from hubsync.plans.sync.grades import (
    build_grade_lookups,
    build_grade_records,
    triage_grades,
)
from hubsync.plans.sync.records import filter_accepted, record_id_exprs
from hubsync.plans.sync.users import (
    entity_field_exprs,
    get_learning_enrollments,
    build_expected_enrollments,
    triage_users,
)
from hubsync.sources.exports import TableSource
from hubsync.sources.hub import Hub

log = logging.getLogger(__name__)

_USER_UNIT_KEY = ("user_id", "org_unit")
_ENROLLMENT_KEY = ("tracked_entity", "org_unit")


def warn_about_unassigned_units(users: DataFrame, hub: Hub) -> list[str]:
    """Log and return user org units not assigned to the learning program (at most one per cohort)."""
    program = hub.settings.learning_program
    org_units = users.select("org_unit").filter("org_unit <> ''")
    unassigned = org_units.join(
        get_program_org_units(hub, program), "org_unit", "left_anti"
    ).distinct()
    unassigned_ids = sorted(row.org_unit for row in unassigned.collect())
    if unassigned_ids:
        log.warning(
            "Org units not assigned to %s: %s",
            program,
            ", ".join(map(repr, unassigned_ids)),
        )
    return unassigned_ids


def _link_program_users(users: DataFrame, hub: Hub) -> DataFrame:
    program_users = users.join(
        get_program_org_units(hub, hub.settings.learning_program),
        "org_unit",
        "left_semi",
    )
    entities = latest(
        get_linked_learners(hub).selectExpr(*_USER_UNIT_KEY, *RECENCY_ORDER),
        _USER_UNIT_KEY,
        RECENCY_ORDER,
    )
    return lookup(program_users, entities, _USER_UNIT_KEY)


def build_all_entity_records(users: DataFrame, hub: Hub) -> DataFrame:
    """Build an entity record per snapshot row in the learning program, without recoding labels."""
    return _link_program_users(users, hub).selectExpr(
        "user_id",
        *record_id_exprs("tracked_entity", stable_id("entity", *_USER_UNIT_KEY)),
        *entity_field_exprs(hub.settings, "org_unit"),
    )


def build_all_enrollment_records(users: DataFrame, hub: Hub) -> DataFrame:
    """Build an enrollment record per linked row, reusing the earliest enrollment at its org unit."""
    linked_users = _link_program_users(users, hub).withColumn(
        "time_created", expr(format_iso_timestamp("time_created"))
    )
    earliest_enrollments = aggregate_by(
        get_learning_enrollments(hub),
        _ENROLLMENT_KEY,
        "min(struct(enrolled_at IS NULL, enrolled_at, enrollment)).enrollment AS held",
    )
    df = lookup(
        build_expected_enrollments(linked_users, hub.settings),
        earliest_enrollments,
        _ENROLLMENT_KEY,
    )
    id_exprs = record_id_exprs("held", stable_id("enrollment", *_ENROLLMENT_KEY))
    return df.selectExpr("* EXCEPT (held)", *id_exprs)


def all_grade_events(snapshots: TableSource, hub: Hub) -> DataFrame:
    """Build an event record for each accepted grade."""
    join_keys = ("tracked_entity", "course_id", "course_stage")
    triaged = triage_grades(
        snapshots("grades"), build_grade_lookups(snapshots("courses"), hub, join_keys)
    )
    return build_grade_records(filter_accepted(triaged), hub.settings)


def all_course_events(snapshots: TableSource, hub: Hub) -> DataFrame:
    """Build an event record for each accepted course enrollment."""
    users = triage_users(snapshots("users"), hub)
    triaged = triage_course_enrollments(
        snapshots, users, hub, ("tracked_entity", "course_id")
    )
    return build_course_records(filter_accepted(triaged), hub.settings)
