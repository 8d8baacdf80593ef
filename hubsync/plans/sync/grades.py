"""Sync grades as test-result events in the learning program."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hubsync.functions.ids import stable_id
from hubsync.functions.learning import course_stage
from hubsync.functions.sql import all_not_null, first_matching_label, literal
from hubsync.functions.times import format_iso_timestamp
from hubsync.operators.changes import get_changed_rows
from hubsync.operators.joins import broadcast_if_small, lookup, with_membership_flag
from hubsync.plans.hub.entities import get_latest_learners
from hubsync.plans.hub.events import (
    LEARNING_KEY,
    get_latest_event_per_key,
    get_learning_events,
)
from hubsync.plans.hub.metadata import get_program_org_units
from hubsync.plans.sync.records import filter_accepted, data_values, record_id_exprs
from hubsync.plans.sync.users import get_enrollment_per_entity
from hubsync.settings import Settings
from hubsync.sources.hub import Hub

COMPARED_COLUMNS = ("course_id", "course_stage", "module", "score", "category")

# A grade without a stage never matches an event, so only this key prevents duplicates.
_NEW_EVENT_KEY = ("tracked_entity", "course_id", "item_name", "occurred_at")


class GradeLookups(NamedTuple):
    """Lookup tables for grades, with one row per course, user and event key respectively."""

    courses: DataFrame
    learners: DataFrame
    events: DataFrame


def build_grade_lookups(
    courses: DataFrame, hub: Hub, join_keys: Sequence[str] = LEARNING_KEY
) -> GradeLookups:
    """Resolve entity, enrollment and org unit once per user rather than once per grade."""
    valid_courses = courses.filter(
        all_not_null(["course_name", "category_id", "category"])
    )
    enrollments = get_enrollment_per_entity(hub, ["org_unit"])
    enrolled = lookup(
        get_latest_learners(hub), enrollments, ["tracked_entity"], hot_keys=False
    )
    learners = enrolled.selectExpr(
        "user_id", "tracked_entity", "enrollments", "hub.enrollment", "hub.org_unit"
    )
    org_units = get_program_org_units(hub, hub.settings.learning_program)
    return GradeLookups(
        valid_courses.selectExpr("course_id", "category_id AS module", "category"),
        with_membership_flag(learners, org_units, ["org_unit"], "assigned"),
        get_latest_event_per_key(
            get_learning_events(hub), join_keys, COMPARED_COLUMNS
        ).drop("events"),
    )


def link_grades(grades: DataFrame, lookups: GradeLookups) -> DataFrame:
    """Enrich each grade with its course, stage, entity, enrollment and any rejection reason."""
    base_grades = grades.drop("grade", "grade_max")
    enriched = base_grades.join(
        broadcast_if_small(lookups.courses), "course_id", "left"
    )
    enriched = lookup(enriched, lookups.learners, ["user_id"]).selectExpr(
        "course_id",
        *base_grades.drop("course_id", "time_modified").columns,
        f"{format_iso_timestamp('time_modified')} AS occurred_at",
        f"{course_stage('item_name')} AS course_stage",
        *lookups.courses.drop("course_id").columns,
        *lookups.learners.drop("user_id").columns,
    )
    reason = first_matching_label(
        {
            "no_entity": "tracked_entity IS NULL",
            "no_enrollment": "enrollments IS NULL",
            "many_enrollments": "enrollments > 1",
            "unassigned_org_unit": "NOT assigned",
        }
    )
    return enriched.withColumn("reason", expr(reason)).drop("enrollments", "assigned")


def triage_grades(
    grades: DataFrame, lookups: GradeLookups, hot_users: bool = True
) -> DataFrame:
    """Enrich each grade and join it to the existing event for the same test."""
    join_keys = [column for column in lookups.events.columns if column != "hub"]
    linked = link_grades(grades, lookups)
    if hot_users or "org_unit" not in join_keys:
        return lookup(linked, lookups.events, join_keys)
    # Salt null entity keys with the user id to avoid skew. These rows have no org unit, so never match.
    salted_key = "coalesce(tracked_entity, string(user_id))"
    salted = linked.withColumn("tracked_entity", expr(salted_key))
    matched = lookup(salted, lookups.events, join_keys, hot_keys=False)
    original_key = "IF(reason = 'no_entity', NULL, tracked_entity)"
    return matched.withColumn("tracked_entity", expr(original_key))


def build_grade_records(grades: DataFrame, settings: Settings) -> DataFrame:
    """Build an event record per accepted grade."""
    return grades.selectExpr(
        "* EXCEPT (hub, reason)",
        *record_id_exprs("hub.event", stable_id("grade_event", *_NEW_EVENT_KEY)),
        f"{literal(settings.learning_program)} AS program",
        f"{literal(settings.learning_stage)} AS program_stage",
        data_values(settings, COMPARED_COLUMNS),
    )


def grade_changes(grades: DataFrame, settings: Settings) -> DataFrame:
    """Return event records for triaged grades that are new or differ from the hub.

    Nulls never count as changes, so a grade whose compared columns are all null is skipped.
    """
    non_empty = filter_accepted(grades).filter(
        " OR ".join(f"{c} IS NOT NULL" for c in COMPARED_COLUMNS)
    )
    return build_grade_records(
        get_changed_rows(non_empty, "hub", COMPARED_COLUMNS, nulls_clear=False),
        settings,
    )
