"""Map users to the hub's learner entities and learning program enrollments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hubsync.functions.ids import stable_id, user_record_id
from hubsync.functions.keyvalue import ATTRIBUTE_LIST
from hubsync.functions.sql import first_matching_label, literal, recode
from hubsync.functions.times import format_iso_timestamp
from hubsync.operators.changes import get_changed_rows
from hubsync.operators.grouping import aggregate_by
from hubsync.operators.joins import lookup, with_membership_flag
from hubsync.plans.hub.entities import PROFILE_COLUMNS, get_latest_learners
from hubsync.plans.hub.metadata import get_program_org_units
from hubsync.plans.sync.records import filter_accepted, record_id_exprs
from hubsync.settings import Settings
from hubsync.sources.hub import Hub

ACTIVE = "ACTIVE"
ENROLLMENT_FIELDS = ("status", "org_unit", "enrolled_at")


def triage_users(users: DataFrame, hub: Hub, handle_skew: bool = True) -> DataFrame:
    """Join users to their entities, map labels to option codes, and add a rejection ``reason``.

    A user must have exactly one org unit assigned to both programs. A user whose entity is owned
    by another unit is rejected as moved: imports can't transfer ownership, so an administrator must.
    """
    settings = hub.settings
    df = with_membership_flag(
        users,
        get_program_org_units(hub, settings.learning_program),
        ["org_unit"],
        "learns",
    )
    df = with_membership_flag(
        df, get_program_org_units(hub, settings.courses_program), ["org_unit"], "enrols"
    )
    placement_counts = aggregate_by(
        df.filter("learns AND enrols"), ["user_id"], "count(*) AS placements"
    )
    hub_columns = ("org_unit", "owner_org_unit", *PROFILE_COLUMNS)
    entities = get_latest_learners(hub, *hub_columns).selectExpr(
        "user_id", "tracked_entity", f"struct({', '.join(hub_columns)}) AS hub"
    )
    for lookup_table in (placement_counts.filter("placements > 1"), entities):
        df = lookup(df, lookup_table, ["user_id"], hot_keys=handle_skew)
    reason_expr = first_matching_label(
        {
            "no_org_unit": "org_unit IS NULL",
            "not_in_learning": "NOT learns",
            "not_in_courses": "NOT enrols",
            "duplicate_user": "placements > 1",
            "moved": "hub.owner_org_unit <> org_unit",
        }
    )
    return df.selectExpr(
        "user_id",
        "tracked_entity",
        "org_unit",
        "first_name",
        "last_name",
        f"{recode('gender', settings.gender_codes, settings.unknown_gender)} AS gender",
        f"{recode('position', settings.position_codes)} AS position",
        f"{recode('phase', settings.phase_codes)} AS phase",
        "IF(is_sister = 'YES', 'YES', 'NO') AS is_sister",
        f"{format_iso_timestamp('time_created')} AS time_created",
        f"{format_iso_timestamp('last_access')} AS last_access",
        "hub",
        f"{reason_expr} AS reason",
    )


def entity_field_exprs(settings: Settings, org_unit_expr: str) -> list[str]:
    """Return the select expressions for an entity record's type, org unit and attributes."""
    return [
        f"{literal(settings.learner_type)} AS tracked_entity_type",
        f"{org_unit_expr} AS org_unit",
        f"{ATTRIBUTE_LIST.from_columns(settings.attributes)} AS attributes",
    ]


def entity_changes(users: DataFrame, settings: Settings) -> DataFrame:
    """Build entity records for accepted users who are new or have changed.

    An entity keeps the org unit that registered it, so a transferred user is detected as changed
    on every run unless ``settings.resend_transferred`` is disabled.
    """
    compared_columns = (
        ("org_unit", *PROFILE_COLUMNS)
        if settings.resend_transferred
        else PROFILE_COLUMNS
    )
    return get_changed_rows(
        filter_accepted(users), "hub", compared_columns, nulls_clear=True
    ).selectExpr(
        "user_id",
        *record_id_exprs("tracked_entity", user_record_id("entity", "user_id")),
        *entity_field_exprs(settings, "coalesce(hub.org_unit, org_unit)"),
        "IF(hub IS NULL, array(), changed_columns) AS changed_columns",
    )


def get_learning_enrollments(hub: Hub) -> DataFrame:
    """Return all learning program enrollments, regardless of status."""
    return hub.enrollments.filter(f"program = {literal(hub.settings.learning_program)}")


def get_enrollment_per_entity(hub: Hub, fields: Sequence[str]) -> DataFrame:
    """Return each entity's count of learning ``enrollments`` and one of them as struct ``hub``."""
    return aggregate_by(
        get_learning_enrollments(hub),
        ["tracked_entity"],
        "count(*) AS enrollments",
        f"min(struct(enrollment, {', '.join(fields)})) AS hub",
    )


def build_expected_enrollments(users: DataFrame, settings: Settings) -> DataFrame:
    """Build the expected enrollment for each linked user, active since account creation."""
    return users.filter("tracked_entity <> '' AND org_unit <> ''").selectExpr(
        "user_id",
        "tracked_entity",
        f"{literal(settings.learning_program)} AS program",
        f"'{ACTIVE}' AS status",
        "org_unit",
        "time_created AS enrolled_at",
        "time_created AS occurred_at",
    )


def triage_enrollments(users: DataFrame, hub: Hub) -> DataFrame:
    """Join expected enrollments to existing ones, rejecting multiple matches as ambiguous."""
    expected = build_expected_enrollments(filter_accepted(users), hub.settings)
    existing = get_enrollment_per_entity(hub, ENROLLMENT_FIELDS)
    df = lookup(expected, existing, ["tracked_entity"], hot_keys=False)
    reason_expr = first_matching_label({"many_enrollments": "enrollments > 1"})
    return df.withColumn("reason", expr(reason_expr)).drop("enrollments")


def build_enrollment_changes(enrollments: DataFrame) -> DataFrame:
    """Build records for accepted enrollments that are new or have changed.

    A user can end up with several entities, each with an enrollment. To avoid collisions, the
    user-derived id is reserved for the entity the sync created; others get an entity-derived id.
    """
    changed = get_changed_rows(
        filter_accepted(enrollments), "hub", ENROLLMENT_FIELDS, nulls_clear=True
    )
    user_entity_id, user_enrollment_id = (
        user_record_id(kind, "user_id") for kind in ("entity", "enrollment")
    )
    fallback_id = stable_id("enrollment", "tracked_entity", "program")
    id_exprs = record_id_exprs(
        "hub.enrollment",
        f"IF(tracked_entity = {user_entity_id}, {user_enrollment_id}, {fallback_id})",
    )
    return changed.selectExpr("*", *id_exprs).drop("hub", "reason")
