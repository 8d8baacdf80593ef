"""Validate entities, enrollments and events against the hub's rules before import.

Each rule set takes records with a ``record_id`` and adds a ``broken_rules`` array, which is empty
for valid records.
"""

from __future__ import annotations

from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import DataFrame

from hubsync.functions.sql import all_matching_labels, literal
from hubsync.functions.times import as_timestamp
from hubsync.operators.grouping import aggregate_by
from hubsync.operators.joins import lookup, with_membership_flag
from hubsync.plans.hub.entities import user_id_attribute_expr
from hubsync.plans.hub.metadata import members, get_metadata_objects
from hubsync.sinks.tables import Table
from hubsync.sources.hub import Hub

Rules = Callable[[DataFrame, Hub], DataFrame]

_PROGRAM_RULES = {
    "unknown_program": "registers IS NULL",
    "unassigned_org_unit": "registers IS NOT NULL AND NOT assigned",
}


class Validation(StrEnum):
    """FULL reports all errors and keeps valid rows, FAIL_FAST raises on any, SKIP runs no checks."""

    FULL = "FULL"
    FAIL_FAST = "FAIL_FAST"
    SKIP = "SKIP"


class ImportFailed(RuntimeError):
    """Raised when a payload is rejected and none of its records are imported."""


def no_rules(records: DataFrame, hub: Hub) -> DataFrame:
    """Mark every record as valid by adding an empty ``broken_rules`` array."""
    return records.selectExpr("*", "CAST(array() AS array<string>) AS broken_rules")


def entity_rules(entities: DataFrame, hub: Hub) -> DataFrame:
    """Flag unknown org units, invalid learner user ids, and all but the latest learner per user id."""
    org_units = get_metadata_objects(hub, "org_unit").selectExpr("id AS org_unit")
    is_learner = f"tracked_entity_type = {literal(hub.settings.learner_type)}"
    user_id_expr = user_id_attribute_expr(hub.settings)
    df = entities.selectExpr("*", f"IF({is_learner}, {user_id_expr}, NULL) AS stated")
    recency_order = ", ".join(
        column for column in ("updated_at", "record_id") if column in df.columns
    )
    latest_per_user = aggregate_by(
        df.filter("stated > 0"),
        ["stated"],
        f"max(struct({recency_order})).record_id AS latest_id",
    )
    rules = {
        "unknown_org_unit": "NOT known_unit",
        "bad_user_id": f"{is_learner} AND (stated > 0) IS NOT TRUE",
        "duplicate_user_id": "record_id <> latest_id",
    }
    df = lookup(df, latest_per_user, ["stated"], spread_by="record_id")
    df = with_membership_flag(df, org_units, ["org_unit"], "known_unit")
    return df.selectExpr(
        *entities.columns, f"{all_matching_labels(rules)} AS broken_rules"
    )


def enrollment_rules(
    enrollments: DataFrame, hub: Hub, checked_entities: DataFrame | None = None
) -> DataFrame:
    """Validate each enrollment's date, program, org unit assignment and entity reference.

    The entity must be valid in ``checked_entities`` if given, or else a non-deleted hub entity.
    """
    if checked_entities is None:
        entity_validity = hub.entities.filter("deleted IS NOT TRUE").selectExpr(
            "tracked_entity", "true"
        )
    else:
        entity_validity = checked_entities.selectExpr(
            "record_id", "size(broken_rules) = 0"
        )
    df = lookup(
        enrollments,
        entity_validity.toDF("tracked_entity", "is_valid"),
        ["tracked_entity"],
    )
    rules = {
        "bad_date": f"{as_timestamp('enrolled_at')} IS NULL",
        "unknown_entity": "is_valid IS NULL",
        "invalid_entity": "NOT is_valid",
        **_PROGRAM_RULES,
    }
    return _with_program(df, hub).selectExpr(
        *enrollments.columns, f"{all_matching_labels(rules)} AS broken_rules"
    )


def event_rules(events: DataFrame, hub: Hub) -> DataFrame:
    """Validate each event's date, program and org unit assignment.

    Programs with registration also require an enrollment for the same program and entity.
    """
    enrollments = hub.enrollments.selectExpr(
        "enrollment", "struct(program, tracked_entity) AS enrolled"
    )
    df = lookup(
        _with_program(events, hub), enrollments, ["enrollment"], spread_by="record_id"
    )
    enrollment_matches = (
        "enrolled.program <=> program AND enrolled.tracked_entity <=> tracked_entity"
    )
    rules = {
        "bad_date": f"{as_timestamp('occurred_at')} IS NULL",
        **_PROGRAM_RULES,
        "no_enrollment": "registers AND enrolled IS NULL",
        "wrong_enrollment": f"registers AND enrolled IS NOT NULL AND NOT ({enrollment_matches})",
    }
    return df.selectExpr(
        *events.columns, f"{all_matching_labels(rules)} AS broken_rules"
    )


def _with_program(records: DataFrame, hub: Hub) -> DataFrame:
    programs = get_metadata_objects(hub, "program").selectExpr(
        "id AS program", "program_type <=> 'WITH_REGISTRATION' AS registers"
    )
    program_org_units = members(hub, "program", "org_unit")
    flagged = with_membership_flag(
        records, program_org_units, ["program", "org_unit"], "assigned"
    )
    return flagged.join(programs, "program", "left")


def explode_rule_violations(
    checked_records: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per violation, with ``record_id``, ``rule`` and any extra columns."""
    exploded = checked_records.selectExpr(
        "record_id", "explode_outer(broken_rules) AS rule", *extra_columns
    )
    return exploded.filter("rule IS NOT NULL")


def enforce_rules(
    records: DataFrame, checked_records: DataFrame, mode: str, error_table: Table
) -> DataFrame:
    """Return the valid records, or the original ``records`` object if all are valid.

    FAIL_FAST mode raises on any violation. Other modes write all violations to ``error_table``.
    """
    violations = explode_rule_violations(checked_records, "org_unit")
    if Validation(mode) is Validation.FAIL_FAST:
        if violation := violations.first():
            raise ImportFailed(
                f"Record {violation.record_id} breaks rule {violation.rule}"
            )
    elif not error_table.replace(violations).isEmpty():
        return checked_records.filter("size(broken_rules) = 0").drop("broken_rules")
    return records
