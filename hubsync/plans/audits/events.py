"""Audits of duplicate events, orphaned events and event version history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubsync.functions.keyvalue import DATA_VALUE_LIST
from hubsync.functions.sql import first_matching_label, literal, is_in
from hubsync.operators.joins import lookup, with_membership_flag
from hubsync.operators.numbering import with_neighbours
from hubsync.plans.extract import snapshots
from hubsync.plans.hub.events import (
    get_latest_event_per_key,
    get_live_events,
    with_element_types,
)
from hubsync.session import stage
from hubsync.sources.exports import TableSource
from hubsync.sources.hub import Hub


def find_duplicate_events(hub: Hub) -> DataFrame:
    """Find duplicates on the sync's match key, each with the most recent event to keep instead."""
    settings = hub.settings
    live_events = get_live_events(
        hub,
        ["program", "org_unit", "tracked_entity", "updated_at"],
        is_in("program", settings.synced_programs),
        ["user_id", "course_id", "course_stage"],
    )
    # Use a common match key for both programs so that the events are scanned only once.
    is_learning_program = f"program = {literal(settings.learning_program)}"
    keyed_events = with_element_types(live_events).selectExpr(
        "*",
        f"IF({is_learning_program}, tracked_entity, CAST(user_id AS STRING)) AS person",
        f"IF({is_learning_program}, course_stage, '') AS stage",
    )
    match_key = ["program", "org_unit", "course_id", "person", "stage"]
    keyed_events = stage(
        keyed_events.select("event", "updated_at", *match_key), "facts"
    )
    duplicates = lookup(
        keyed_events,
        get_latest_event_per_key(keyed_events, match_key).filter("events > 1"),
        match_key,
        "inner",
    )
    return duplicates.filter("event <> hub.event").selectExpr(
        "event",
        "program",
        "org_unit",
        "hub.event AS keep_event",
        "events AS group_size",
    )


def find_orphaned_events(learning_tables: TableSource, hub: Hub) -> DataFrame:
    """Find course events with no valid learning system record, with the first matching reason."""
    is_courses_program = f"program = {literal(hub.settings.courses_program)}"
    events = with_element_types(
        get_live_events(hub, ["org_unit"], is_courses_program, ["user_id", "course_id"])
    )
    for snapshot, join_keys, flag_col in (
        (snapshots.enrollments(learning_tables), ["user_id", "course_id"], "enrolled"),
        (snapshots.users(learning_tables), ["user_id", "org_unit"], "placed"),
    ):
        events = with_membership_flag(
            events, snapshot.selectExpr(*join_keys).distinct(), join_keys, flag_col
        )
    events = lookup(
        events,
        learning_tables("users").selectExpr("id AS user_id", "deleted"),
        ["user_id"],
    )
    reason_conditions = {
        "incomplete_key": "user_id IS NULL OR course_id IS NULL",
        "unknown_user": "deleted IS NULL",
        "deleted_user": "deleted <> 0",
        "not_enrolled": "NOT enrolled",
        "other_org_unit": "NOT placed",
    }
    return events.selectExpr(
        "event",
        f"{first_matching_label(reason_conditions)} AS reason",
        "user_id",
        "course_id",
        "org_unit",
    ).filter("reason IS NOT NULL")


def build_version_history(events: DataFrame) -> DataFrame:
    """Return each distinct event version with its validity period and number of changed values."""
    versions = events.selectExpr(
        "event", "updated_at", "deleted", f"{DATA_VALUE_LIST.filled()} AS filled"
    )
    previous_values = "coalesce(previous_filled, array())"
    element_count = (
        f"size(array_union(filled.data_element, {previous_values}.data_element))"
    )
    unchanged_count = f"size(array_intersect(filled, {previous_values}))"
    return with_neighbours(versions, ["event"], "updated_at", "filled").selectExpr(
        "event",
        "CAST(place + 1 AS INT) AS version",
        "updated_at AS valid_from",
        "next_updated_at AS valid_to",
        "deleted IS TRUE AS deleted",
        f"{element_count} - {unchanged_count} AS changed_values",
    )
