"""Merge entities with duplicate user ids, which the learning program does not allow."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubsync.functions.sql import literal
from hubsync.functions.times import bump_timestamp_string, current_iso_timestamp
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.operators.joins import lookup
from hubsync.plans.hub.entities import RECENCY_ORDER, get_linked_learners
from hubsync.plans.hub.store import HubStore, current_copies
from hubsync.session import stage
from hubsync.sinks.tables import Table
from hubsync.sources.hub import ENROLLMENTS, ENTITIES, EVENTS, Hub

_CHANGE_COLUMNS = ("kind", "record_id", "action", "tracked_entity", "enrollment")


def merge_duplicates(store: HubStore, changes_table: Table) -> DataFrame:
    """Merge each user's duplicate entities and their enrollments, then relink affected events.

    Keeps the latest entity per user and the earliest enrollment per user and program.
    ``changes_table`` gets one row per changed record: 'merged' with the surviving ids, or
    'relinked' with the new references.

    Entities are committed last, so the next run can complete an interrupted merge.
    """
    hub = store.hub()
    entity_map = stage(_map_surviving_entities(hub), "entity-survivors")
    enrollment_map = stage(
        _map_surviving_enrollments(hub, entity_map), "enrollment-survivors"
    )
    merged_entities = entity_map.filter("tracked_entity <> new_entity")
    merged_enrollments = enrollment_map.filter("enrollment <> new_enrollment")
    reassigned = enrollment_map.filter(
        "enrollment = new_enrollment AND tracked_entity <> new_entity"
    )
    events = stage(
        _relink_events(hub, merged_entities, merged_enrollments), "relinked-events"
    )

    change_dfs = (
        merged_entities.selectExpr(
            "'entity'", "tracked_entity", "'merged'", "new_entity", "NULL"
        ),
        *(
            df.selectExpr(
                "'enrollment'", "enrollment", action, "new_entity", "new_enrollment"
            )
            for df, action in (
                (merged_enrollments, "'merged'"),
                (reassigned, "'relinked'"),
            )
        ),
        events.selectExpr(
            "'event'", "event", "'relinked'", "tracked_entity", "enrollment"
        ),
    )
    changes = changes_table.replace(
        stack(df.toDF(*_CHANGE_COLUMNS) for df in change_dfs)
    )
    if not changes.isEmpty():
        store.commit(EVENTS, events)
        tombstones = _build_tombstones(merged_enrollments, "enrollment")
        store.commit(
            ENROLLMENTS, stack([tombstones, _reassign_enrollments(hub, reassigned)])
        )
        store.commit(ENTITIES, _build_tombstones(merged_entities, "tracked_entity"))
    return changes


def _map_surviving_entities(hub: Hub) -> DataFrame:
    """Map each entity of a user with duplicates to the surviving entity, ``new_entity``."""
    learners = stage(
        get_linked_learners(hub).select("user_id", *RECENCY_ORDER), "learners"
    )
    latest_expr = (
        f"max(struct({', '.join(RECENCY_ORDER)})).tracked_entity AS new_entity"
    )
    survivors = aggregate_by(
        learners, ["user_id"], latest_expr, "count(*) AS entities"
    ).filter("entities > 1")
    return lookup(learners, survivors, ["user_id"], "inner").select(
        "tracked_entity", "new_entity"
    )


def _map_surviving_enrollments(hub: Hub, entity_map: DataFrame) -> DataFrame:
    """Map each enrollment of the given entities to the surviving one, ``new_enrollment``."""
    df = hub.enrollments.join(entity_map, "tracked_entity")
    key = ["new_entity", "program"]
    earliest_expr = (
        "min(struct(enrolled_at IS NULL, enrolled_at, enrollment)).enrollment"
    )
    return lookup(
        df, aggregate_by(df, key, f"{earliest_expr} AS new_enrollment"), key
    ).select("enrollment", "tracked_entity", "new_entity", "new_enrollment")


def _build_tombstones(df: DataFrame, key: str) -> DataFrame:
    return df.selectExpr(key, "true AS removed")


def _reassign_enrollments(hub: Hub, reassigned: DataFrame) -> DataFrame:
    new_owners = reassigned.selectExpr("enrollment", "new_entity AS tracked_entity")
    return hub.enrollments.drop("tracked_entity").join(new_owners, "enrollment")


def _relink_events(
    hub: Hub, entity_map: DataFrame, enrollment_map: DataFrame
) -> DataFrame:
    """Build a new version of each non-deleted event that references a merged record.

    Candidates are first identified from their foreign keys, so only their full rows are shuffled.
    """

    def find_stale_references(events: DataFrame) -> DataFrame:
        df = lookup(events, entity_map, ["tracked_entity"], spread_by="event")
        replacements = enrollment_map.select("enrollment", "new_enrollment")
        df = lookup(df, replacements, ["enrollment"], spread_by="event")
        return df.filter("new_entity IS NOT NULL OR new_enrollment IS NOT NULL")

    candidate_ids = stage(
        find_stale_references(hub.events).select("event").distinct(), "suspect-events"
    )
    current_df = current_copies(hub.events.join(candidate_ids, "event", "left_semi"))
    updates = {
        "tracked_entity": "coalesce(new_entity, tracked_entity)",
        "enrollment": "coalesce(new_enrollment, enrollment)",
        "updated_at": f"greatest({literal(current_iso_timestamp())}, {bump_timestamp_string('updated_at')})",
    }
    return find_stale_references(current_df.filter("deleted IS NOT TRUE")).selectExpr(
        *(f"{updates.get(column, column)} AS {column}" for column in hub.events.columns)
    )
