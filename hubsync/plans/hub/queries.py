"""Flattened views of a hub export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubsync.functions.text import parse_unsigned
from hubsync.functions.times import as_timestamp
from hubsync.plans.hub import entities, events, metadata
from hubsync.session import new_scratch_path, stage
from hubsync.sinks.tables import Table
from hubsync.sources.hub import EVENTS, open_hub


def read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linked learners as typed rows; ``is_latest`` flags each user's latest entity."""
    learners = stage(
        entities.get_linked_learners(open_hub(spark, data_dir)), "learners"
    )
    return entities.with_latest_flag(learners).selectExpr(
        "tracked_entity",
        "user_id",
        "org_unit",
        "owner_org_unit",
        f"{as_timestamp('created_at')} AS created_at",
        f"{as_timestamp('updated_at')} AS updated_at",
        "inactive",
        *entities.PROFILE_COLUMNS,
        "is_latest",
    )


def read_learning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per non-deleted test result event."""
    return events.get_learning_events(open_hub(spark, data_dir))


def read_course_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per non-deleted course participation event."""
    return events.course_events(open_hub(spark, data_dir))


def read_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted events in long format, also parsing digit-only values as integers."""
    live_events = events.get_live_events(
        open_hub(spark, data_dir), ["program", "data_values"]
    )
    return events.explode_element_values(live_events, ["event", "program"]).selectExpr(
        "event",
        "data_element",
        "program",
        "value",
        f"{parse_unsigned('value')} AS value_int",
        "first_value",
        "entries",
    )


def event_cast_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine event fields that fail type casting. With ``strict``, also raise if any do."""
    quarantine = Table(spark, output_dir or new_scratch_path(spark, "unfit-fields"))
    return events.quarantine_invalid_fields(
        open_hub(spark, data_dir), quarantine, strict
    )


def metadata_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the org units and data elements assigned to programs, data sets and countries."""
    return metadata.get_assignments(open_hub(spark, data_dir))
