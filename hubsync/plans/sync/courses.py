"""Sync course enrollments as events in the course-uptake program."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hubsync.functions.ids import stable_id
from hubsync.functions.learning import completion_status
from hubsync.functions.sql import first_matching_label, literal
from hubsync.functions.times import format_iso_timestamp
from hubsync.operators.changes import get_changed_rows
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.operators.joins import broadcast_if_small, lookup
from hubsync.plans.hub.events import COURSE_KEY, course_events, get_latest_event_per_key
from hubsync.plans.sync.records import filter_accepted, data_values, record_id_exprs
from hubsync.settings import Settings
from hubsync.sources.exports import TableSource
from hubsync.sources.hub import Hub

COMPARED_COLUMNS = (
    "user_id",
    "course_id",
    "first_name",
    "last_name",
    "module",
    "category",
    "certificate_issued",
    "completion_status",
)
NEW_EVENT_KEY = ("user_id", "course_id", "unix_seconds(enrollment_date)")
NEW_EVENT_ID = stable_id("course_event", *NEW_EVENT_KEY)


def compute_course_progress(snapshots: TableSource) -> DataFrame:
    """Return the highest quiz ``state`` and a ``certified`` flag for each user and course."""
    progress_sources = [
        snapshots("completions").selectExpr("user_id", "course_id", "completion_state"),
        snapshots("certificates").selectExpr(
            "user_id", "course_id", "true AS certified"
        ),
    ]
    return aggregate_by(
        stack(progress_sources),
        ["user_id", "course_id"],
        "max(completion_state) AS state",
        "count(certified) > 0 AS certified",
    )


def triage_course_enrollments(
    snapshots: TableSource,
    users: DataFrame,
    hub: Hub,
    join_keys: Sequence[str] = COURSE_KEY,
    hot_users: bool = True,
) -> DataFrame:
    """Join each enrollment to its user, course, progress and matching event.

    ``users`` are the triaged users; the accepted ones are known to be in the program's org units.
    """
    learners = filter_accepted(users).selectExpr(
        "user_id", "tracked_entity", "org_unit", "first_name", "last_name"
    )
    courses = snapshots("courses").selectExpr(
        "course_id", "category_id AS module", "category"
    )
    progress = compute_course_progress(snapshots)
    events = get_latest_event_per_key(course_events(hub), join_keys, COMPARED_COLUMNS)
    enriched = lookup(
        snapshots("enrollments"), progress, ["user_id", "course_id"], hot_keys=hot_users
    )
    enriched = lookup(enriched, learners, ["user_id"])
    enriched = enriched.join(broadcast_if_small(courses), "course_id", "left")
    enriched = lookup(enriched, events, join_keys, hot_keys=hot_users)
    reason = first_matching_label(
        {
            "no_entity": "tracked_entity IS NULL",
            "no_module": "module IS NULL",
            "test_module": f"module = {hub.settings.test_category:d}",
        }
    )
    return enriched.selectExpr(
        "user_id",
        "course_id",
        "enrollment_date",
        f"{format_iso_timestamp('enrollment_date')} AS occurred_at",
        "tracked_entity",
        "org_unit",
        "first_name",
        "last_name",
        "module",
        "category",
        "certified IS TRUE AS certificate_issued",
        f"{completion_status('state')} AS completion_status",
        "hub",
        f"{reason} AS reason",
    )


def build_course_records(enrollments: DataFrame, settings: Settings) -> DataFrame:
    """Build an event record per accepted course enrollment. The program has no hub enrollments."""
    return enrollments.selectExpr(
        "* EXCEPT (enrollment_date, hub, reason)",
        *record_id_exprs("hub.event", NEW_EVENT_ID),
        f"{literal(settings.courses_program)} AS program",
        f"{literal(settings.courses_stage)} AS program_stage",
        f"{literal(None)} AS enrollment",
        data_values(settings, COMPARED_COLUMNS),
    )


def course_changes(enrollments: DataFrame, settings: Settings) -> DataFrame:
    """Return event records for triaged enrollments that are new or differ from the hub."""
    changed = get_changed_rows(
        filter_accepted(enrollments), "hub", COMPARED_COLUMNS, nulls_clear=False
    )
    return build_course_records(changed, settings)
