"""Reports on pending changes and rejected rows, to help administrators fix the root causes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hubsync.functions.ids import USER_RECORD_PREFIXES, business_key, user_record_id
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.plans.sync import courses, grades, payloads, users
from hubsync.session import create_report_df, stage
from hubsync.settings import Settings
from hubsync.sinks.formats import JSON
from hubsync.sinks.tables import Table
from hubsync.sources.exports import TableSource
from hubsync.sources.hub import Hub

PREVIEW_SIZE = 10


def triage_all(snapshots: TableSource, hub: Hub) -> dict[str, DataFrame]:
    """Triage each flow against the current hub state and return the results by flow name."""
    triaged_users = stage(users.triage_users(snapshots("users"), hub), "users")
    lookups = grades.build_grade_lookups(snapshots("courses"), hub)
    return {
        "users": triaged_users,
        "grades": grades.triage_grades(snapshots("grades"), lookups),
        "course_enrollments": courses.triage_course_enrollments(
            snapshots, triaged_users, hub
        ),
    }


def funnel(flows: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct users by flow and outcome: rejection reason, 'matched' or 'new'."""
    outcome_expr = "coalesce(reason, IF(hub IS NULL, 'new', 'matched')) AS outcome"
    outcomes = stack(
        df.selectExpr(f"'{flow}' AS flow", outcome_expr, "user_id")
        for flow, df in flows.items()
    )
    return aggregate_by(
        outcomes,
        ["flow", "outcome"],
        "count(*) AS row_count",
        "count(DISTINCT user_id) AS users",
    )


def count_changed_fields(
    flows: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Count updates by flow and changed field, and how many of them change only that field."""
    change_builders = {
        "users": users.entity_changes,
        "grades": grades.grade_changes,
        "course_enrollments": courses.course_changes,
    }
    updates = stack(
        change_builders[flow](df.filter("hub IS NOT NULL"), settings).selectExpr(
            f"'{flow}' AS flow", "changed_columns"
        )
        for flow, df in flows.items()
    )
    return aggregate_by(
        updates.selectExpr("*", "explode(changed_columns) AS field"),
        ["flow", "field"],
        "count(*) AS updates",
        "count_if(size(changed_columns) = 1) AS sole_cause",
    )


def find_unassigned_org_units(snapshots: TableSource, hub: Hub) -> DataFrame:
    """List unassigned org units per flow and program, with the resulting skipped row count."""
    learning_program = hub.settings.learning_program
    courses_program = hub.settings.courses_program
    reason_mapping = create_report_df(
        hub.metadata.sparkSession,
        [
            {"reason": "not_in_learning", "flow": "users", "program": learning_program},
            {"reason": "not_in_courses", "flow": "users", "program": courses_program},
            {
                "reason": "unassigned_org_unit",
                "flow": "grades",
                "program": learning_program,
            },
        ],
        "reason string, flow string, program string",
    )
    triaged = [
        users.triage_users(snapshots("users"), hub),
        grades.link_grades(
            snapshots("grades"), grades.build_grade_lookups(snapshots("courses"), hub)
        ),
    ]
    skipped = stack(df.select("reason", "org_unit") for df in triaged).filter(
        "reason IN ('not_in_learning', 'not_in_courses', 'unassigned_org_unit')"
    )
    counts_by_unit = aggregate_by(
        skipped, ["reason", "org_unit"], "count(*) AS skipped"
    )
    counts_by_reason = aggregate_by(
        counts_by_unit,
        ["reason"],
        "sum(skipped) AS skipped",
        "sort_array(collect_list(org_unit)) AS units",
    )
    return reason_mapping.join(counts_by_reason, "reason", "left").selectExpr(
        "flow",
        "program",
        "coalesce(skipped, 0) AS skipped_rows",
        "coalesce(array_size(units), 0L) AS org_unit_count",
        "concat_ws(', ', units) AS org_units",
    )


def preview(
    snapshots: TableSource, hub: Hub, output_dir: str, limit: int = PREVIEW_SIZE
) -> DataFrame:
    """Write each payload's first records to one JSON bundle for a dry run, and return a listing."""
    settings = hub.settings
    triaged_users = stage(users.triage_users(snapshots("users"), hub), "users")
    course_enrollments = courses.triage_course_enrollments(
        snapshots, triaged_users, hub
    )

    def take_first(
        name: str,
        records: DataFrame,
        projection: payloads.PayloadProjection,
        *order_by: str,
    ) -> DataFrame:
        record_expr = f"struct({', '.join(projection(settings))}) AS {name}"
        first_rows = records.orderBy(*order_by).limit(limit)
        return first_rows.selectExpr(
            f"'{name}' AS payload", *order_by, "existing_id", "org_unit", record_expr
        )

    entities = users.entity_changes(triaged_users, settings)
    enrollments = users.build_enrollment_changes(
        users.triage_enrollments(triaged_users, hub)
    )
    events = courses.course_changes(course_enrollments, settings)
    previews = [
        take_first("entities", entities, payloads.entity_form, "user_id"),
        take_first("enrollments", enrollments, payloads.enrollment_form, "user_id"),
        take_first(
            "events", events, payloads.event_form, "user_id", "course_id", "occurred_at"
        ),
    ]
    preview_rows = stage(stack(previews), "preview")
    bundle = preview_rows.selectExpr(
        "collect_list(entities) AS trackedEntities",
        "collect_list(enrollments) AS enrollments",
        "collect_list(events) AS events",
    )
    Table(preview_rows.sparkSession, output_dir, format=JSON).replace(bundle)
    row_number_expr = "row_number() OVER (PARTITION BY payload ORDER BY user_id, course_id, occurred_at)"
    return preview_rows.selectExpr(
        "payload",
        f"{row_number_expr} AS place",
        "user_id",
        "course_id",
        "existing_id",
        "org_unit",
    )


def generate_planned_ids(accounts: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return the deterministic id each entity, enrollment and course event would get on insert."""
    stack_args = ", ".join(
        f"'{kind}', {business_key('id')}, {user_record_id(kind, 'id')}"
        for kind in USER_RECORD_PREFIXES
    )
    user_record_ids = accounts.filter("deleted = 0").selectExpr(
        f"stack({len(USER_RECORD_PREFIXES)}, {stack_args}) AS (kind, business_key, record_id)"
    )
    course_event_ids = (
        enrollments.filter("course_id IS NOT NULL")
        .distinct()
        .selectExpr(
            "'course_event'", business_key(*courses.NEW_EVENT_KEY), courses.NEW_EVENT_ID
        )
    )
    return user_record_ids.union(course_event_ids)
