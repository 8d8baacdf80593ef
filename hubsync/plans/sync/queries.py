"""Queries for the sync and its individual steps, run on a combined learning system and hub export.

Individual steps read the hub as exported. Imports write to a copy under the output directory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from hubsync.functions.sql import first_matching_label
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.plans.extract.snapshots import open_snapshots
from hubsync.plans.hub import entities, events
from hubsync.plans.hub.store import HubStore
from hubsync.plans.sync import (
    courses,
    effects,
    grades,
    imports,
    payloads,
    reports,
    resend,
    users,
    validation,
)
from hubsync.plans.sync.handover import transfer_ownership
from hubsync.plans.sync.records import filter_rejected
from hubsync.plans.sync.validation import Validation
from hubsync.session import run_concurrently, new_scratch_path, stage
from hubsync.sinks.files import new_run_id
from hubsync.sinks.tables import Table
from hubsync.sources.exports import TableSource
from hubsync.sources.hub import Hub, open_hub
from hubsync.sources.learning import open_learning


def _open_inputs(spark: SparkSession, data_dir: str) -> tuple[TableSource, Hub]:
    """Open the snapshots and the hub. Users are staged on first use, as triage reads them twice."""
    source = open_snapshots(spark, data_dir)
    snapshots = cache(
        lambda name: stage(source(name), name) if name == "users" else source(name)
    )
    return snapshots, open_hub(spark, data_dir)


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "sync")


def _get_triaged_grades(snapshots: TableSource, hub: Hub) -> DataFrame:
    lookups = grades.build_grade_lookups(snapshots("courses"), hub)
    return grades.triage_grades(snapshots("grades"), lookups)


def _get_triaged_course_enrollments(snapshots: TableSource, hub: Hub) -> DataFrame:
    triaged_users = users.triage_users(snapshots("users"), hub)
    return courses.triage_course_enrollments(snapshots, triaged_users, hub)


def _get_entity_changes(user_snapshot: DataFrame, hub: Hub) -> DataFrame:
    return users.entity_changes(users.triage_users(user_snapshot, hub), hub.settings)


def sync_user_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the rejected users with their rejection reasons."""
    snapshots, hub = _open_inputs(spark, data_dir)
    rejected_users = filter_rejected(
        users.triage_users(snapshots("users"), hub)
    ).selectExpr(
        "user_id",
        "org_unit",
        "reason",
        "IF(reason = 'moved', hub.owner_org_unit, NULL) AS hub_org_unit",
    )
    return Table(spark, f"{_folder(spark, output_dir)}/rejected_users").replace(
        rejected_users
    )


def moved_learner_handover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transfer ownership of moved learners to their new facility and count unblocked enrollments."""
    (snapshots, hub), base_dir = _open_inputs(spark, data_dir), _folder(
        spark, output_dir
    )
    store = HubStore(spark, f"{base_dir}/hub", hub)
    return transfer_ownership(snapshots, store, Table(spark, f"{base_dir}/handovers"))


def sync_entity_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the entity payload for new or changed users."""
    snapshots, hub = _open_inputs(spark, data_dir)
    records = _get_entity_changes(snapshots("users"), hub)
    projection = payloads.entity_form(hub.settings)
    base_dir = _folder(spark, output_dir)
    published = payloads.publish_records(records, projection, f"{base_dir}/entities")
    return published.selectExpr("* EXCEPT (attributes)", "attributes")


def sync_grade_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the event payload for new or changed grades."""
    snapshots, hub = _open_inputs(spark, data_dir)
    records = grades.grade_changes(_get_triaged_grades(snapshots, hub), hub.settings)
    projection = payloads.event_form(hub.settings)
    base_dir = _folder(spark, output_dir)
    return payloads.publish_records(
        records, projection, f"{base_dir}/grade_events"
    ).selectExpr(
        "user_id",
        "existing_id",
        "record_id",
        "tracked_entity",
        "enrollment",
        "org_unit",
        "occurred_at",
        "item_name",
        *grades.COMPARED_COLUMNS,
        "changed_columns",
    )


def sync_course_event_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the event payload for new or changed course enrollments."""
    snapshots, hub = _open_inputs(spark, data_dir)
    records = courses.course_changes(
        _get_triaged_course_enrollments(snapshots, hub), hub.settings
    )
    projection = payloads.event_form(hub.settings)
    base_dir = _folder(spark, output_dir)
    return payloads.publish_records(
        records, projection, f"{base_dir}/course_events"
    ).selectExpr(
        "user_id",
        "course_id",
        "existing_id",
        "record_id",
        "program",
        "program_stage",
        "tracked_entity",
        "org_unit",
        "occurred_at",
        "data_values",
    )


def stable_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic id each entity, enrollment and course event would get on insert."""
    accounts = open_learning(spark, data_dir)("users")
    return reports.generate_planned_ids(
        accounts, open_snapshots(spark, data_dir)("enrollments")
    )


def entity_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert entity changes and return the stored learners with the action applied to each."""
    snapshots, hub = _open_inputs(spark, data_dir)
    records = stage(_get_entity_changes(snapshots("users"), hub), "entities")
    base_dir = _folder(spark, output_dir)
    updated_hub, applied = effects.import_into_hub_copy(
        hub, base_dir, imports.ENTITY_TARGET, records
    )
    learners = entities.get_linked_learners(updated_hub)
    return effects.with_action(learners, "tracked_entity", applied).selectExpr(
        "existing_id",
        "user_id",
        "action",
        "org_unit",
        "owner_org_unit",
        *entities.PROFILE_COLUMNS,
    )


def enrollment_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert enrollment changes and return the stored rows with the action applied to each."""
    snapshots, hub = _open_inputs(spark, data_dir)
    triaged = users.triage_enrollments(users.triage_users(snapshots("users"), hub), hub)
    records = stage(users.build_enrollment_changes(triaged), "enrollments")
    base_dir = _folder(spark, output_dir)
    updated_hub, applied = effects.import_into_hub_copy(
        hub, base_dir, imports.ENROLLMENT_TARGET, records
    )
    return effects.with_action(
        updated_hub.enrollments, "enrollment", applied
    ).selectExpr(
        "enrollment",
        "existing_id",
        "action",
        "tracked_entity",
        "program",
        *users.ENROLLMENT_FIELDS,
    )


def grade_event_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert changed grade events, keeping the hub's values where the source is null."""
    snapshots, hub = _open_inputs(spark, data_dir)
    merged_events = effects.upsert_program(
        hub,
        hub.settings.learning_program,
        _folder(spark, output_dir),
        lambda target_hub: grades.grade_changes(
            _get_triaged_grades(snapshots, target_hub), hub.settings
        ),
    )
    base_columns = (
        "existing_id",
        "action",
        "tracked_entity",
        "enrollment",
        "org_unit",
        "occurred_at",
    )
    value_exprs = events.element_text_exprs(hub.settings, events.LEARNING_ELEMENTS)
    return events.with_element_types(
        merged_events.selectExpr(*base_columns, *value_exprs)
    )


def course_event_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert changed course events, keeping the hub's values where the source is null."""
    snapshots, hub = _open_inputs(spark, data_dir)
    merged_events = effects.upsert_program(
        hub,
        hub.settings.courses_program,
        _folder(spark, output_dir),
        lambda target_hub: courses.course_changes(
            _get_triaged_course_enrollments(snapshots, target_hub), hub.settings
        ),
    )
    base_columns = (
        "existing_id",
        "action",
        "tracked_entity",
        "org_unit",
        "occurred_at",
    )
    value_exprs = events.element_text_exprs(hub.settings, events.COURSE_ELEMENTS)
    return events.with_element_types(
        merged_events.selectExpr(*base_columns, *value_exprs)
    )


def import_strategies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare import strategies by applying the entity changes to a separate hub copy for each."""
    snapshots, hub = _open_inputs(spark, data_dir)
    return effects.compare_strategies(
        snapshots("users"), hub, _folder(spark, output_dir)
    )


def import_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the hub's non-deleted events against the import rules and report all violations."""
    hub = open_hub(spark, data_dir)
    columns = ["program", "org_unit", "tracked_entity", "enrollment", "occurred_at"]
    records = events.get_live_events(hub, columns).withColumnRenamed(
        "event", "record_id"
    )
    error_table = Table(spark, f"{_folder(spark, output_dir)}/errors")
    violations = validation.explode_rule_violations(
        validation.event_rules(records, hub), "program", "org_unit"
    )
    return error_table.replace(violations.withColumnRenamed("record_id", "event"))


def entity_enrollment_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate hub entities and enrollments against the import rules and report all violations."""
    hub = open_hub(spark, data_dir)
    live_entities = hub.entities.filter("deleted IS NOT TRUE")
    entity_records = live_entities.withColumnRenamed("tracked_entity", "record_id")
    checked_entities = validation.entity_rules(entity_records, hub).select(
        "record_id", "org_unit", "broken_rules"
    )
    checked_entities = stage(checked_entities, "entities")
    enrollment_records = hub.enrollments.withColumnRenamed("enrollment", "record_id")
    checked_by_kind = {
        "entity": checked_entities,
        "enrollment": validation.enrollment_rules(
            enrollment_records, hub, checked_entities
        ),
    }
    violations = stack(
        validation.explode_rule_violations(df, "org_unit").selectExpr(
            f"'{kind}' AS kind", "*"
        )
        for kind, df in checked_by_kind.items()
    )
    return Table(spark, f"{_folder(spark, output_dir)}/errors").replace(violations)


def sync_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all snapshot rows by outcome: rejection reason, matched or new."""
    return reports.funnel(reports.triage_all(*_open_inputs(spark, data_dir)))


def sync_changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates per changed field, to help distinguish real edits from mapping errors."""
    snapshots, hub = _open_inputs(spark, data_dir)
    return reports.count_changed_fields(
        reports.triage_all(snapshots, hub), hub.settings
    )


def unassigned_org_unit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the org units missing from each program and the number of rows skipped as a result."""
    return reports.find_unassigned_org_units(*_open_inputs(spark, data_dir))


def payload_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bundle the first ten records of each payload for a dry-run import; nothing is committed."""
    return reports.preview(
        *_open_inputs(spark, data_dir), f"{_folder(spark, output_dir)}/preview"
    )


def full_resend_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an entity payload for all users in the learning program, including unchanged ones."""
    snapshots, hub = _open_inputs(spark, data_dir)
    resend.warn_about_unassigned_units(snapshots("users"), hub)
    records = resend.build_all_entity_records(snapshots("users"), hub)
    projection = payloads.entity_form(hub.settings)
    base_dir = _folder(spark, output_dir)
    published = payloads.publish_records(records, projection, f"{base_dir}/entities")
    return published.selectExpr(
        "user_id", "org_unit", "existing_id", "record_id", "attributes"
    )


def full_resend_enrollments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an enrollment payload for all linked users, including unchanged ones."""
    snapshots, hub = _open_inputs(spark, data_dir)
    records = resend.build_all_enrollment_records(snapshots("users"), hub)
    projection = payloads.enrollment_form(hub.settings)
    base_dir = _folder(spark, output_dir)
    return payloads.publish_records(
        records, projection, f"{base_dir}/enrollments"
    ).selectExpr(
        "user_id",
        "tracked_entity",
        "org_unit",
        "existing_id",
        "record_id",
        "status",
        "enrolled_at",
        "occurred_at",
    )


def full_resend_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an event payload per program for all grades and enrollments, even unchanged ones."""
    snapshots, hub = _open_inputs(spark, data_dir)
    projection = payloads.event_form(hub.settings)
    base_dir = _folder(spark, output_dir)
    builders = {
        "grade_events": resend.all_grade_events,
        "course_events": resend.all_course_events,
    }

    def publish_events(name: str) -> DataFrame:
        return payloads.publish_records(
            builders[name](snapshots, hub), projection, f"{base_dir}/{name}"
        )

    return stack(
        run_concurrently(spark, (partial(publish_events, name) for name in builders))
    ).selectExpr(
        "program",
        "user_id",
        "tracked_entity",
        "org_unit",
        "course_id",
        "course_stage",
        "occurred_at",
        "existing_id",
        "record_id",
        "size(data_values) AS value_count",
    )
