"""Run individual imports against a stored copy of the hub to inspect their row-level effects."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from hubsync.functions.sql import first_matching_label
from hubsync.functions.times import current_iso_timestamp
from hubsync.operators.upsert import upsert
from hubsync.plans.hub import events
from hubsync.plans.hub.store import HubStore
from hubsync.plans.sync import imports
from hubsync.plans.sync.users import entity_changes, triage_users
from hubsync.plans.sync.validation import Validation
from hubsync.session import run_concurrently, create_report_df, stage
from hubsync.sinks import files
from hubsync.sinks.tables import Table
from hubsync.sources.hub import Hub


def import_into_hub_copy(
    hub: Hub, output_dir: str, target: imports.ImportTarget, records: DataFrame
) -> tuple[Hub, DataFrame]:
    """Import records into a stored copy of the hub; return the copy and the applied records."""
    store = HubStore(records.sparkSession, f"{output_dir}/hub", hub)
    applied = imports.import_records(store, target, records).applied
    return store.hub(), applied


def with_action(df: DataFrame, key: str, records: DataFrame) -> DataFrame:
    """Add the import ``action`` and ``existing_id`` (null for new rows) to each stored row."""
    imported_ids = records.selectExpr(
        f"record_id AS {key}", "existing_id IS NULL AS is_new"
    ).distinct()
    action = first_matching_label(
        {"created": "is_new", "updated": "NOT is_new"}, "untouched"
    )
    return df.join(imported_ids, key, "left").selectExpr(
        "*", f"IF(is_new, NULL, {key}) AS existing_id", f"{action} AS action"
    )


def upsert_program(
    hub: Hub, program: str, output_dir: str, get_changes: Callable[[Hub], DataFrame]
) -> DataFrame:
    """Write one program's non-deleted events to a separate table and upsert its changes."""
    table = Table(hub.events.sparkSession, f"{output_dir}/events")
    stored = table.replace(
        events.get_events_for_programs(hub, program).filter("deleted IS NOT TRUE")
    )
    hub = hub.with_current_events(stored)
    rejects = Table(table.spark, f"{output_dir}/rejects")
    changes = stage(get_changes(hub), "events")
    records = imports.admitted(
        changes, hub, imports.EVENT_TARGET, Validation.SKIP, rejects
    )
    if not records.isEmpty():
        incoming = imports.build_incoming_events(hub, records, current_iso_timestamp())
        stored = table.replace(upsert(stored, incoming, "event", imports.EVENT_UPDATES))
    return with_action(stored, "event", records)


def compare_strategies(snapshot: DataFrame, hub: Hub, output_dir: str) -> DataFrame:
    """Import the users snapshot once per strategy, each time into a fresh copy of the hub."""
    spark, output_dir = snapshot.sparkSession, f"{output_dir}/{files.new_run_id()}"

    def get_changes(target_hub: Hub) -> DataFrame:
        return entity_changes(triage_users(snapshot, target_hub), hub.settings)

    records = stage(get_changes(hub), "entities")

    def run_strategy(strategy: imports.Strategy) -> dict:
        store = HubStore(spark, f"{output_dir}/{strategy}", hub)
        summary = imports.import_records(
            store, imports.ENTITY_TARGET, records, strategy
        ).summary
        updated_hub = store.hub()
        return summary | {
            "strategy": strategy,
            "rows_after": updated_hub.entities.count(),
            "still_pending": get_changes(updated_hub).count(),
        }

    summaries = run_concurrently(
        spark, (partial(run_strategy, strategy) for strategy in imports.Strategy)
    )
    files.write_json_file(spark, f"{output_dir}/summary.json", {"imports": summaries})
    schema = """strategy string, created bigint, updated bigint, deleted bigint, ignored bigint,
        rows_after bigint, still_pending bigint"""
    return create_report_df(spark, summaries, schema)
