"""Audit a hub export for internal consistency and reconcile it with the learning system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubsync.plans.audits import entities, events, merging
from hubsync.plans.hub.store import HubStore
from hubsync.session import new_scratch_path
from hubsync.sinks.tables import Table
from hubsync.sources.hub import open_hub
from hubsync.sources.learning import open_learning


def user_entity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile user accounts with hub entities, including unmatched records on both sides."""
    return entities.reconcile_users(
        open_learning(spark, data_dir)("users"), open_hub(spark, data_dir)
    )


def learner_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities that represent the same person to identify merge candidates."""
    return entities.cluster_identities(open_hub(spark, data_dir))


def duplicate_entity_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge entities with duplicate user ids in a hub store and return the change log."""
    base_dir = output_dir or new_scratch_path(spark, "merge")
    store = HubStore(spark, f"{base_dir}/hub", open_hub(spark, data_dir))
    return merging.merge_duplicates(store, Table(spark, f"{base_dir}/changes"))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate events with different ids, identifying which one to keep."""
    return events.find_duplicate_events(open_hub(spark, data_dir))


def orphan_course_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return course events that no longer match an enrollment in the learning system."""
    return events.find_orphaned_events(
        open_learning(spark, data_dir), open_hub(spark, data_dir)
    )


def event_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the version history of every event."""
    history_table = Table(spark, output_dir or new_scratch_path(spark, "event-history"))
    return history_table.replace(
        events.build_version_history(open_hub(spark, data_dir).events)
    )
