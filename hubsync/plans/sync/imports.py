"""Upsert import records into the hub's tables. Rows are never deleted.

Each merge takes the hub, the records and the import timestamp string, and returns the rows to
commit. Merging the same records again changes no value. Only event records may share an id, and
records must pass ``admitted`` first, because a merge treats every existing id as an update.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from hubsync.functions.keyvalue import ATTRIBUTE_LIST, DATA_VALUE_LIST
from hubsync.functions.sql import literal
from hubsync.functions.times import bump_timestamp_string, current_iso_timestamp
from hubsync.operators.grouping import latest, stack, aggregate_by
from hubsync.operators.sieve import BloomFilter
from hubsync.operators.upsert import get_upsert_delta, get_upserted_rows, upsert
from hubsync.plans.hub.metadata import names
from hubsync.plans.hub.store import HubStore, current_copies
from hubsync.plans.sync import claims, payloads, validation
from hubsync.plans.sync.users import ACTIVE, ENROLLMENT_FIELDS
from hubsync.plans.sync.validation import Validation
from hubsync.session import stage
from hubsync.sinks.tables import Table
from hubsync.sources.hub import ENROLLMENTS, ENTITIES, EVENTS, METADATA, Hub

log = logging.getLogger(__name__)


class Strategy(StrEnum):
    """Whether an import applies inserts, updates or both. Other records are ignored."""

    CREATE = "CREATE"
    UPDATE = "UPDATE"
    CREATE_AND_UPDATE = "CREATE_AND_UPDATE"


_STRATEGY_FILTERS = {
    Strategy.CREATE: "existing_id IS NULL",
    Strategy.UPDATE: "existing_id IS NOT NULL",
    Strategy.CREATE_AND_UPDATE: "true",
}

# Missing values don't overwrite existing ones, and the merged row must become the latest version.
EVENT_UPDATES = {
    "tracked_entity": "coalesce(new.tracked_entity, old.tracked_entity)",
    "enrollment": "coalesce(new.enrollment, old.enrollment)",
    "occurred_at": "coalesce(new.occurred_at, old.occurred_at)",
    "org_unit": "new.org_unit",
    "org_unit_name": "IF(new.org_unit = old.org_unit, old.org_unit_name, new.org_unit_name)",
    "deleted": "false",
    "updated_at": f"greatest(new.updated_at, {bump_timestamp_string('old.updated_at')})",
    "data_values": DATA_VALUE_LIST.overlay(
        "old.data_values", "new.data_values", "new.data_values.data_element"
    ),
}


def _audit_timestamp_exprs(imported_at: str) -> list[str]:
    return [
        f"{literal(imported_at)} AS {column}" for column in ("created_at", "updated_at")
    ]


def merge_options(hub: Hub, records: DataFrame, imported_at: str) -> DataFrame:
    """Append options to their option sets, creating any missing sets."""
    additions = aggregate_by(
        records,
        ["option_set"],
        "array_sort(collect_list(struct(record_id AS id, code, name))) AS options",
    )
    incoming = additions.selectExpr(
        "option_set AS id", "'option_set' AS kind", "option_set AS name", "options"
    )
    existing = "coalesce(old.options, array())"
    updates = {"options": f"concat({existing}, array_except(new.options, {existing}))"}
    return upsert(hub.metadata, incoming, "id", updates)


def merge_entities(hub: Hub, records: DataFrame, imported_at: str) -> DataFrame:
    """Upsert entities, overwriting configured attributes and clearing those missing from a record.

    Org unit, owners and other attributes are preserved, and ``updated_at`` never decreases, so an
    updated entity remains its user's latest. A sync-created entity deleted in the hub is recreated.
    """
    incoming = records.selectExpr(
        "record_id AS tracked_entity",
        "tracked_entity_type",
        *_audit_timestamp_exprs(imported_at),
        "org_unit",
        "false AS inactive",
        "false AS deleted",
        "attributes",
    )
    attribute_ids = (
        f"array({', '.join(map(literal, hub.settings.attributes.values()))})"
    )
    updates = {
        "attributes": ATTRIBUTE_LIST.overlay(
            "old.attributes", "new.attributes", attribute_ids
        ),
        "updated_at": "greatest(old.updated_at, new.updated_at)",
    }
    for column in ("org_unit", "program_owners", "deleted"):
        updates[column] = f"IF(old.deleted, new.{column}, old.{column})"
    return get_upsert_delta(hub.entities, incoming, "tracked_entity", updates)


def merge_enrollments(hub: Hub, records: DataFrame, imported_at: str) -> DataFrame:
    """Insert new enrollments and update existing ones."""
    update_columns = ("tracked_entity", *ENROLLMENT_FIELDS)
    incoming = records.selectExpr("record_id AS enrollment", "program", *update_columns)
    return get_upsert_delta(
        hub.enrollments, incoming, "enrollment", {c: f"new.{c}" for c in update_columns}
    )


def build_incoming_events(hub: Hub, records: DataFrame, imported_at: str) -> DataFrame:
    """Build one event row per record id, deduplicating by latest occurrence, then highest score."""
    order_by = [
        column for column in ("occurred_at", "score") if column in records.columns
    ]
    foreign_keys = (
        "program",
        "program_stage",
        "enrollment",
        "tracked_entity",
        "org_unit",
    )
    incoming = records.selectExpr(
        "record_id AS event", *foreign_keys, *order_by, "data_values"
    )
    org_units = names(hub, "org_unit", "org_unit", "org_unit_name")
    deduplicated = (
        latest(incoming, ["event"], order_by)
        .drop("score")
        .join(org_units, "org_unit", "left")
    )
    return deduplicated.selectExpr(
        "*",
        *_audit_timestamp_exprs(imported_at),
        f"'{ACTIVE}' AS status",
        "false AS deleted",
        f"{literal(hub.settings.default_combo)} AS attribute_option_combo",
    )


def merge_events(hub: Hub, records: DataFrame, imported_at: str) -> DataFrame:
    """Return the new version of each upserted event. Unaffected events are only scanned."""
    versions = BloomFilter.of(records, "record_id").caught(hub.events, "event")
    existing = versions if hub.events_are_current else current_copies(versions)
    return get_upserted_rows(
        existing,
        build_incoming_events(hub, records, imported_at),
        "event",
        EVENT_UPDATES,
    )


@dataclass(frozen=True)
class ImportTarget:
    """The target table, merge function, payload format and validation checks for a record type.

    Options are append-only and need neither validation rules nor id collision checks.
    """

    table: str
    merge: Callable[[Hub, DataFrame, str], DataFrame]
    wire_form: payloads.PayloadProjection
    rules: validation.Rules | None = None
    identity: claims.IdentitySpec | None = None


OPTION_TARGET = ImportTarget(METADATA, merge_options, payloads.option_form)
ENTITY_TARGET = ImportTarget(
    ENTITIES,
    merge_entities,
    payloads.entity_form,
    validation.entity_rules,
    claims.ENTITY_IDENTITY,
)
ENROLLMENT_TARGET = ImportTarget(
    ENROLLMENTS,
    merge_enrollments,
    payloads.enrollment_form,
    validation.enrollment_rules,
    claims.ENROLLMENT_IDENTITY,
)
EVENT_TARGET = ImportTarget(
    EVENTS,
    merge_events,
    payloads.event_form,
    validation.event_rules,
    claims.EVENT_IDENTITY,
)


class Imported(NamedTuple):
    """An import's applied records and summary counts."""

    applied: DataFrame
    summary: dict


def filter_by_strategy(records: DataFrame, strategy: str) -> DataFrame:
    """Return the records that the strategy allows. Raise ``ValueError`` for an unknown strategy."""
    return records.filter(_STRATEGY_FILTERS[Strategy(strategy)])


def admitted(
    records: DataFrame,
    hub: Hub,
    target: ImportTarget,
    mode: str,
    rejects: Table,
    prior_batches: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the records that pass validation, or the input DataFrame itself if all of them do.

    In every validation mode, a new record is rejected as 'id_taken' if its id belongs to another
    record in the hub, in ``prior_batches`` (which the hub may not reflect yet), or in this batch.
    """
    if target.rules is None:
        return records
    return _validate_and_count(
        records, records, hub, target, mode, rejects, prior_batches
    )[0]


def validate_import(
    offered: DataFrame,
    hub: Hub,
    target: ImportTarget,
    rejects: Table,
    *,
    strategy: str = Strategy.CREATE_AND_UPDATE,
    mode: str = Validation.SKIP,
    prior_batches: Sequence[DataFrame] = (),
    materialize: Callable[[DataFrame], DataFrame] = partial(stage, label="admitted"),
) -> Imported:
    """Filter by strategy, validate as in ``admitted``, and return the valid records with counts.

    Most imports reject nothing, so a single query validates and counts the records. Otherwise
    ``materialize`` persists the valid records so that validation isn't recomputed for each consumer.
    """
    selected = filter_by_strategy(offered, strategy)
    if target.rules is None:
        return Imported(selected, summarize_import(offered, selected))
    valid, counts = _validate_and_count(
        offered, selected, hub, target, mode, rejects, prior_batches
    )
    if valid is selected:
        return Imported(selected, _build_summary(counts))
    valid = materialize(valid)
    return Imported(valid, summarize_import(offered, valid))


def _validate_and_count(
    offered: DataFrame,
    selected: DataFrame,
    hub: Hub,
    target: ImportTarget,
    mode: str,
    rejects: Table,
    prior_batches: Sequence[DataFrame],
) -> tuple[DataFrame, dict]:
    """Return the valid ``selected`` records, and counts that are accurate only if none is rejected."""
    mode = Validation(mode)
    checked = (validation.no_rules if mode is Validation.SKIP else target.rules)(
        selected, hub
    )
    collisions = target.identity.contested(selected, hub, prior_batches)
    violations = {"contested": collisions}
    if mode is Validation.FAIL_FAST:
        violations["broken"] = validation.explode_rule_violations(checked)
    counts = _count_by_outcome(offered, selected, **violations)
    if "contested" in counts:
        checked = target.identity.with_taken_ids(checked, collisions, hub.settings)
    elif "broken" not in counts and mode is not Validation.FULL:
        return selected, counts
    return validation.enforce_rules(selected, checked, mode, rejects), counts


def summarize_import(offered: DataFrame, applied: DataFrame) -> dict:
    """Count the input records that are created, updated, deleted and ignored."""
    return _build_summary(_count_by_outcome(offered, applied))


def _count_by_outcome(
    offered: DataFrame, applied: DataFrame, **violations: DataFrame
) -> dict:
    """Count rows per outcome, omitting empty ones. The union lets Spark scan inputs in parallel."""
    dfs_by_outcome = {"offered": offered, **violations}
    labeled = [
        df.selectExpr(f"'{outcome}' AS mark") for outcome, df in dfs_by_outcome.items()
    ]
    labeled.append(
        applied.selectExpr("IF(existing_id IS NULL, 'created', 'updated') AS mark")
    )
    return dict(stack(labeled).groupBy("mark").count().collect())


def _build_summary(counts: dict) -> dict:
    created = counts.get("created", 0)
    updated = counts.get("updated", 0)
    return {
        "created": created,
        "updated": updated,
        "deleted": 0,
        "ignored": counts.get("offered", 0) - created - updated,
        "skipped": created + updated == 0,
    }


def commit_imports(
    store: HubStore,
    hub: Hub,
    target: ImportTarget,
    batch: Sequence[Imported],
    imported_at: str,
) -> None:
    """Merge the batch's records into ``hub`` in one pass and one commit. Skip empty batches."""
    applied = [
        imported.applied for imported in batch if not imported.summary["skipped"]
    ]
    if applied:
        store.commit(target.table, target.merge(hub, stack(applied), imported_at))
        log.info(
            "Imported into %s: %s",
            target.table,
            [imported.summary for imported in batch],
        )
    else:
        log.info("Nothing to import into %s", target.table)


def import_records(
    store: HubStore,
    target: ImportTarget,
    records: DataFrame,
    strategy: str = Strategy.CREATE_AND_UPDATE,
) -> Imported:
    """Import records into the store's current state, checking only for id collisions."""
    hub = store.hub()
    rejects = store.rejects(target.table)
    imported = validate_import(records, hub, target, rejects, strategy=strategy)
    commit_imports(store, hub, target, [imported], current_iso_timestamp())
    return imported
