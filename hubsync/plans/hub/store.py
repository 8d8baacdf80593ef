"""Persistent hub store that imports are committed to."""

from __future__ import annotations

import hashlib
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from hubsync.operators.grouping import latest
from hubsync.sinks import files
from hubsync.sinks.tables import MergeTable, OverlayTable, PartitionedTable, Table
from hubsync.sources.exports import edition
from hubsync.sources.hub import ENROLLMENTS, ENTITIES, EVENTS, METADATA, VALUES, Hub
from hubsync.sources.schemas import SCHEMAS

_PRIMARY_KEYS = {ENTITIES: "tracked_entity", ENROLLMENTS: "enrollment"}


def current_copies(events: DataFrame) -> DataFrame:
    """Return the latest version of each event, including deleted events."""
    return latest(events, ["event"], ["updated_at"])


def get_export_fingerprint(hub: Hub) -> str:
    """Return a short hash of an export that changes when any of its tables is re-exported."""
    tables = map(hub.table, (METADATA, ENTITIES, ENROLLMENTS, EVENTS, VALUES))
    return hashlib.sha256("".join(map(edition, tables)).encode()).hexdigest()[:16]


class HubStore:
    """A hub that overlays imported changes, stored in ``base_dir``, on a ``seed`` export.

    The seed is read-only, and only its metadata is ever copied. Events are already versioned by
    timestamp, so commits append new versions. Entities and enrollments are upserted by key, and
    values are overwritten by period partition. Only one job may write to a store at a time.

    A table's first commit pins it to its seed export. Using it with a different export is an
    error, since the stored rows would mask the newer ones.
    """

    def __init__(self, spark: SparkSession, base_dir: str, seed: Hub):
        self._spark = spark
        self._folder = base_dir
        self._seed = seed
        self._checked: set[str] = set()

    def hub(self) -> Hub:
        """Return a view of the hub that includes all committed changes."""
        return Hub(cache(self._read), self._seed.settings)

    def commit(self, name: str, df: DataFrame) -> None:
        """Atomically commit a table's changed rows, or a full replacement of the metadata.

        Entities and enrollments are deleted if their ``removed`` column is true.
        """
        self._insist_on_seed(name)
        if name == EVENTS:
            self._events().merge_reduced(df)
        elif name in _PRIMARY_KEYS:
            self._keyed(name).put(df)
        else:
            self._table(name).replace(df)

    def replace_periods(self, df: DataFrame) -> DataFrame:
        """Overwrite the period partitions present in ``df`` and return the stored values."""
        self._insist_on_seed(VALUES)
        return self._values().replace_parts(df)

    def rejects(self, name: str) -> Table:
        """Return the table of rejected records for an import outside a sync run."""
        return Table(self._spark, f"{self._folder}/{name}/rejects")

    def _read(self, name: str) -> DataFrame:
        if files.exists(self._spark, self._seed_note(name)):
            self._insist_on_seed(name)
        if name == EVENTS:
            return self._events().stored_rows()
        if name == VALUES:
            return self._values().read()
        if name in _PRIMARY_KEYS:
            return self._keyed(name).read()
        table = self._table(name)
        return table.read() if table.location() else self._seed.table(name)

    def _seed_note(self, name: str) -> str:
        return f"{self._folder}/{name}/seed.json"

    def _insist_on_seed(self, name: str) -> None:
        if name not in self._checked:
            run_config = {"export": edition(self._seed.table(name))}
            files.ensure_run_config(self._spark, self._seed_note(name), run_config)
            self._checked.add(name)

    def _keyed(self, name: str) -> OverlayTable:
        path = f"{self._folder}/{name}"
        return OverlayTable(
            self._spark, path, _PRIMARY_KEYS[name], self._seed.table(name)
        )

    def _values(self) -> PartitionedTable:
        return PartitionedTable(
            self._spark, f"{self._folder}/{VALUES}", "period", self._seed.values
        )

    def _table(self, name: str) -> Table:
        return Table(self._spark, f"{self._folder}/{name}", SCHEMAS[name])

    def _events(self) -> MergeTable:
        path = f"{self._folder}/{EVENTS}"
        return MergeTable(
            self._spark, path, SCHEMAS[EVENTS], current_copies, self._seed.events
        )
