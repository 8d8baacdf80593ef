"""A point-in-time view of the hub tables, with the settings that map their ids."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from hubsync.settings import Settings
from hubsync.sinks import files
from hubsync.sources.exports import (
    TableSource,
    create_empty_df,
    open_export,
    get_table_path,
    override_tables,
)
from hubsync.sources.schemas import SCHEMAS

METADATA = "hub_metadata"
ENTITIES = "tracked_entities"
ENROLLMENTS = "tracker_enrollments"
EVENTS = "tracker_events"
VALUES = "facility_values"


@dataclass(frozen=True)
class Hub:
    """Read-only access to a hub, backed by any table source.

    ``events_are_current`` declares the events already deduplicated, so readers can skip a shuffle.
    """

    table: TableSource
    settings: Settings = field(default_factory=Settings)
    events_are_current: bool = False

    @property
    def metadata(self) -> DataFrame:
        """Org units, elements, combos, programs, data sets, option sets and countries."""
        return self.table(METADATA)

    @property
    def entities(self) -> DataFrame:
        """Tracked entities of all types, with their attributes as key/value arrays."""
        return self.table(ENTITIES)

    @property
    def enrollments(self) -> DataFrame:
        """Program enrollments of tracked entities."""
        return self.table(ENROLLMENTS)

    @property
    def events(self) -> DataFrame:
        """All versions of each event; the one with the highest ``updated_at`` string is current."""
        return self.table(EVENTS)

    @property
    def values(self) -> DataFrame:
        """Aggregate facility values, which may contain duplicate rows."""
        return self.table(VALUES)

    def with_event_copies(self, events_df: DataFrame) -> Hub:
        """Return a copy of this hub with the given events, which may have multiple versions."""
        return Hub(override_tables(self.table, **{EVENTS: events_df}), self.settings)

    def with_current_events(self, events_df: DataFrame) -> Hub:
        """Return a copy of this hub with the given events, which must be deduplicated."""
        return Hub(
            override_tables(self.table, **{EVENTS: events_df}), self.settings, True
        )

    def without_records(self) -> Hub:
        """Return a hub with the same metadata and all other tables empty."""
        spark = self.metadata.sparkSession

        def load_table(name: str) -> DataFrame:
            return (
                self.metadata
                if name == METADATA
                else create_empty_df(spark, SCHEMAS[name])
            )

        return Hub(load_table, self.settings)


def load_folder_settings(spark: SparkSession, folder: str) -> Settings:
    """The settings in the folder's ``settings.json``, or the defaults if it has none."""
    return Settings.from_dict(
        files.read_json_file(spark, f"{folder}/settings.json") or {}
    )


def open_hub(spark: SparkSession, folder: str, settings: Settings | None = None) -> Hub:
    """Open the hub stored in an export.

    Missing tables are treated as empty, provided the metadata table exists to identify a hub.
    """
    export = open_export(spark, folder)

    def table_exists(name: str) -> bool:
        return files.exists(spark, get_table_path(folder, name))

    @cache
    def load_table(name: str) -> DataFrame:
        if not table_exists(name) and table_exists(METADATA):
            return create_empty_df(spark, SCHEMAS[name])
        return export(name)

    return Hub(load_table, settings or load_folder_settings(spark, folder))
