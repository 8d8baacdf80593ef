"""Streaming jobs that consume hub event records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubsync.functions.sql import first_matching_label
from hubsync.functions.times import parse_utc_date
from hubsync.operators.grouping import aggregate_by
from hubsync.plans.hub.store import current_copies
from hubsync.sources.hub import EVENTS
from hubsync.streaming.base import MergeJob


class EventMirror(MergeJob):
    """Mirror live hub events, keeping tombstones so that stale records cannot undo a delete."""

    inputs = (EVENTS,)
    schema = """event string, program string, org_unit string, tracked_entity string,
        status string, occurred_at string, updated_at string, value_count int, deleted boolean"""

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "event",
            "program",
            "org_unit",
            "tracked_entity",
            "status",
            "occurred_at",
            "updated_at",
            "coalesce(array_size(data_values), 0) AS value_count",
            "deleted",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return current_copies(df)

    def read(self) -> DataFrame:
        return self.table.read().filter("deleted IS NOT TRUE").drop("deleted")


class DailyActivity(MergeJob):
    """Count distinct event versions per program and day.

    The state holds the timestamps of the first and last micro-batch containing each version,
    which are equal only in the batch where it first appears. Unlike ``dropDuplicates``, this
    aggregation deduplicates records before the shuffle.
    """

    inputs = (EVENTS,)
    columns = ("event", "program", "created_at", "updated_at", "deleted")
    schema = (
        "program string, day date, creations bigint, edits bigint, deletions bigint"
    )
    _KINDS = ("creations", "edits", "deletions")

    def changes(self, stream: DataFrame) -> DataFrame:
        # The first 23 characters of a timestamp string give millisecond precision.
        rules = {
            "deletions": "deleted",
            "creations": "left(updated_at, 23) = left(created_at, 23)",
        }
        events = stream.selectExpr(
            "event",
            "updated_at",
            "program",
            f"{parse_utc_date('updated_at')} AS day",
            f"{first_matching_label(rules, 'edits')} AS kind",
        )
        versions = aggregate_by(
            events.filter("day IS NOT NULL").selectExpr(
                "*", "current_timestamp() AS batch_time"
            ),
            events.columns,
            "min(batch_time) AS first_batch",
            "max(batch_time) AS last_batch",
        )
        counts = (f"bigint(kind = '{kind}') AS {kind}" for kind in self._KINDS)
        return versions.filter("first_batch = last_batch").selectExpr(
            "program", "day", *counts
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return aggregate_by(
            df, ["program", "day"], *(f"sum({k}) AS {k}" for k in self._KINDS)
        )
