"""Id collision detection for new records.

New ids are derived from a record's business key (``subject``). If the hub has the same id for the
same key, the record is a harmless duplicate. Collisions occur when an existing record has been
reassigned to another user or two keys hash to the same id. In that case the existing record keeps
the id; if there is none, exactly one of the new business keys gets it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hubsync.functions.ids import business_key
from hubsync.functions.keyvalue import DATA_VALUE_LIST
from hubsync.functions.sql import all_matching_labels, literal
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.operators.joins import lookup
from hubsync.operators.sieve import BloomFilter
from hubsync.plans.hub.entities import user_id_attribute_expr
from hubsync.settings import Settings
from hubsync.sources.hub import ENROLLMENTS, ENTITIES, EVENTS, Hub


@dataclass(frozen=True)
class IdentitySpec:
    """A hub table, its id column, and business key expressions over its rows or import records."""

    table: str
    key: str
    parts: Callable[[Settings], list[str]]

    def contested(
        self, records: DataFrame, hub: Hub, prior_batches: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Return the new ids that map to multiple business keys, with the winning key as ``owner``."""
        key_expr = f"{self._subject(hub.settings)} AS subject"
        new_records = records.filter("existing_id IS NULL")
        new_ids = BloomFilter.of(new_records, "record_id")
        candidates = (
            new_ids.caught(df, "record_id")
            for df in (
                hub.table(self.table).withColumnRenamed(self.key, "record_id"),
                *prior_batches,
            )
        )
        existing_keys = (
            df.selectExpr("record_id", key_expr, "true AS held") for df in candidates
        )
        id_owners = aggregate_by(
            stack([new_records.selectExpr("record_id", key_expr), *existing_keys]),
            ["record_id"],
            "coalesce(min(subject) FILTER (WHERE held), min(subject)) AS owner",
            "bool_or(held IS NULL) AND min(subject) <> max(subject) AS contested",
        )
        return id_owners.filter("contested").drop("contested")

    def with_taken_ids(
        self, checked: DataFrame, collisions: DataFrame, settings: Settings
    ) -> DataFrame:
        """Add 'id_taken' to the ``broken_rules`` of the new records that don't own their id."""
        is_id_taken = f"existing_id IS NULL AND owner <> {self._subject(settings)}"
        violations = all_matching_labels({"id_taken": is_id_taken})
        return lookup(checked, collisions, ["record_id"]).selectExpr(
            "* EXCEPT (broken_rules, owner)",
            f"concat(broken_rules, {violations}) AS broken_rules",
        )

    def _subject(self, settings: Settings) -> str:
        return f"xxhash64({business_key(*self.parts(settings))})"


def _event_key_exprs(settings: Settings) -> list[str]:
    """Return an event's business key: program, course and learner (user id for course events)."""
    user, course = (
        DATA_VALUE_LIST.last(literal(settings.elements[name]))
        for name in ("user_id", "course_id")
    )
    return ["program", course, f"coalesce({user}, tracked_entity)"]


ENTITY_IDENTITY = IdentitySpec(
    ENTITIES,
    "tracked_entity",
    lambda s: ["tracked_entity_type", user_id_attribute_expr(s)],
)
ENROLLMENT_IDENTITY = IdentitySpec(
    ENROLLMENTS, "enrollment", lambda s: ["tracked_entity", "program"]
)
EVENT_IDENTITY = IdentitySpec(EVENTS, "event", _event_key_exprs)
