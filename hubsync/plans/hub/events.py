"""Resolve duplicate, updated and deleted event versions into one typed row per event."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from hubsync.functions.keyvalue import DATA_VALUE_LIST, KeyValueList
from hubsync.functions.sql import all_not_null, literal, is_in
from hubsync.functions.text import as_flag, as_integer, as_number
from hubsync.functions.times import as_timestamp
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.operators.sieve import BloomFilter
from hubsync.session import stage
from hubsync.settings import Settings
from hubsync.sinks.tables import Table
from hubsync.sources.hub import Hub

LEARNING_ELEMENTS = (
    "course_id",
    "course_stage",
    "module",
    "score",
    "category",
    "completion_status",
)
COURSE_ELEMENTS = (
    "user_id",
    "first_name",
    "last_name",
    "course_id",
    "module",
    "category",
    "certificate_issued",
    "completion_status",
)

# Natural keys that the sync uses to match events.
LEARNING_KEY = ("tracked_entity", "org_unit", "course_id", "course_stage")
COURSE_KEY = ("org_unit", "course_id", "user_id")

# Declared data element types; unlisted elements are strings.
ELEMENT_TYPES = {
    "user_id": "integer",
    "course_id": "integer",
    "module": "integer",
    "score": "number",
    "certificate_issued": "flag",
}
_TYPE_PARSERS = {
    "integer": as_integer,
    "number": as_number,
    "flag": as_flag,
    "timestamp": as_timestamp,
}


class InvalidFieldsError(ValueError):
    """Raised when event fields cannot be cast to their declared types."""


def get_current_events(
    hub: Hub,
    columns: Sequence[str],
    predicate: str,
    elements: Sequence[str] = (),
    other_ids: bool = False,
) -> DataFrame:
    """Return the latest version of each event if it matches ``predicate``.

    The result contains ``event``, the ``columns`` expressions and the ``elements`` as strings.

    Filtering before deduplication could select a stale version. Instead, before the shuffle,
    non-matching versions are pruned to their id and timestamp, and matching ones to the requested
    columns. With ``other_ids``, non-matching events are returned with only their id populated.
    """
    value_list = replace(DATA_VALUE_LIST, keys_backwards="element_ids")
    select_exprs = [*columns, *element_text_exprs(hub.settings, elements, value_list)]
    events = hub.events.selectExpr("*", f"({predicate}) AS wanted")
    if elements:
        events = events.selectExpr(
            "*", f"IF(wanted, {DATA_VALUE_LIST.backwards}, NULL) AS element_ids"
        )
    if hub.events_are_current and not other_ids:
        return events.filter("wanted").selectExpr("event", *select_exprs)
    payload_expr = f"IF(wanted, struct({', '.join(select_exprs)}), NULL) AS copy"
    versions = events.selectExpr("event", "updated_at", payload_expr)
    current = aggregate_by(versions, ["event"], "max_by(copy, updated_at) AS copy")
    return (current if other_ids else current.filter("copy IS NOT NULL")).select(
        "event", "copy.*"
    )


def get_live_events(
    hub: Hub,
    columns: Sequence[str],
    predicate: str = "true",
    elements: Sequence[str] = (),
) -> DataFrame:
    """Return the result of ``get_current_events``, excluding deleted events."""
    return get_current_events(
        hub, columns, f"deleted IS NOT TRUE AND ({predicate})", elements
    )


def get_events_for_programs(
    hub: Hub, *programs: str, other_ids: bool = False
) -> DataFrame:
    """Return the full latest version of each event in ``programs``, including deleted events."""
    columns = [column for column in hub.events.columns if column != "event"]
    predicate = is_in("program", programs)
    if hub.events_are_current and other_ids:
        return hub.events.selectExpr(
            "event", *(f"IF({predicate}, {c}, NULL) AS {c}" for c in columns)
        )
    return get_current_events(hub, columns, predicate, other_ids=other_ids)


def project_current_events(hub: Hub, reader: Callable[[Hub], DataFrame]) -> DataFrame:
    """Apply ``reader`` to the current events, avoiding a shuffle for single-version events.

    This costs a pass over the ids and a second scan, so use it for readers that keep wide rows.
    """
    if hub.events_are_current:
        return reader(hub)
    # A version with a null timestamp is never current; count it twice to force deduplication.
    versions = stack([hub.events, hub.events.filter("updated_at IS NULL")])
    duplicate_filter = BloomFilter.of_repeats(versions, "event")
    single_version_hub = hub.with_current_events(
        duplicate_filter.missed(hub.events, "event")
    )
    multi_version_hub = hub.with_event_copies(
        duplicate_filter.caught(hub.events, "event")
    )
    return stack(
        [reader(single_version_hub), stage(reader(multi_version_hub), "events")]
    )


def summarize_event_copies(events: DataFrame) -> DataFrame:
    """Return each event's latest version and version count, including deleted events."""
    payload_expr = """struct(program, org_unit, tracked_entity, status, occurred_at, updated_at, deleted,
        coalesce(array_size(data_values), 0) AS value_count) AS copy"""
    versions = events.selectExpr("event", "updated_at", payload_expr)
    current = aggregate_by(
        versions, ["event"], "max_by(copy, updated_at) AS copy", "count(*) AS copies"
    )
    return current.selectExpr("event", "copy.*", "copies")


def element_text_exprs(
    settings: Settings,
    columns: Sequence[str],
    value_list: KeyValueList = DATA_VALUE_LIST,
) -> list[str]:
    """Return SQL expressions that extract the named elements from ``data_values`` as strings."""
    return value_list.to_columns(
        {column: settings.elements[column] for column in columns}
    )


def with_element_types(df: DataFrame) -> DataFrame:
    """Cast element columns to their declared types; invalid values become null."""
    casts = {
        name: f"{_TYPE_PARSERS[dtype](name)} AS {name}"
        for name, dtype in ELEMENT_TYPES.items()
    }
    return df.selectExpr(*(casts.get(column, column) for column in df.columns))


def _read_typed_events(
    hub: Hub, program: str, foreign_keys: list[str], elements: Sequence[str]
) -> DataFrame:
    columns = [*foreign_keys, "occurred_at", "updated_at"]
    return with_element_types(
        get_live_events(hub, columns, f"program = {literal(program)}", elements)
    )


def get_learning_events(hub: Hub) -> DataFrame:
    """Return current, non-deleted test result events."""
    foreign_keys = ["tracked_entity", "enrollment", "org_unit"]
    return _read_typed_events(
        hub, hub.settings.learning_program, foreign_keys, LEARNING_ELEMENTS
    )


def course_events(hub: Hub) -> DataFrame:
    """Return current, non-deleted course participation events."""
    foreign_keys = ["tracked_entity", "org_unit"]
    return _read_typed_events(
        hub, hub.settings.courses_program, foreign_keys, COURSE_ELEMENTS
    )


def get_latest_event_per_key(
    events: DataFrame, key: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Return the count (``events``) and latest event (``hub`` struct) per fully non-null key."""
    latest_expr = f"max_by(struct({', '.join(['event', *columns])}), struct(updated_at, event)) AS hub"
    return aggregate_by(
        events.filter(all_not_null(key)), key, latest_expr, "count(*) AS events"
    )


def explode_element_values(
    events: DataFrame, columns: Sequence[str], outer: bool = False
) -> DataFrame:
    """Explode ``data_values`` into one row per event and element, retaining ``columns``.

    Each row has the effective (last) ``value``, the ``first_value`` and the number of ``entries``.
    No shuffle is needed, and only the rare arrays with duplicate elements are searched. With
    ``outer``, every event is retained: empty arrays and entries without an id yield a null element.
    """
    keys = "data_values.data_element"
    flagged_df = events.selectExpr(
        *columns, "data_values", f"{DATA_VALUE_LIST.has_repeats()} AS repeats"
    )
    is_first = f"NOT repeats OR array_position({keys}, entry.data_element) = place + 1"
    entries = flagged_df.selectExpr(
        "*", "posexplode_outer(data_values) AS (place, entry)"
    ).filter(f"IF(entry.data_element IS NULL, {outer}, {is_first})")
    other_entry_count = f"size(array_remove({keys}, entry.data_element))"
    return entries.selectExpr(
        *columns,
        "entry.data_element",
        f"IF(repeats, {DATA_VALUE_LIST.last('entry.data_element')}, entry.value) AS value",
        "entry.value AS first_value",
        f"IF(repeats, size(data_values) - {other_entry_count}, 1) AS entries",
    )


def unfit_fields(hub: Hub) -> DataFrame:
    """Return fields that fail type casting in non-deleted events of the two synced programs."""
    settings = hub.settings
    fields = [(name, "timestamp", name) for name in ("occurred_at", "updated_at")]
    numeric_types = {
        name: dtype for name, dtype in ELEMENT_TYPES.items() if dtype != "flag"
    }
    fields += [
        (settings.elements[name], dtype, name) for name, dtype in numeric_types.items()
    ]
    is_synced = is_in("program", settings.synced_programs)
    events = get_live_events(
        hub, ["program", "occurred_at", "updated_at"], is_synced, list(numeric_types)
    )
    cast_checks = ", ".join(
        f"IF({name} IS NOT NULL AND {_TYPE_PARSERS[dtype](name)} IS NULL,"
        f" struct({literal(field)} AS field, '{dtype}' AS expected, {name} AS raw_value), NULL)"
        for field, dtype, name in fields
    )
    df = events.selectExpr(
        "event", "program", f"explode(array({cast_checks})) AS unfit"
    )
    return df.filter("unfit IS NOT NULL").selectExpr(
        "event", "unfit.field", "program", "unfit.expected", "unfit.raw_value"
    )


def quarantine_invalid_fields(
    hub: Hub, quarantine: Table, strict: bool = False
) -> DataFrame:
    """Quarantine invalid fields for repair. With ``strict``, also raise if any are found."""
    invalid_df = quarantine.replace(unfit_fields(hub))
    if strict and not invalid_df.isEmpty():
        raise InvalidFieldsError(
            f"Some event fields don't fit their type; see {quarantine.location()}"
        )
    return invalid_df
