"""Project import records to the hub's nested web API schema and write them as JSON Lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hubsync.functions.sql import literal
from hubsync.plans.sync.users import ACTIVE
from hubsync.settings import Settings
from hubsync.sinks.formats import GZIPPED_JSON, JSON, Format
from hubsync.sinks.tables import Table

PayloadProjection = Callable[[Settings], list[str]]

# Large payloads compress well: most of their size is field names, ids and labels repeated per record.
MAX_UNCOMPRESSED_RECORDS = 5000


def option_form(settings: Settings) -> list[str]:
    """Return the select expressions for an option payload."""
    return [
        "record_id AS id",
        "code",
        "name",
        "named_struct('id', option_set) AS optionSet",
    ]


def entity_form(settings: Settings) -> list[str]:
    """Return the select expressions for an entity payload."""
    return [
        "record_id AS trackedEntity",
        "tracked_entity_type AS trackedEntityType",
        "org_unit AS orgUnit",
        "attributes",
    ]


def enrollment_form(settings: Settings) -> list[str]:
    """Return the select expressions for an enrollment payload."""
    return [
        "record_id AS enrollment",
        "tracked_entity AS trackedEntity",
        f"{literal(settings.learner_type)} AS trackedEntityType",
        "program",
        "status",
        "org_unit AS orgUnit",
        "enrolled_at AS enrolledAt",
        "occurred_at AS occurredAt",
    ]


def event_form(settings: Settings) -> list[str]:
    """Return the select expressions for an event payload, setting ``storedBy`` on each value."""
    stored_by = literal(settings.stored_by)
    value_expr = f"struct(v.data_element AS dataElement, v.value AS value, {stored_by} AS storedBy)"
    return [
        "record_id AS event",
        "program",
        "program_stage AS programStage",
        "org_unit AS orgUnit",
        "tracked_entity AS trackedEntity",
        "enrollment",
        f"IF(enrollment IS NULL, NULL, '{ACTIVE}') AS enrollmentStatus",
        "occurred_at AS occurredAt",
        f"transform(data_values, v -> {value_expr}) AS dataValues",
    ]


def choose_payload_format(record_count: int) -> Format:
    """Return plain JSON Lines for payloads small enough to open in an editor, otherwise gzipped."""
    return JSON if record_count <= MAX_UNCOMPRESSED_RECORDS else GZIPPED_JSON


def write_payload(
    records: DataFrame, projection: list[str], output_dir: str, format: Format = JSON
) -> None:
    """Overwrite the payload in ``output_dir`` with the projected records."""
    payload_table = Table(records.sparkSession, f"{output_dir}/payload", format=format)
    payload_table.replace(records.selectExpr(*projection))


def publish_records(
    records: DataFrame, projection: list[str], output_dir: str
) -> DataFrame:
    """Materialize the records once as Parquet, write their payload, and return them."""
    persisted = Table(records.sparkSession, f"{output_dir}/records").replace(records)
    write_payload(persisted, projection, output_dir)
    return persisted
