"""Flatten hub metadata objects into lookup tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hubsync.functions.sql import literal
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.operators.upsert import align_to_schema
from hubsync.session import create_report_df
from hubsync.sources.hub import Hub

# Nested field path of an object's member ids, keyed by member kind.
ID_LISTS = {
    "org_unit": "organisation_units.id",
    "data_element": "elements.data_element.id",
}


def get_metadata_objects(hub: Hub, kind: str) -> DataFrame:
    """Return metadata objects of the given kind. Configured countries override the hub's."""
    objects = hub.metadata.filter(f"kind = {literal(kind)}")
    if kind == "country" and hub.settings.countries is not None:
        return _build_configured_countries(objects, hub.settings.countries)
    return objects


def _build_configured_countries(
    groups: DataFrame, countries: Mapping[str, Mapping]
) -> DataFrame:
    config_df = create_report_df(
        groups.sparkSession,
        ({**config, "id": country} for country, config in countries.items()),
        "id string, group string, elements array<string>",
    )
    df = config_df.join(
        groups.selectExpr("id AS group", "organisation_units"), "group", "left"
    )
    countries_df = df.selectExpr(
        "id",
        "'country' AS kind",
        "id AS name",
        "organisation_units",
        "transform(elements, e -> struct(struct(e AS id) AS data_element)) AS elements",
    )
    return align_to_schema(countries_df, groups)


def names(hub: Hub, kind: str, id_column: str, name_column: str) -> DataFrame:
    """Return an id-to-name lookup table for one object kind, using the given column names."""
    return get_metadata_objects(hub, kind).selectExpr(
        f"id AS {id_column}", f"name AS {name_column}"
    )


def members(hub: Hub, owner_kind: str, member_kind: str) -> DataFrame:
    """Return distinct pairs of owner id and non-null member id, in columns named by kind."""
    pairs = get_metadata_objects(hub, owner_kind).selectExpr(
        f"id AS {owner_kind}",
        f"explode(array_distinct({ID_LISTS[member_kind]})) AS {member_kind}",
    )
    return pairs.filter(f"{member_kind} IS NOT NULL")


def get_program_org_units(hub: Hub, program: str) -> DataFrame:
    """Return the org units assigned to a program."""
    assignments = members(hub, "program", "org_unit")
    return assignments.filter(f"program = {literal(program)}").drop("program")


def get_assignments(hub: Hub) -> DataFrame:
    """Return non-empty member ids per program, data set and country, with counts and names."""
    owners = hub.metadata.filter("kind IN ('program', 'data_set', 'country')")
    assignments = stack(
        owners.selectExpr(
            "id AS owner_id",
            f"'{kind}' AS member_kind",
            f"explode({ids_path}) AS member_id",
            "kind AS owner_kind",
        )
        for kind, ids_path in ID_LISTS.items()
    )
    counts = aggregate_by(
        assignments.filter("member_id <> ''"),
        assignments.columns,
        "CAST(count(*) AS INT) AS times_listed",
    )
    member_names = hub.metadata.selectExpr(
        "kind AS member_kind", "id AS member_id", "name AS member_name"
    )
    return counts.join(member_names, ["member_kind", "member_id"], "left").select(
        *counts.columns, "member_name"
    )
