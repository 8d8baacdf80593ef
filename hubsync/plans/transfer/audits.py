"""Audit national server responses against the data each country is expected to report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubsync.functions.ids import is_hub_id
from hubsync.functions.months import MonthRange
from hubsync.functions.sql import all_not_null, first_matching_label
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.operators.joins import with_membership_flag
from hubsync.operators.numbering import with_neighbours
from hubsync.plans.hub.metadata import ID_LISTS, names, get_metadata_objects
from hubsync.plans.transfer.values import hub_combo, listed
from hubsync.session import stage
from hubsync.sources.hub import Hub
from hubsync.sources.responses import ARRIVAL_ORDER, read_values
from hubsync.sources.schemas import VALUE_KEY

_LIVE_WITH_COMPLETE_KEY = f"deleted IS NOT TRUE AND {all_not_null(VALUE_KEY)}"


def compute_period_coverage(
    responses: DataFrame, hub: Hub, months: MonthRange
) -> DataFrame:
    """Count expected and reporting facilities per country and month, including those with no data."""
    values = read_values(responses, ["period", "org_unit", "deleted"]).filter(
        f"deleted IS NOT TRUE AND {months.contain('period')}"
    )
    reported_counts = aggregate_by(
        values.join(listed(hub, "org_unit"), ["country", "org_unit"], "left_semi"),
        ["country", "period"],
        "count(DISTINCT org_unit) AS reporting",
        "count(*) AS value_count",
    )
    org_units_expr = f"array_except({ID_LISTS['org_unit']}, array('', NULL))"
    expected_counts = get_metadata_objects(hub, "country").selectExpr(
        "id AS country",
        f"explode({months.as_array()}) AS period",
        f"coalesce(array_size({org_units_expr}), 0L) AS facilities",
    )
    return expected_counts.join(reported_counts, ["country", "period"], "left").fillna(
        0
    )


def audit_element_lists(responses: DataFrame, hub: Hub) -> DataFrame:
    """Validate every id in each country's manually maintained data element list."""
    key_columns = ["country", "data_element"]
    listed_elements = get_metadata_objects(hub, "country").selectExpr(
        "id AS country", f"explode({ID_LISTS['data_element']}) AS data_element"
    )
    listed_counts = aggregate_by(
        listed_elements.dropna(), key_columns, "CAST(count(*) AS INT) AS times_listed"
    )
    reported_counts = aggregate_by(
        read_values(responses, ["data_element"]), key_columns, "count(*) AS value_count"
    )
    df = listed_counts.join(reported_counts, key_columns, "left").join(
        names(hub, "data_element", "data_element", "name"), "data_element", "left"
    )
    verdict_conditions = {
        "malformed": f"NOT {is_hub_id('data_element')}",
        "unknown_to_hub": "name IS NULL",
        "never_delivered": "value_count IS NULL",
    }
    return df.selectExpr(
        *key_columns,
        "times_listed",
        "coalesce(value_count, 0) AS value_count",
        f"{first_matching_label(verdict_conditions, 'ok')} AS verdict",
    )


def revisions(responses: DataFrame) -> DataFrame:
    """Return the unmapped source keys whose value changed between consecutive observations."""
    observations = (
        read_values(responses, [*VALUE_KEY, "value", "deleted"])
        .filter(_LIVE_WITH_COMPLETE_KEY)
        .selectExpr(
            "country",
            *VALUE_KEY,
            f"struct({', '.join(ARRIVAL_ORDER)}) AS arrival",
            "value",
        )
    )
    key_columns = ["country", *VALUE_KEY]
    ordered = with_neighbours(
        stage(observations, "sightings"), key_columns, "arrival", "value"
    )
    return aggregate_by(
        ordered,
        key_columns,
        "count(*) AS sightings",
        "count_if(place > 0 AND NOT (value <=> previous_value)) AS revisions",
        "min_by(value, place) AS first_value",
        "max_by(value, place) AS last_value",
    ).filter("revisions > 0")


def estimate_key_overlap(responses: DataFrame, hub: Hub) -> DataFrame:
    """Estimate each country's distinct value keys and how many already exist in the hub.

    Only a 64-bit hash of each key is shuffled. Hash collisions are the only source of error, so
    the estimate stays accurate even when a country is tiny relative to the hub.
    """
    values = read_values(responses, [*VALUE_KEY, "deleted"]).filter(
        _LIVE_WITH_COMPLETE_KEY
    )
    key_hash_expr = (
        f"xxhash64(data_element, period, org_unit, {hub_combo(hub.settings)}) AS key"
    )
    source_keys = aggregate_by(
        values, ["country", key_hash_expr], "count(*) AS sightings"
    )
    hub_keys = hub.values.selectExpr(
        f"xxhash64({', '.join(VALUE_KEY)}) AS key"
    ).distinct()
    return aggregate_by(
        with_membership_flag(source_keys, hub_keys, ["key"], "known"),
        ["country"],
        "sum(sightings) AS value_count",
        "count(*) AS distinct_keys",
        "count_if(known) AS known_keys",
    )


def reconcile_values(responses: DataFrame, hub: Hub) -> DataFrame:
    """Return mismatches between the hub and national servers for listed keys across all periods.

    A key's ``state`` is 'missing' (not in the hub), 'differs', 'withdrawn' (all its latest source
    records are deletions) or 'hub_only' (never reported). A deletion applies only to its own source
    category option combo. The two sides are unioned and aggregated, which avoids join skew.
    """
    org_units = listed(hub, "org_unit")
    elements = listed(hub, "data_element")
    is_valid = f"{all_not_null(VALUE_KEY)} AND (value IS NOT NULL OR deleted)"
    reported_values = read_values(responses, [*VALUE_KEY, "value", "deleted"]).filter(
        is_valid
    )
    listed_unit_values = (
        reported_values.join(org_units, ["country", "org_unit"], "left_semi"),
        hub.values.join(org_units, "org_unit"),
    )
    source_values, hub_values = (
        df.join(elements, ["country", "data_element"], "left_semi")
        for df in listed_unit_values
    )
    latest_expr = f"max(struct({', '.join(ARRIVAL_ORDER)}, value, deleted)) AS last"
    latest_source_values = aggregate_by(
        source_values, ["country", *VALUE_KEY], latest_expr
    ).selectExpr(
        "* EXCEPT (category_option_combo)",
        f"{hub_combo(hub.settings)} AS category_option_combo",
    )
    comparison = aggregate_by(
        stack(
            [
                latest_source_values,
                hub_values.selectExpr(*VALUE_KEY, "value", "true AS held"),
            ]
        ),
        VALUE_KEY,
        "count(last) > 0 AS is_reported",
        "count(held) > 0 AS is_held",
        "max(IF(last.deleted, NULL, last)).value AS national_value",
        "max(value) AS hub_value",
    )
    state_conditions = {
        "missing": "national_value IS NOT NULL AND NOT is_held",
        "differs": "national_value IS NOT NULL AND NOT national_value <=> hub_value",
        "hub_only": "NOT is_reported",
        "withdrawn": "national_value IS NULL AND is_held",
    }
    columns = (
        *VALUE_KEY,
        f"{first_matching_label(state_conditions)} AS state",
        "national_value",
        "hub_value",
    )
    return comparison.selectExpr(*columns).filter("state IS NOT NULL")
