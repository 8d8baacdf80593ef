"""Account reconciliation and entity resolution for tracked entities."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubsync.functions.sql import all_not_null, first_matching_label
from hubsync.functions.text import normalize_name
from hubsync.operators.components import connected_components
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.operators.joins import lookup
from hubsync.plans.hub.entities import (
    RECENCY_ORDER,
    get_all_learners,
    get_linked_learners,
)
from hubsync.session import stage
from hubsync.sources.hub import Hub

_IDENTITY_MATCH_KEYS = (["user_id"], ["org_unit", "first_name", "last_name"])


def reconcile_users(accounts: DataFrame, hub: Hub) -> DataFrame:
    """Return the reconciliation state of every user id in the source accounts or the hub."""
    hub_users = aggregate_by(
        get_linked_learners(hub),
        ["user_id"],
        "count(*) AS entities",
        f"max(struct({', '.join(RECENCY_ORDER)}, first_name, last_name)) AS hub",
    )
    state_conditions = {
        "unknown_user": "deleted IS NULL",
        "deleted_in_source": "deleted <> 0 AND entities > 0",
        "retired": "deleted <> 0",
        "not_in_hub": "entities IS NULL",
        "several_entities": "entities > 1",
        "name_differs": "NOT (firstname <=> hub.first_name AND lastname <=> hub.last_name)",
    }
    joined = accounts.withColumnRenamed("id", "user_id").join(
        hub_users, "user_id", "full"
    )
    return joined.selectExpr(
        "user_id",
        f"{first_matching_label(state_conditions, 'in_step')} AS state",
        "coalesce(entities, 0) AS entities",
        "hub.tracked_entity",
    )


def _build_edges(learners: DataFrame, match_key: list[str]) -> DataFrame:
    """Link each entity to the minimum entity id with the same key, avoiding an all-pairs join."""
    groups = aggregate_by(
        learners.filter(all_not_null(match_key)),
        match_key,
        "min(tracked_entity) AS least",
        "count(*) AS members",
    )
    matched = lookup(learners, groups.filter("members > 1"), match_key, "inner")
    return matched.select("tracked_entity", "least")


def cluster_identities(hub: Hub) -> DataFrame:
    """Transitively cluster learners that share a user id, or a name within the same facility."""
    learners = get_all_learners(hub).selectExpr(
        "tracked_entity",
        "IF(user_id > 0, user_id, NULL) AS user_id",
        "org_unit",
        f"{normalize_name('first_name')} AS first_name",
        f"{normalize_name('last_name')} AS last_name",
    )
    learners = stage(learners, "people")
    components = connected_components(
        stack(_build_edges(learners, key) for key in _IDENTITY_MATCH_KEYS)
    )
    clustered = learners.join(
        components.toDF("tracked_entity", "root"), "tracked_entity", "left"
    ).selectExpr(
        "tracked_entity", "coalesce(root, tracked_entity) AS cluster_id", "user_id"
    )
    cluster_sizes = aggregate_by(
        clustered,
        ["cluster_id"],
        "count(*) AS cluster_size",
        "count(DISTINCT user_id) AS user_ids",
    )
    return lookup(clustered.drop("user_id"), cluster_sizes, ["cluster_id"])
