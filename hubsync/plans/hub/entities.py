"""Read learners, the hub entities that represent learning system accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hubsync.functions.keyvalue import ATTRIBUTE_LIST
from hubsync.functions.sql import literal
from hubsync.functions.text import as_integer
from hubsync.operators.grouping import latest
from hubsync.operators.joins import with_membership_flag
from hubsync.settings import Settings
from hubsync.sources.hub import Hub

PROFILE_COLUMNS = (
    "first_name",
    "last_name",
    "gender",
    "position",
    "phase",
    "is_sister",
)

# Sort order for deduplicating a user's entities; the last one is kept.
RECENCY_ORDER = ("updated_at", "tracked_entity")


def get_all_learners(hub: Hub) -> DataFrame:
    """Return non-deleted learner entities with one column per configured attribute.

    ``org_unit`` is where the entity was registered; ``owner_org_unit`` reflects any later
    transfer. ``user_id`` is null unless the attribute is an integer.
    """
    predicate = f"tracked_entity_type = {literal(hub.settings.learner_type)} AND deleted IS NOT TRUE"
    df = hub.entities.filter(predicate).selectExpr(
        "tracked_entity",
        "org_unit",
        "coalesce(try_element_at(program_owners, -1).org_unit, org_unit) AS owner_org_unit",
        "created_at",
        "updated_at",
        "inactive",
        *ATTRIBUTE_LIST.to_columns(hub.settings.attributes),
    )
    return df.withColumn("user_id", expr(as_integer("user_id")))


def get_linked_learners(hub: Hub) -> DataFrame:
    """Return learners with a positive user id."""
    return get_all_learners(hub).filter("user_id > 0")


def get_latest_learners(hub: Hub, *columns: str) -> DataFrame:
    """Return the latest entity for each user, including the requested ``columns``."""
    learners = get_linked_learners(hub).selectExpr("user_id", *RECENCY_ORDER, *columns)
    return latest(learners, ["user_id"], RECENCY_ORDER)


def with_latest_flag(learners: DataFrame) -> DataFrame:
    """Add ``is_latest`` to flag each user's latest linked learner. Scans the input twice."""
    latest_df = latest(
        learners.select("user_id", *RECENCY_ORDER), ["user_id"], RECENCY_ORDER
    )
    return with_membership_flag(learners, latest_df, ["tracked_entity"], "is_latest")


def user_id_attribute_expr(settings: Settings) -> str:
    """Return SQL that parses the user id in ``attributes`` as an integer, or null on failure."""
    return as_integer(ATTRIBUTE_LIST.last(literal(settings.attributes["user_id"])))
