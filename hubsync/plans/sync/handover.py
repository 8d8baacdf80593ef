"""Transfer entity ownership for learners who moved to another facility.

The sync skips a user whose entity is owned by another org unit, because an import can't transfer
it. After the transfer, these users and all their course enrollments are synced again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubsync.operators.grouping import aggregate_by
from hubsync.operators.joins import lookup
from hubsync.plans.hub.events import course_events
from hubsync.plans.hub.store import HubStore
from hubsync.plans.sync.courses import triage_course_enrollments
from hubsync.plans.sync.records import filter_accepted
from hubsync.plans.sync.users import triage_users
from hubsync.session import stage
from hubsync.sinks.tables import Table
from hubsync.sources.exports import TableSource
from hubsync.sources.hub import ENTITIES, Hub


def transfer_ownership(
    snapshots: TableSource, store: HubStore, report: Table
) -> DataFrame:
    """Transfer moved users' entities to their new org units in one commit; return a per-user report.

    No other field changes, so each entity remains its user's latest and the transfer is idempotent.
    ``released_enrollments`` counts the course enrollments that the sync now accepts. Of these,
    ``filed_elsewhere`` have an event only at another org unit, so the sync would duplicate them.
    """
    hub = store.hub()
    moved_users = triage_users(snapshots("users"), hub).filter("reason = 'moved'")
    owner_exprs = ("hub.owner_org_unit AS from_org_unit", "org_unit AS new_owner")
    moved_users = stage(
        moved_users.selectExpr("user_id", "tracked_entity", *owner_exprs), "moved"
    )
    if not moved_users.isEmpty():
        new_owner = "named_struct('org_unit', new_owner)"
        transferred = hub.entities.join(moved_users, "tracked_entity").selectExpr(
            *hub.entities.drop("program_owners").columns,
            f"array_append(coalesce(program_owners, array()), {new_owner}) AS program_owners",
        )
        store.commit(ENTITIES, transferred)

    updated_hub = store.hub()
    stored = moved_users.join(updated_hub.entities, "tracked_entity")
    report_rows = stored.join(
        _count_unblocked_enrollments(snapshots, updated_hub, moved_users),
        "user_id",
        "left",
    ).selectExpr(
        "user_id",
        "tracked_entity",
        "from_org_unit",
        "element_at(program_owners, -1).org_unit AS to_org_unit",
        "size(program_owners) AS owner_count",
        "coalesce(released, 0) AS released_enrollments",
        "coalesce(elsewhere, 0) AS filed_elsewhere",
    )
    return report.replace(report_rows)


def _count_unblocked_enrollments(
    snapshots: TableSource, hub: Hub, moved_users: DataFrame
) -> DataFrame:
    """Count each moved user's accepted enrollments, and those recorded only at another org unit.

    An unmatched event for the same user and course must belong to another org unit.
    """
    users = triage_users(snapshots("users"), hub).join(
        moved_users, "user_id", "left_semi"
    )
    join_keys = ["user_id", "course_id"]
    event_flags = aggregate_by(
        course_events(hub), join_keys, "count(org_unit) > 0 AS is_filed"
    )
    return aggregate_by(
        lookup(
            filter_accepted(triage_course_enrollments(snapshots, users, hub)),
            event_flags,
            join_keys,
        ),
        ["user_id"],
        "count(*) AS released",
        "count_if(hub.event IS NULL AND is_filed) AS elsewhere",
    )
