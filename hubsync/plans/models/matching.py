"""Record linkage between hub entities and learning accounts, without using the entity's user id.

A classifier trained on already linked entities scores candidate pairs on names, profile and
creation time. Candidates come from blocking. Accounts are grouped by name and profile, both per org
unit and globally. Each group whose first and last names match the entity's, allowing a one-letter
typo in each, contributes the nearest accounts created before and after the entity, both within the
entity's org units and globally. If either side is missing one name, the other is matched the same
way, within the entity's org units only. To cover larger name changes, each smaller subset of the
blocking keys also contributes the latest account created before the entity. Candidates per entity
therefore scale with the number of matching groups, not with group size or facility size.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations, permutations

from pyspark.sql import DataFrame

from hubsync.functions.sql import all_not_null, recode
from hubsync.functions.text import normalize_name
from hubsync.functions.times import as_timestamp
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.operators.intervals import asof_join
from hubsync.plans.extract import snapshots
from hubsync.plans.hub.entities import get_all_learners
from hubsync.plans.models.classifier import fit_classifier, with_probability
from hubsync.session import run_concurrently, stage
from hubsync.settings import Settings
from hubsync.sources.exports import TableSource
from hubsync.sources.hub import Hub

MIN_CONFIDENCE = 0.2

_NAME_COLUMNS = ("first_name", "last_name")
_BLOCKING_COLUMNS = (*_NAME_COLUMNS, "unit")
_PROFILE_COLUMNS = ("gender", "position")
_GROUP_HASH_EXPR = f"xxhash64(spelling, place, {', '.join(_PROFILE_COLUMNS)}) AS group"
_NORMALIZED_NAME_EXPRS = [f"{normalize_name(name)} AS {name}" for name in _NAME_COLUMNS]
_MATCH_FIELDS_EXPR = "struct(first_name, last_name, gender, position, units, made)"


def _name_similarity_expr(*columns: str) -> str:
    """Build a similarity score from the first column set on both sides, so nulls aren't penalized."""
    pairs = ((f"entity.{column}", f"account.{column}") for column in columns)
    scores = (
        f"1 - levenshtein({a}, {b}) / greatest(length({a}), length({b}))"
        for a, b in pairs
    )
    return f"round(coalesce({', '.join(scores)}, 0), 1)"


FEATURES = {
    "first_name_likeness": _name_similarity_expr("first_name", "last_name"),
    "last_name_likeness": _name_similarity_expr("last_name", "first_name"),
    "same_unit": "int(arrays_overlap(entity.units, account.units))",
    "same_gender": "int(entity.gender <=> account.gender)",
    "same_position": "int(entity.position <=> account.position)",
    "account_is_older": "int(account.made <= entity.made)",
    "closeness_in_time": "round(1 / (1 + log1p(abs(entity.made - account.made) / 86400)), 1)",
}


def _prepare_accounts(learning: TableSource, settings: Settings) -> DataFrame:
    """Return accounts with their cohorts' org units, including deleted ones, as entities persist."""
    users = snapshots.users(learning, include_deleted=True)
    group_exprs = [
        "user_id AS candidate",
        *_NORMALIZED_NAME_EXPRS,
        f"{recode('gender', settings.gender_codes, settings.unknown_gender)} AS gender",
        f"{recode('position', settings.position_codes)} AS position",
        "unix_seconds(time_created) AS made",
    ]
    return aggregate_by(users, group_exprs, "collect_set(org_unit) AS units")


def _prepare_entities(hub: Hub, cut_off: date) -> DataFrame:
    created = as_timestamp("created_at")
    updated = as_timestamp("updated_at")
    return get_all_learners(hub).selectExpr(
        "tracked_entity",
        "IF(user_id > 0, user_id, NULL) AS stated_user_id",
        f"(user_id > 0 AND {created} < TIMESTAMP '{cut_off} 00:00:00Z') IS TRUE AS teaches",
        *_NORMALIZED_NAME_EXPRS,
        "gender",
        "position",
        f"coalesce(unix_seconds(coalesce({created}, {updated})), 0) AS made",
        "array_distinct(array(org_unit, owner_org_unit)) AS units",
    )


def _block_by_key_subsets(df: DataFrame, id_column: str) -> DataFrame:
    """Emit a blocking key per person for each blocking column, pair, and pair plus profile."""
    singles, pairs = (list(combinations(_BLOCKING_COLUMNS, size)) for size in (1, 2))
    subsets = [(keys, ()) for keys in singles + pairs] + [
        (pair, _PROFILE_COLUMNS) for pair in pairs
    ]
    hashes = ", ".join(
        f"IF({all_not_null(keys)}, xxhash64({index}, {', '.join(keys + profile)}), NULL)"
        for index, (keys, profile) in enumerate(subsets)
    )
    return df.selectExpr(
        id_column, "made", f"explode(array({hashes})) AS clues"
    ).dropna()


def _block_by_name_group(df: DataFrame, id_column: str) -> DataFrame:
    """Emit two rows per person and ``group``, one with negated time for a forward as-of join."""
    with_direction = df.selectExpr("*", "explode(array(1L, -1L)) AS way")
    return with_direction.selectExpr(
        id_column, "made * way AS made", "xxhash64(way, group) AS clues"
    )


def _block_by_name_and_unit(df: DataFrame, partner: str) -> DataFrame:
    """Emit a row per person, name key (``spelling``) and location key (``place``).

    Full names are blocked per org unit and globally. A single name, with the other left blank, is
    blocked within a ``scope``: an org unit plus the side of the pair that lacks the other name.
    """
    location_keys = "transform(array_union(units, array(NULL)), unit -> xxhash64(unit))"
    full_names = df.filter(all_not_null(_NAME_COLUMNS))
    blocks = [
        full_names.selectExpr("*", f"explode({location_keys}) AS place", "0L AS scope")
    ]
    for name, other in permutations(_NAME_COLUMNS):
        sides = f"IF({other} IS NULL, array('entity', 'account'), array('{partner}'))"
        rows = df.dropna(subset=name).selectExpr("*", f"explode({sides}) AS lacks")
        scoped = rows.selectExpr(
            f"* EXCEPT ({other}, lacks)",
            f"'' AS {other}",
            f"explode(transform(units, unit -> xxhash64(unit, '{other}', lacks))) AS scope",
        )
        blocks.append(scoped.selectExpr("*", "scope AS place"))
    return stack(blocks).selectExpr(
        "*", "xxhash64(scope, first_name, last_name) AS spelling"
    )


def _hash_name_deletion_variants(df: DataFrame, label: str) -> DataFrame:
    """Hash each ``label``'s first and last name together, with up to one letter deleted from each."""
    names = df.select(label, "scope", *_NAME_COLUMNS).distinct()
    for name in _NAME_COLUMNS:
        deletion_hash = f"at -> xxhash64(left({name}, at) || substring({name}, at + 2))"
        hashes = (
            f"array_distinct(transform(sequence(0, length({name})), {deletion_hash}))"
        )
        names = names.selectExpr("*", f"explode({hashes}) AS short_{name}")
    key = "xxhash64(scope, short_first_name, short_last_name) AS shortened"
    return names.selectExpr(label, key)


def _join_without_broadcast(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join with a sort-merge hint so that neither side is broadcast.

    Spark estimates the size of exploded name variants from their small source files, and would
    collect them on the driver even though there are dozens per person.
    """
    return left.join(right.hint("merge"), list(keys))


def _build_candidate_pairs(entities: DataFrame, accounts: DataFrame) -> DataFrame:
    entity_units, account_units = (
        df.selectExpr("*", "explode_outer(units) AS unit")
        for df in (entities, accounts)
    )
    entity_blocks = _block_by_name_and_unit(entities, partner="account")
    account_blocks = _block_by_name_and_unit(accounts, partner="entity").selectExpr(
        "*", _GROUP_HASH_EXPR
    )
    account_blocks = account_blocks.withColumnRenamed("spelling", "offered")
    entity_variants = _hash_name_deletion_variants(entity_blocks, "spelling")
    account_variants = _hash_name_deletion_variants(account_blocks, "offered")
    similar_names = (
        _join_without_broadcast(entity_variants, account_variants, "shortened")
        .select("spelling", "offered")
        .distinct()
    )
    groups = account_blocks.select("offered", "place", "group").distinct()
    name_matches = _join_without_broadcast(
        _join_without_broadcast(entity_blocks, similar_names, "spelling"),
        groups,
        "offered",
        "place",
    )
    name_matches = stage(
        name_matches.select("tracked_entity", "made", "group"), "namesakes"
    )
    candidates = asof_join(
        stack(
            [
                _block_by_key_subsets(entity_units, "tracked_entity"),
                _block_by_name_group(name_matches, "tracked_entity"),
            ]
        ),
        stack(
            [
                _block_by_key_subsets(account_units, "candidate"),
                _block_by_name_group(account_blocks, "candidate"),
            ]
        ),
        key="clues",
        time="made",
        value="candidate",
    )
    entity_fields = entities.selectExpr(
        "tracked_entity", "stated_user_id", "teaches", f"{_MATCH_FIELDS_EXPR} AS entity"
    )
    pairs = candidates.select("tracked_entity", "candidate").distinct()
    pairs = _join_without_broadcast(pairs, entity_fields, "tracked_entity")
    pairs = _join_without_broadcast(
        pairs,
        accounts.selectExpr("candidate", f"{_MATCH_FIELDS_EXPR} AS account"),
        "candidate",
    )
    return pairs.selectExpr(
        "tracked_entity",
        "candidate",
        "teaches",
        "teaches AND candidate = stated_user_id AS is_match",
        "abs(entity.made - account.made) AS seconds_apart",
        *(f"{feature} AS {name}" for name, feature in FEATURES.items()),
    )


def propose_user_matches(learning: TableSource, hub: Hub, cut_off: date) -> DataFrame:
    """Train on linked entities created before ``cut_off`` and propose a user for each of the rest.

    When several candidates are likely matches, the confidence is split between them.
    """
    entities, accounts = run_concurrently(
        hub.entities.sparkSession,
        [
            lambda: stage(_prepare_entities(hub, cut_off), "entities"),
            lambda: stage(_prepare_accounts(learning, hub.settings), "accounts"),
        ],
    )
    pairs = stage(_build_candidate_pairs(entities, accounts), "candidates")
    model = fit_classifier(
        pairs.filter("teaches"), list(FEATURES), "is_match", penalty=0.1, slots=2**10
    )
    scored = with_probability(model, pairs.filter("NOT teaches"))
    best_matches = aggregate_by(
        scored.filter(f"probability >= {MIN_CONFIDENCE}"),
        ["tracked_entity"],
        "max(struct(probability, -seconds_apart, candidate)).candidate AS proposed_user_id",
        "max(probability) / greatest(sum(probability), 1) AS confidence",
    )
    entities_to_match = entities.filter("NOT teaches").select(
        "tracked_entity", "stated_user_id"
    )
    return entities_to_match.join(best_matches, "tracked_entity", "left")


def evaluate_matches(proposals: DataFrame, accounts: DataFrame) -> dict:
    """Compute match accuracy over the entities whose stated user id exists."""
    known_ids = accounts.selectExpr("id AS stated_user_id")
    metrics = proposals.join(known_ids, "stated_user_id", "left_semi").selectExpr(
        "count(*) AS checked",
        "avg(int(proposed_user_id <=> stated_user_id)) AS share_right",
    )
    return metrics.first().asDict()
