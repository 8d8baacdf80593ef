"""Ancestor traversal for parent-child hierarchies of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubsync.session import stage

# The first pass resolves 16 levels, which is enough for most hierarchies.
_DOUBLINGS_PER_PASS = 4


def build_ancestor_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from each ``id`` to build a ``chain`` of distinct ids, itself first.

    ``ending`` is 'top' for a null parent, 'broken' for a parent missing from ``nodes`` and 'cycle'
    for one already in the chain. Each step appends the next ancestor's entire chain (pointer
    doubling), so the number of steps is logarithmic in the depth.
    """
    chains = nodes.selectExpr(
        "id",
        "array(id) AS chain",
        "parent AS next",
        "IF(parent IS NULL, 'top', NULL) AS ending",
    )
    while True:
        for _ in range(_DOUBLINGS_PER_PASS):
            chains = _double_chains(chains)
        chains = stage(chains, "chains")
        if chains.filter("ending IS NULL").isEmpty():
            return chains.drop("next")


def _double_chains(chains: DataFrame) -> DataFrame:
    ancestors = chains.selectExpr("id AS next", "struct(chain, next, ending) AS above")
    ending_expr = """CASE WHEN ending IS NOT NULL THEN ending WHEN above IS NULL THEN 'broken'
        WHEN arrays_overlap(chain, above.chain) THEN 'cycle' ELSE above.ending END"""
    return chains.join(ancestors, "next", "left").selectExpr(
        "id",
        "coalesce(array_union(chain, above.chain), chain) AS chain",
        "above.next",
        f"{ending_expr} AS ending",
    )
