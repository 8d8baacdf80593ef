"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is
logarithmic in component size, the edge count never increases, and a node's neighbours are only
ever aggregated to their minimum, so the algorithm scales to long paths and high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubsync.operators.grouping import aggregate_by
from hubsync.operators.joins import lookup
from hubsync.session import stage


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    Roots and isolated nodes are omitted from the result.
    """
    src_col, dst_col = df.columns
    edges = df.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    edges = stage(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = stage(_large_star(_small_star(edges)), "links")
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by(edges, ["node"], "min(root) AS least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _get_min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup(
        edges, _get_min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root that has no parent itself."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, hangs)")
    degrees = aggregate_by(
        endpoints, ["id"], "bool_or(hangs) AS hangs", "count(*) AS degree"
    )
    return degrees.filter("hangs AND degree > 1").isEmpty()
