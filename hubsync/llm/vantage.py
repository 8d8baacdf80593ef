"""Exact Hamming-distance search over 64-bit fingerprints using vantage-point trees.

Each node splits points by their distance to a vantage point. By the triangle inequality, this
distance differs by at most ``radius`` for two points within ``radius`` of each other, so either
both are beyond the threshold or both are within threshold + radius. Points in the overlap are
replicated to the inner branch, which avoids comparing pairs across branches. The top of the tree
partitions the points into overlapping shards, and each shard builds its subtree in a single task.

Each point carries a bitmask (``guests``) of the depths at which it is a replica. If both points of
a pair are replicas at the same depth, only the outer branch reports it, which prevents duplicates.

In a large cluster of near-duplicates, most points fall in the overlap for any vantage point. Such a
leaf is hash-partitioned on its bits instead. With the bits divided into blocks, two close points
match on all but at most ``radius`` blocks, so they share a shard for some choice of excluded blocks
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hubsync.llm.workers import prepare_workers, splitmix64

SHARD_POINTS = 20_000
# The top of the tree is fitted on a sample, which affects shard balance but not the result. Once
# the sample reaches MAX_SAMPLE, shards grow in size rather than in number.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 500_000

_LEAF_POINTS = 256
_MAX_DEPTH = 62
_CANDIDATES = 8
_BLOCK_PAIRS = 2**21
# Maximum fraction of candidate pairs that may remain after a split. The limit is stricter at the
# top of the tree, where replicas also have to be shuffled.
_TOP_MAX_PAIR_RATIO = 0.8
_MAX_PAIR_RATIO = 0.95

_SHARD_COLUMNS = ["leaf", "cell", "id", "fingerprint", "guests"]

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _Node:
    vantage: np.uint64
    threshold: int
    inner: _Node | _Leaf
    outer: _Node | _Leaf


@dataclass(frozen=True)
class _Leaf:
    """A leaf that, for each mask, hash-partitions points into ``cells`` shards by masked bits."""

    masks: tuple[np.uint64, ...] = (np.uint64(0),)
    cells: int = 1


def find_close_pairs(
    points: DataFrame, radius: int, shard_points: int = SHARD_POINTS
) -> DataFrame:
    """Return all ID pairs (``first`` < ``second``) within Hamming distance ``radius``.

    ``points`` must have unique ``id`` and unique ``fingerprint`` values. It is read three times.
    """
    return _search_shards(
        points, radius, shard_points, lambda pairs, _: pairs
    ).distinct()


def find_spanning_pairs(
    points: DataFrame, radius: int, shard_points: int = SHARD_POINTS
) -> DataFrame:
    """Return edges that form the same connected components as ``find_close_pairs``.

    Each shard emits at most one edge per point.
    """
    return _search_shards(points, radius, shard_points, _spanning_forest)


def partition_points(
    points: DataFrame, radius: int, shard_points: int = SHARD_POINTS
) -> DataFrame:
    """Assign points to shards keyed by ``leaf`` and ``cell`` so every close pair shares a shard."""
    prepare_workers(points.sparkSession)
    fraction = min(SAMPLE_PER_SHARD / shard_points, MAX_SAMPLE / max(points.count(), 1))
    sample_df = points.filter(
        f"pmod(xxhash64(fingerprint), {2**40}) < {int(fraction * 2**40)}"
    )
    sample = np.sort(
        np.array(sample_df.select("fingerprint").collect(), np.int64).ravel()
    )
    broadcast_tree = points.sparkSession.sparkContext.broadcast(
        _fit_tree(sample.view(np.uint64), radius)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            for leaf, cells, indices, replica_bits in _route_to_leaves(
                broadcast_tree.value, fingerprints, radius
            ):
                columns = [
                    np.full(len(indices), leaf),
                    cells,
                    *batch.take(indices).columns,
                    replica_bits,
                ]
                yield pa.record_batch(columns, _SHARD_COLUMNS)

    schema = ", ".join(f"{column} long" for column in _SHARD_COLUMNS)
    return points.selectExpr("CAST(id AS long)", "fingerprint").mapInArrow(
        assign_shards, schema
    )


def _search_shards(
    points: DataFrame,
    radius: int,
    shard_points: int,
    postprocess: Callable[[PairBatches, int], PairBatches],
) -> DataFrame:
    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, _, ids, fingerprints, replica_bits = map(
            np.array, pa.Table.from_batches(batches).sort_by("id")
        )
        pairs = _find_shard_pairs(
            fingerprints.view(np.uint64),
            replica_bits,
            radius,
            int(leaf[0]).bit_length() - 1,
        )
        for first, second in postprocess(pairs, len(ids)):
            yield pa.record_batch([ids[first], ids[second]], ["first", "second"])

    shards = partition_points(points, radius, shard_points).groupBy("leaf", "cell")
    return shards.applyInArrow(search_shard, "first long, second long")


def _fit_tree(sample: np.ndarray, radius: int, depth: int = 0) -> _Node | _Leaf:
    split = len(sample) > SAMPLE_PER_SHARD and _find_best_split(
        sample, radius, depth, _TOP_MAX_PAIR_RATIO
    )
    if not split:
        return _fit_leaf(sample, radius)
    branches = (
        _fit_tree(sample[mask], radius, depth + 1)
        for mask in _compute_split_masks(sample, *split, radius)
    )
    return _Node(*split, *branches)


def _fit_leaf(sample: np.ndarray, radius: int) -> _Leaf:
    """Add bit blocks until each masked key fits in a shard or replication outweighs the gain."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    bits = np.array(
        sorted(bits, key=lambda b: abs(2 * np.count_nonzero(sample & b) - len(sample)))
    )
    leaf, n_cells = _Leaf(), -(-len(sample) // SAMPLE_PER_SHARD)
    for n_blocks in range(radius + 1, 65):
        max_key_counts = (
            np.unique_counts(sample & mask).counts.max() for mask in leaf.masks
        )
        if comb(n_blocks, radius) >= n_cells or max(max_key_counts) <= SAMPLE_PER_SHARD:
            break
        blocks = [bits[offset::n_blocks].sum() for offset in range(n_blocks)]
        leaf = _Leaf(tuple(map(sum, combinations(blocks, n_blocks - radius))), n_cells)
    return leaf


def _find_best_split(
    fingerprints: np.ndarray,
    radius: int,
    depth: int,
    max_pair_ratio: float = _MAX_PAIR_RATIO,
) -> tuple[np.uint64, int] | None:
    """Return the vantage point and threshold that minimize the remaining candidate pairs.

    Return None at the maximum depth or if no split prunes enough pairs.
    """
    candidates = fingerprints[:: len(fingerprints) // _CANDIDATES]
    distances = np.bitwise_count(candidates[:, None] ^ fingerprints)
    n_within = np.cumsum(
        [np.bincount(row, minlength=65 + radius) for row in distances], axis=1
    )
    pair_ratios = (n_within[:, radius:] / len(fingerprints)) ** 2 + (
        1 - n_within[:, :65] / len(fingerprints)
    ) ** 2
    if depth == _MAX_DEPTH or pair_ratios.min() > max_pair_ratio:
        return None
    best_index, threshold = divmod(int(pair_ratios.argmin()), 65)
    return candidates[best_index], threshold


def _compute_split_masks(
    fingerprints: np.ndarray, vantage: np.uint64, threshold: int, radius: int
) -> list[np.ndarray]:
    distances = np.bitwise_count(fingerprints ^ vantage)
    return [distances <= threshold + radius, distances > threshold]


def _route_to_leaves(
    root: _Node | _Leaf, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple]:
    """Yield the path, cells, point indices and replica bits for each leaf and mask.

    The path is encoded as a leading 1 bit followed by one bit per branch taken.
    """
    stack = [
        (root, 1, np.arange(len(fingerprints)), np.zeros(len(fingerprints), np.int64))
    ]
    while stack:
        node, path, indices, replica_bits = stack.pop()
        if isinstance(node, _Leaf):
            for mask_index, mask in enumerate(node.masks):
                cells = (splitmix64(fingerprints[indices] & mask) % node.cells).astype(
                    np.int64
                )
                yield path, mask_index * node.cells + cells, indices, replica_bits
            continue
        inner, outer = _compute_split_masks(
            fingerprints[indices], node.vantage, node.threshold, radius
        )
        if inner.any():
            inner_replica_bits = replica_bits | outer << np.int64(path.bit_length() - 1)
            stack.append(
                (node.inner, 2 * path, indices[inner], inner_replica_bits[inner])
            )
        if outer.any():
            stack.append(
                (node.outer, 2 * path + 1, indices[outer], replica_bits[outer])
            )


def _find_shard_pairs(
    fingerprints: np.ndarray, replica_bits: np.ndarray, radius: int, depth: int
) -> PairBatches:
    """Yield a shard's close pairs as indices, smaller index first, in batches of bounded size."""
    stack = [(depth, np.arange(len(fingerprints)), replica_bits)]
    while stack:
        depth, indices, replica_bits = stack.pop()
        subset = fingerprints[indices]
        if split := len(subset) > _LEAF_POINTS and _find_best_split(
            subset, radius, depth
        ):
            inner, outer = _compute_split_masks(subset, *split, radius)
            stack.append(
                (
                    depth + 1,
                    indices[inner],
                    (replica_bits | outer << np.int64(depth))[inner],
                )
            )
            stack.append((depth + 1, indices[outer], replica_bits[outer]))
            continue
        step = max(1, _BLOCK_PAIRS // len(subset))
        for start in range(0, len(subset), step):
            is_close = (
                np.bitwise_count(subset[start : start + step, None] ^ subset[start:])
                <= radius
            )
            first, second = (
                pos + start
                for pos in divmod(np.flatnonzero(is_close), len(subset) - start)
            )
            should_emit = (first < second) & (
                replica_bits[first] & replica_bits[second] == 0
            )
            if should_emit.any():
                yield indices[first[should_emit]], indices[second[should_emit]]


def _spanning_forest(pairs: PairBatches, size: int) -> PairBatches:
    """Use union-find to link each non-root index to the smallest index in its component."""
    parents = np.arange(size)

    def find_roots(indices: np.ndarray) -> np.ndarray:
        while ((grandparents := parents[parents[indices]]) != parents[indices]).any():
            parents[indices] = grandparents
        return grandparents

    for first, second in pairs:
        while len(first):
            first, second = np.sort([find_roots(first), find_roots(second)], axis=0)
            first, second = first[first < second], second[first < second]
            np.minimum.at(parents, second, first)
    non_roots = np.flatnonzero(parents != np.arange(size))
    yield find_roots(non_roots), non_roots
