"""Test Hamming search on clusters of near-duplicates that no vantage point can split."""

from __future__ import annotations

import numpy as np
import pytest

from hubsync.llm.vantage import find_close_pairs, partition_points


def make_clustered_fingerprints(size: int) -> np.ndarray:
    """Generate distinct fingerprints that differ from a base value by about three bits."""
    bit_flips = np.random.default_rng(0).random((size, 64)) < 0.05
    return np.unique(np.packbits(bit_flips, axis=1).view(np.int64) ^ 0x5DEECE66D)


def points(frame, fingerprints: np.ndarray):
    rows = (
        {"id": i, "fingerprint": value} for i, value in enumerate(fingerprints.tolist())
    )
    return frame(rows, "id long, fingerprint long")


def test_dense_cluster_is_partitioned_into_small_shards(frame):
    fingerprints = make_clustered_fingerprints(30_000)
    partitioned_df = partition_points(
        points(frame, fingerprints), radius=2, shard_points=500
    )
    shard_sizes = [
        row["count"] for row in partitioned_df.groupBy("leaf", "cell").count().collect()
    ]
    assert max(shard_sizes) < 3 * 500
    assert sum(shard_sizes) < 40 * len(fingerprints)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_finds_all_close_pairs_in_dense_cluster(frame, radius):
    fingerprints = make_clustered_fingerprints(2_500)
    is_close = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    actual = find_close_pairs(
        points(frame, fingerprints), radius, shard_points=64
    ).toArrow()
    pairs = sorted(zip(actual["first"].to_pylist(), actual["second"].to_pylist()))
    assert pairs == list(map(tuple, np.argwhere(np.triu(is_close, 1)).tolist()))
