"""Test SimHash fingerprints, vantage-point tree search and duplicate groups against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hubsync.llm.queries import near_duplicate_groups
from hubsync.llm.simhash import find_near_duplicates
from hubsync.llm.vantage import find_close_pairs, find_spanning_pairs


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(prints: np.ndarray, radius: int) -> list[tuple]:
    within_radius = np.triu(np.bitwise_count(prints[:, None] ^ prints) <= radius, 1)
    return list(map(tuple, np.argwhere(within_radius).tolist()))


def reference_connected_components(n_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def prints() -> np.ndarray:
    """Return random fingerprints with one near neighbour each, plus a dense cluster and a chain."""
    rng = np.random.default_rng(0)

    def make_masks(count: int, max_bits: int, width: int) -> np.ndarray:
        return np.bitwise_or.reduce(
            1 << rng.integers(width, size=(max_bits, count), dtype=np.uint64)
        )

    base = rng.integers(2**64, size=1000, dtype=np.uint64)
    chain = np.bitwise_xor.accumulate(make_masks(60, 2, 64))
    parts = [
        base,
        base ^ make_masks(1000, 2, 64),
        base[0] ^ make_masks(1500, 3, 20),
        chain,
    ]
    return rng.permutation(np.unique(np.concatenate(parts)))


@pytest.fixture(scope="module")
def points(frame, prints):
    rows = (
        {"id": n, "fingerprint": value} for n, value in enumerate(prints.view(np.int64))
    )
    return frame(rows, "id long, fingerprint long")


@pytest.mark.parametrize("radius, shard_points", [(2, 400), (3, 100_000)])
def test_finds_each_close_pair_exactly_once(points, prints, radius, shard_points):
    actual = find_close_pairs(points, radius, shard_points).collect()
    assert sorted(map(tuple, actual)) == brute_force_close_pairs(prints, radius)


def test_spanning_pairs_preserve_components_with_fewer_edges(points, prints):
    spanning_edges = find_spanning_pairs(points, 2, 400).collect()
    all_edges = brute_force_close_pairs(prints, 2)
    assert reference_connected_components(
        len(prints), spanning_edges
    ) == reference_connected_components(len(prints), all_edges)
    assert len(spanning_edges) < len(all_edges) / 2


def test_edge_case_rows(corpus):
    long_text = " ".join(f"W{n % 5003}É" for n in range(150_000))
    texts = [
        None,
        "",
        "\t \n",
        "One",
        "one TWO",
        "a b c d",
        "A\x0bb  c\r\nd ",
        "a\xa0b",
        long_text,
    ]
    duplicate = {"doc_id": 3, "text": "One"}
    actual = (
        find_near_duplicates(corpus(*texts, duplicate, {"doc_id": None}))
        .sort("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == list(
        map(plain_simhash, texts)
    )
    assert [row.component_id for row in actual] == [0, 0, 0, 3, 4, 5, 5, 7, 8]


def test_empty_corpus(corpus):
    assert find_near_duplicates(corpus()).count() == 0


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample_documents):
    docs = sorted(sample_documents, key=lambda doc: doc["doc_id"])
    fingerprints = [plain_simhash(doc["text"]) for doc in docs]
    labels = reference_connected_components(
        len(docs), brute_force_close_pairs(np.array(fingerprints, np.uint64), 2)
    )
    expected = [
        (doc["doc_id"], f"{fingerprint:016x}", docs[root]["doc_id"])
        for doc, fingerprint, root in zip(docs, fingerprints, labels)
    ]
    assert sorted(near_duplicate_groups(spark, sample_dir).collect()) == expected
