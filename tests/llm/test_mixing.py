"""Test source targets against iterative reallocation, and the distribution of quota splits."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from hubsync.llm.mixing import (
    MixConfig,
    compute_document_sizes,
    mix_documents,
    plan_mix,
    compute_source_targets,
    split_quotas,
)
from hubsync.llm.queries import source_mix


def reference_capped_shares(sizes: dict) -> dict:
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle((3, 1, 2))))
    targets = {}
    remaining_budget = 1.5 * sum(sizes.values())
    while True:
        budget_per_weight = remaining_budget / sum(weights.values())
        shares = {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        capped = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped:
            return targets | shares
        for source in capped:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_quota_splits_are_exact_and_hypergeometric(frame):
    quotas = [12_000, 7_999, 3_999, 1]
    n_shards = 600
    shard_size = 40
    rows = [
        {"number": source_id, "quota": quota} for source_id, quota in enumerate(quotas)
    ]
    actual = sorted(
        split_quotas(
            frame(rows, "number int, quota long"), shard_size, seed=1
        ).collect()
    )
    counts = np.zeros((n_shards, len(quotas)), int)
    for row in actual:
        assert row.first == counts[:, row.number].sum()
        counts[row.shard, row.number] = row.blocks
    assert counts.sum(axis=0).tolist() == quotas
    assert set(counts.sum(axis=1)) == {shard_size - 1, shard_size}
    shares = np.array(quotas[:3]) / sum(quotas)
    assert counts[:, :3].var(axis=0) == pytest.approx(
        shard_size * shares * (1 - shares), rel=0.2
    )


def test_hierarchical_quota_splits_are_exact_and_hypergeometric(frame):
    # The source IDs span multiple groups at each of the three hierarchy levels.
    quotas = {i * 700: 200 + 40 * i for i in range(16)}
    rows = [
        {"number": source_id, "quota": quota} for source_id, quota in quotas.items()
    ]
    counts = np.zeros((32, len(quotas)), int)
    for row in sorted(
        split_quotas(frame(rows, "number int, quota long"), 250, seed=1).collect()
    ):
        assert row.first == counts[:, row.number // 700].sum()
        counts[row.shard, row.number // 700] = row.blocks
    assert counts.sum(axis=0).tolist() == list(quotas.values())
    assert set(counts.sum(axis=1)) == {250}
    for table in (counts, np.add.reduceat(counts, [0, 6, 12], axis=1)):
        dof = 31 * (table.shape[1] - 1)
        chi_square = ((table - table.mean(axis=0)) ** 2 / table.mean(axis=0)).sum()
        assert chi_square == pytest.approx(dof, abs=3 * (2 * dof) ** 0.5)


def test_plan_meets_targets_for_20000_sources(spark):
    sizes = spark.range(40_000).selectExpr(
        "id AS doc_id", "string(id % 20000) AS source", "1 + id % 7 AS size"
    )
    targets = compute_source_targets(sizes)
    target_rows = {row.source: row for row in targets.collect()}
    expected = reference_capped_shares(
        {source: row.source_size for source, row in target_rows.items()}
    )
    assert {source: row.target for source, row in target_rows.items()} == pytest.approx(
        expected
    )
    plan = plan_mix(sizes, targets, MixConfig(shard_blocks=5000)).collect()
    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[str(row.doc_id % 20_000)] += row.size
    assert all(
        abs(sampled_sizes[source] - target) <= 3.5
        for source, target in expected.items()
    )
    assert len({(row.shard, row.position) for row in plan}) == len(plan)


def test_plan_has_unique_samples_and_is_independent_of_partitioning(corpus):
    sources = ["a", "a", "a", "B", "é", None]
    docs = corpus(
        *({"source": sources[n % 6], "text": "w " * (n % 11)} for n in range(300))
    )
    config = MixConfig(block_documents=3, shard_blocks=20)
    sizes = compute_document_sizes(docs)
    targets = compute_source_targets(sizes, config)
    target_rows = {row.source: row for row in targets.collect()}
    expected = reference_capped_shares(
        {source: row.source_size for source, row in target_rows.items()}
    )
    assert {source: row.target for source, row in target_rows.items()} == pytest.approx(
        expected
    )

    plan = sorted(plan_mix(sizes, targets, config).collect())
    assert plan == sorted(plan_mix(sizes.repartition(3), targets, config).collect())
    assert len({(row.doc_id, row["pass"]) for row in plan}) == len(plan)
    shard_sizes = Counter(row.shard for row in plan)
    positions = [
        (shard, n)
        for shard in range(len(shard_sizes))
        for n in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.position) for row in plan) == positions
    assert max(shard_sizes.values()) <= 60
    for source, target_row in target_rows.items():
        sampled_size = sum(
            row.size for row in plan if sources[row.doc_id % 6] == source
        )
        assert abs(sampled_size - target_row.target) <= 5


def test_edge_case_rows(corpus):
    duplicate = {"doc_id": 8, "source": "up", "text": "x y"}
    docs = corpus(
        {"source": None, "text": "word " * 500_000},
        {"source": "blank", "text": None},
        {"source": "unweighted", "text": "left out"},
        {"source": "up", "text": "no id", "doc_id": None},
        duplicate,
        duplicate,
    )
    mixed_df = mix_documents(
        docs, MixConfig({None: 1, "up": 1, "blank": 1}, volume=1, max_passes=3)
    )
    assert mixed_df.columns == [
        *docs.drop("shard").columns,
        "shard",
        "position",
        "places",
    ]
    assert Counter(row.doc_id for row in mixed_df.collect()) == {0: 1, 8: 3}


def test_empty_corpus(corpus):
    assert mix_documents(corpus()).count() == 0


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample_documents):
    sizes = {
        doc["doc_id"]: len(doc["text"].encode().split()) for doc in sample_documents
    }
    actual = source_mix(spark, sample_dir).collect()
    by_source = defaultdict(list)
    assert sorted(row[:2] for row in actual) == sorted(sizes.items())
    for row in actual:
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[row.source].append(row)
    totals = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_capped_shares(totals).items():
        rows = by_source[source]
        assert all(row[2:4] == (totals[source], pytest.approx(target)) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


@pytest.mark.parametrize(
    "settings",
    [
        {"weights": ()},
        {"weights": {"a": 0}},
        {"weights": {"a": 2, "b": -1}},
        {"volume": float("nan")},
        {"block_documents": 0},
    ],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
