"""Test polynomial fingerprints and exact duplicate groups against pure-Python references."""

from __future__ import annotations

import duckdb

from hubsync.llm.exact_dedup import (
    HASH_BASES,
    PRIME,
    find_exact_duplicates,
    fingerprint_chunks,
    join_original_chunks,
)
from hubsync.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.support import options


def expected_groups(texts: list) -> list[tuple]:
    texts = [text or "" for text in texts]
    keep_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    return [
        (n, keep_ids[t], texts.count(t), n == keep_ids[t]) for n, t in enumerate(texts)
    ]


def test_fingerprint_is_independent_of_chunk_boundaries(frame):
    data = bytes(range(256)) * 9
    rows = [
        {"doc_id": size, "offset": start, "chunk": data[start : start + size]}
        for size in (7, 256, 1000, len(data))
        for start in range(0, len(data), size)
    ]
    chunks = frame(rows[::-1], "doc_id long, offset long, chunk binary")
    actual = fingerprint_chunks(chunks).collect()
    hashes = (
        sum(b * pow(x, n, PRIME) for n, b in enumerate(data)) % PRIME
        for x in HASH_BASES
    )
    assert [row.fingerprint for row in actual] == [(len(data), *hashes)] * 4


def test_resolves_fingerprint_collisions(corpus):
    # With a hash base of 1, all permutations of the same characters collide.
    texts = ["xxabc", "xxacb", "xxabc", "xxacb", "xxcba", "other", "xxacb"]
    actual = find_exact_duplicates(corpus(*texts), chunk_bytes=2, points=[1]).collect()
    assert sorted(actual) == expected_groups(texts)


def test_skewed_group_is_distributed_across_partitions(spark):
    group_exprs = (
        "0L AS keep_id",
        "40000L AS group_size",
        "0 AS offset",
        "binary('same') AS chunk",
    )
    chunks = spark.range(40_000).selectExpr("id AS doc_id", *group_exprs)
    with options(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = join_original_chunks(chunks).selectExpr(
            "spark_partition_id() AS task"
        )
        row_counts = [
            count for _, count in partition_ids.groupBy("task").count().collect()
        ]
    assert sum(row_counts) == 39_999 and max(row_counts) < 10_000


def test_detects_collisions_in_every_salt_bucket(corpus, monkeypatch):
    monkeypatch.setattr("hubsync.llm.exact_dedup.COPIES_PER_SALT", 3)
    texts = ["abc" if i % 3 else "acb" for i in range(60)]
    actual = find_exact_duplicates(corpus(*texts), chunk_bytes=2, points=[1]).collect()
    assert sorted(actual) == expected_groups(texts)


def test_edge_case_rows(corpus):
    long_text = "é long text " * 200_000
    texts = [
        None,
        "",
        "\0",
        "a",
        "A",
        "a ",
        "a",
        long_text,
        long_text[:-1] + "!",
        long_text,
    ]
    docs = corpus(
        *texts, {"doc_id": 3, "text": "a"}, {"doc_id": 4}, {"doc_id": None, "text": "a"}
    )
    assert sorted(find_exact_duplicates(docs).collect()) == expected_groups(texts)


def test_empty_corpus(corpus):
    assert find_exact_duplicates(corpus()).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(exact_duplicate_groups(spark, sample_dir).collect()) == sorted(
        expected
    )
