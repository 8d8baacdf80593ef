"""Test the helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa

from hubsync.llm import corpus as documents
from hubsync.llm.scans import prefix_scan
from hubsync.llm.workers import to_binary_array, flatten_bytes, slice_by_bytes
from tests.support import options


def test_slice_by_bytes_does_not_split_values():
    values = pa.array([b"skipped", b"", b"abc", b"x" * 50, b"", b"de", b"f"]).slice(1)
    slices = list(slice_by_bytes(values, 4))
    assert len(slices) > 1
    assert (
        pa.concat_arrays([to_binary_array(*flatten_bytes(part)) for part in slices])
        == values
    )


def test_prefix_scan_accumulates_across_range_partitions(spark, frame):
    rows = [{"g": None if n % 10 else "small", "at": n, "n": n % 7} for n in range(300)]
    rows = [row | {"mark": row["at"] if row["at"] % 97 == 5 else None} for row in rows]
    df = frame(rows, "g string, at int, n int, mark int")
    with options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = prefix_scan(df, ["g"], ["at"], sums=["n"], maxima=["mark"]).collect()
    assert len(actual) == len(rows)
    for row in actual:
        preceding = [
            other for other in rows if other["g"] == row.g and other["at"] < row.at
        ]
        assert row.n_before == sum(other["n"] for other in preceding)
        assert row.mark_before == max(
            filter(None, (o["mark"] for o in preceding)), default=None
        )


def test_exclude_documents_returns_same_rows_with_and_without_broadcast(
    corpus, monkeypatch
):
    docs = corpus("a", "b", "c")
    for threshold, join_strategy in (
        (10, "BroadcastHashJoin"),
        (0, "ShuffledHashJoin"),
    ):
        monkeypatch.setattr(documents, "MAX_BROADCAST_IDS", threshold)
        remaining_df = documents.exclude_documents(docs, docs.filter("text = 'b'"))
        assert (
            join_strategy
            in remaining_df._jdf.queryExecution().executedPlan().toString()
        )
        assert remaining_df.columns == docs.columns
        assert sorted(row.text for row in remaining_df.collect()) == ["a", "c"]
