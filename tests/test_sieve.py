"""Tests that the Bloom filter preserves all rows and avoids shuffling unaffected hub events."""

from __future__ import annotations

import pytest

from hubsync.operators.sieve import BloomFilter
from hubsync.plans.sync import claims, imports
from hubsync.sources.hub import open_hub
from tests.clinic import EPOCH, build_clinic_tables
from tests.support import options, collect_sorted_rows, measure_shuffle_rows
from tests.test_imports import records

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    ("bits", "strays"), [(2**27, range(1)), (256, range(100, 400))]
)
def test_bloom_filter_splits_all_rows_without_false_negatives(
    spark, monkeypatch, bits, strays
):
    monkeypatch.setattr("hubsync.operators.sieve.SIEVE_BITS", bits)
    df = spark.range(1000).selectExpr("id", "string(nullif(id % 950, 7)) AS key")
    expected_ids = {*range(50), *range(950, 1000)}
    for bloom_filter in (
        BloomFilter.of(df.filter("id < 50"), "key"),
        BloomFilter.of_repeats(df, "key"),
    ):
        matched_ids = [row.id for row in bloom_filter.caught(df, "key").collect()]
        unmatched_ids = [row.id for row in bloom_filter.missed(df, "key").collect()]
        assert sorted(matched_ids + unmatched_ids) == list(range(1000))
        assert (
            expected_ids <= set(matched_ids)
            and len(matched_ids) - len(expected_ids) in strays
        )


@pytest.fixture
def busy_hub(spark, export):
    tables = build_clinic_tables()
    (event,) = tables["tracker_events"]
    stale_event = event | {"event": "Ev9", "tracked_entity": "Te3", "updated_at": EPOCH}
    tables["tracker_events"] = [
        stale_event,
        *(event | {"event": f"Ev{n}"} for n in range(500)),
    ]
    return open_hub(spark, export(**tables))


def test_import_shuffles_only_referenced_events(spark, busy_hub):
    input_df = records(
        spark, Ev1={"existing_id": "Ev1"}, Ev2={"tracked_entity": "Te3"}, New={}
    )
    with options(spark, NO_BROADCAST_CONF):
        conflicts_df = claims.EVENT_IDENTITY.contested(input_df, busy_hub)
        merged_df = imports.merge_events(busy_hub, input_df, EPOCH)
        assert (
            max(measure_shuffle_rows(conflicts_df)) < 10
            and max(measure_shuffle_rows(merged_df)) < 10
        )
    assert collect_sorted_rows(conflicts_df.select("record_id")) == [("Ev2",)]
    sizes_df = merged_df.selectExpr("event", "size(data_values)")
    assert collect_sorted_rows(sizes_df) == [("Ev1", 4), ("Ev2", 4), ("New", 1)]


def test_false_positives_are_not_flagged_as_conflicts_or_merged(
    spark, busy_hub, monkeypatch
):
    monkeypatch.setattr("hubsync.operators.sieve.SIEVE_BITS", 1)
    input_df = records(spark, New={})
    assert claims.EVENT_IDENTITY.contested(input_df, busy_hub).isEmpty()
    assert collect_sorted_rows(
        imports.merge_events(busy_hub, input_df, EPOCH).select("event")
    ) == [("New",)]
