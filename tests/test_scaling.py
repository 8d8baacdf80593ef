"""Tests for the physical plan properties that let jobs scale to large inputs."""

from __future__ import annotations

import os
import re
from itertools import takewhile

import pytest
from pyspark.sql import DataFrame

from hubsync.operators.grouping import aggregate_by
from hubsync.operators.joins import lookup
from hubsync.plans.definitions import load_definition
from hubsync.queries import discover_queries
from hubsync.session import stage
from hubsync.sources.exports import open_export
from tests.support import assert_results_equal, options, run_sql

QUERIES = discover_queries()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_lookup_uses_skew_join_against_aggregated_table(spark):
    rows = stage(
        spark.range(200_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id"), "hot"
    )
    with options(spark, LOW_SKEW_THRESHOLD_CONF):
        joined_df = lookup(rows, aggregate_by(rows, ["key"], "count(*) AS n"), ["key"])
        totals_df = joined_df.selectExpr("max(n)", "count(id)")
        assert totals_df.collect() == [(66_667, 200_000)]
    assert "skew=true" in plan_of(totals_df)


def test_null_join_keys_are_distributed_across_partitions(spark):
    rows = stage(
        spark.range(8_000).selectExpr("IF(id < 10, id, NULL) AS key", "id"), "sparse"
    )
    lookup_df = stage(spark.range(5).selectExpr("id AS key", "-id AS found"), "table")
    with options(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(rows, lookup_df, ["key"], spread_by="id")
        partition_ids_df = joined_df.selectExpr("spark_partition_id() AS task", "found")
        partition_counts = aggregate_by(
            partition_ids_df, ["task"], "count(*)", "count(found)"
        ).collect()
    assert (
        max(row[1] for row in partition_counts) < 2_000
        and sum(row[2] for row in partition_counts) == 5
    )


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("hubsync.session.STORED_BYTES_PER_PARTITION", 1_000)
    key = "spark.sql.shuffle.partitions"
    unconfigured_session = spark.newSession()
    unconfigured_session.conf.unset(key)
    for session in (spark, unconfigured_session):
        open_export(session, sample_dir)("tracker_events")
    size = os.path.getsize(f"{sample_dir}/tracker_events.parquet")
    assert (spark.conf.get(key), unconfigured_session.conf.get(key)) == (
        "8",
        str(size // 1_000),
    )


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("duplicate_event_report", "tracker_events", 1),
        ("read_entities", "tracked_entities", 1),
        ("sync_entity_changes", "lms_users", 2),
    ],
)
def test_queries_avoid_redundant_scans_of_large_tables(
    spark, untidy_dir, monkeypatch, name, table, scans
):
    captured_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda rows: captured_dfs.append(rows) or get_writer(rows)),
    )
    with options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        captured_dfs.append(QUERIES[name](spark, untidy_dir))
        assert (
            sum(plan_of(rows).count(f"{table}.parquet") for rows in captured_dfs)
            == scans
        )


def get_operator_inputs(plan: str, operator: str) -> list[str]:
    """Return the input subtree text for each occurrence of an operator in the plan."""
    lines = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    return [
        "\n".join(
            text
            for _, text in takewhile(lambda node: node[0] > depth, lines[index + 1 :])
        )
        for index, (depth, line) in enumerate(lines)
        if line[depth:].startswith(operator)
    ]


def test_exploded_names_are_never_broadcast(spark, untidy_dir, monkeypatch):
    captured_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda rows: captured_dfs.append(rows) or get_writer(rows)),
    )
    QUERIES["entity_user_matching"](spark, untidy_dir)
    plans = "\n".join(map(plan_of, captured_dfs))
    assert "Generate explode" in plans
    assert not any(
        "Generate explode" in subtree
        for subtree in get_operator_inputs(plans, "BroadcastExchange")
    )


@pytest.mark.parametrize("name", ["sync_grade_changes"])
def test_results_match_sql_with_auto_broadcast_disabled(spark, untidy_dir, name):
    with options(spark, NO_BROADCAST_CONF):
        assert_results_equal(
            QUERIES[name](spark, untidy_dir), run_sql(load_definition(name), untidy_dir)
        )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("extract_grades", 0),
        ("extract_completions", 0),
        ("read_value_responses", 0),
        ("read_learning_events", 1),
        ("read_event_values", 1),
    ],
)
def test_queries_avoid_unnecessary_shuffles(spark, sample_dir, name, shuffles):
    assert (
        len(re.findall(r"\bExchange ", plan_of(QUERIES[name](spark, sample_dir))))
        == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "read_value_responses",
        "transfer_period_coverage",
        "transfer_list_audit",
    ],
)
def test_each_response_body_is_parsed_once(spark, sample_dir, name):
    assert plan_of(QUERIES[name](spark, sample_dir)).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "sync_funnel",
        "read_entities",
        "duplicate_event_report",
        "orphan_course_events",
        "learning_gain",
        "course_uptake_by_facility",
        "approx_people_reached",
    ],
)
def test_plans_avoid_windows_single_partitions_cross_joins_and_python_udfs(
    spark, sample_dir, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert not re.findall("Window|SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_grades_are_not_shuffled_by_course_unless_the_catalog_is_large(
    spark, sample_dir, monkeypatch
):
    course_shuffle_re = re.compile(r"hashpartitioning\(course_id#\w+, \d")
    assert not course_shuffle_re.search(
        plan_of(QUERIES["learning_gain"](spark, sample_dir))
    )
    monkeypatch.setattr("hubsync.operators.joins.MAX_BROADCAST_BYTES", 1)
    assert course_shuffle_re.search(
        plan_of(QUERIES["learning_gain"](spark, sample_dir))
    )
