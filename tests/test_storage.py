"""Tests for table storage, JSON metadata files and scratch directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from hubsync.operators.grouping import aggregate_by
from hubsync.session import (
    apply_defaults,
    own_scratch,
    new_scratch_path,
    get_shared_folder,
    stage,
)
from hubsync.sinks import files
from hubsync.sinks.tables import AppendLog, MergeTable, Table
from tests.support import collect_sorted_rows


def test_snapshot_can_be_overwritten_from_its_own_data(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    assert table.location() is None and collect_sorted_rows(table.read()) == []
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 5 AS id"))
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(5,), (6,)]


def test_failed_or_uncommitted_write_preserves_previous_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("IF(id < 7, id, raise_error('lost')) AS id")
        )
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(9).write.options(**no_success_marker).parquet(
        str(tmp_path / "00000002-cutshort")
    )
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_append_log_is_idempotent_per_batch(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1):
        log.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert collect_sorted_rows(log.read()) == [(0,), (1,)]


def test_merge_handles_compaction_and_replayed_batches(spark, tmp_path):
    ones_df = spark.range(2).selectExpr("id", "1L AS n")

    def open_table() -> MergeTable:
        def sum_by_id(df):
            return aggregate_by(df, ["id"], "sum(n) AS n")

        return MergeTable(
            spark,
            str(tmp_path),
            "id bigint, n bigint",
            sum_by_id,
            ones_df,
            fold_after=2,
        )

    for batch_id, total in [(0, 2), (1, 3), (2, 4), (2, 4), (3, 5), (1, 5)]:
        open_table().merge(ones_df, batch_id)
        assert collect_sorted_rows(open_table().read()) == [(0, total), (1, total)]
    assert open_table().stored_rows().count() == 4


def test_run_config_is_immutable_after_first_write(spark, tmp_path):
    config_path = str(tmp_path / "run.json")
    files.ensure_run_config(spark, config_path, {"mode": "é"}, {"at": 1})
    assert files.ensure_run_config(spark, config_path, {"mode": "é"}, {"at": 2}) == {
        "mode": "é",
        "at": 1,
    }
    with pytest.raises(ValueError, match="mode"):
        files.ensure_run_config(spark, config_path, {"mode": "other"})
    with pytest.raises(FileExistsError):
        files.write_json_file(spark, config_path, {})


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    outer_df = stage(spark.range(3), "kept")
    with own_scratch(spark):
        scratch_dir = Path(new_scratch_path(spark, "own")).parent
        stage(spark.range(3), "own")
        assert scratch_dir.exists() and scratch_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_dir.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_defaults_do_not_override_explicit_config(spark):
    session = spark.newSession()
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(key, "false")
    assert apply_defaults(session).conf.get(key) == "false"
