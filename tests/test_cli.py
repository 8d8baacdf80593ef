"""Test CLI commands end to end, chained as a scheduler would run them."""

from __future__ import annotations

import shutil

import pytest

from hubsync.cli import main
from hubsync.sinks.tables import Table
from tests.clinic import build_clinic_tables, entity
from tests.support import collect_sorted_rows


def test_extract_sync_report_end_to_end(spark, export, tmp_path):
    tables = build_clinic_tables()
    for grade in tables["lms_grades"]:
        grade["timemodified"] = 1_700_000_000
    data_dir = export(**tables)
    hub_args = f"--hub {data_dir} --store {tmp_path}/hub"
    main(f"extract --source {data_dir} --output {tmp_path}/snapshots".split())
    main(
        f"sync {hub_args} --snapshots {tmp_path}/snapshots --output {tmp_path}/runs".split()
    )
    main(f"report {hub_args} --output {tmp_path}/report".split())
    catalog = Table(spark, f"{tmp_path}/report/reporting_tables").read()
    row_counts = collect_sorted_rows(catalog.select("source_id", "row_count"))
    assert row_counts == [("OptCourses1", 1), ("OptModules1", 1), ("PrgLearning", 2)]


def test_transfer_merges_selected_countries(spark, untidy_dir, tmp_path, capsys):
    input_args = f"--responses {untidy_dir} --hub {untidy_dir}"
    run_args = "--countries BREVANA --run-date 2025-03-31 --run-id run"
    main(
        f"transfer {input_args} {run_args} --store {tmp_path}/hub --output {tmp_path}".split()
    )
    assert "BREVANA" in capsys.readouterr().out
    counts = Table(spark, f"{tmp_path}/run/import_counts").read()
    assert collect_sorted_rows(counts.select("country")) == [("BREVANA",)]


def test_merge_records_entity_replacements(spark, export, tmp_path):
    data_dir = export(
        tracked_entities=[entity(1, "Clinic"), entity(2, "Clinic", AtUserId000="1")]
    )
    main(f"merge --hub {data_dir} --store {tmp_path}/hub --output {tmp_path}".split())
    changes = Table(spark, f"{tmp_path}/changes").read()
    assert collect_sorted_rows(changes) == [("entity", "Te1", "merged", "Te2", None)]


def test_stream_processes_available_files(spark, untidy_dir, tmp_path, capsys):
    inbox = tmp_path / "inbox" / "lms_completions"
    inbox.mkdir(parents=True)
    shutil.copy(f"{untidy_dir}/lms_completions.parquet", inbox)
    main(f"stream completion-status --hub {untidy_dir} --output {tmp_path}".split())
    assert "showing top 50 rows" in capsys.readouterr().out


def test_query_writes_result(spark, untidy_dir, tmp_path):
    path_args = f"--data {untidy_dir} --output {tmp_path}"
    main(f"query transfer_period_coverage {path_args} --run-date 2025-01-01".split())
    assert (
        Table(spark, f"{tmp_path}/result").read().select("period").distinct().count()
        == 12
    )


def test_missing_snapshot_exits_with_error_message(spark, untidy_dir, tmp_path):
    path_args = f"--snapshots {tmp_path} --store {tmp_path} --output {tmp_path}"
    with pytest.raises(SystemExit, match="No snapshot of users"):
        main(f"sync --hub {untidy_dir} {path_args}".split())


def test_unknown_query_is_rejected(untidy_dir):
    with pytest.raises(SystemExit):
        main(["query", "nothing", "--data", untidy_dir])
