"""Tests for streaming jobs with late data, restarts and replayed batches. All data is synthetic."""

from __future__ import annotations

import os
import shutil
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hubsync.session import create_report_df
from hubsync.sources.hub import open_hub
from hubsync.sources.learning import open_learning
from hubsync.sources.schemas import SCHEMAS
from hubsync.streaming.base import StreamJob, read_file_stream
from hubsync.streaming.events import DailyActivity, EventMirror
from hubsync.streaming.learning import CertificateMatch, GradeOutbox, StudySessions
from hubsync.streaming.queries import stream_study_sessions
from hubsync.streaming.values import ValueTransfer
from tests.support import collect_sorted_rows


def ingest_rows(job: StreamJob, **rows_by_table: list[dict]) -> None:
    """Write rows to the input directories and run the job until all available data is processed."""
    streams = []
    for table in job.inputs:
        input_dir = Path(job.folder) / "inbox" / table
        if rows := rows_by_table.get(table):
            create_report_df(job.spark, rows, SCHEMAS[table]).write.parquet(
                str(input_dir), mode="append"
            )
        streams.append(read_file_stream(job.spark, str(input_dir), table))
    job.start(*streams, availableNow=True).awaitTermination()


def ingest_rows_with_failure(
    job: StreamJob, monkeypatch, **rows_by_table: list[dict]
) -> None:
    """Fail between the batch write and the checkpoint commit, then restart to replay the batch."""
    take_batch = job.take_batch

    def write_and_fail(batch_df, batch_id):
        take_batch(batch_df, batch_id)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "take_batch", write_and_fail)
        ingest_rows(job, **rows_by_table)
    ingest_rows(job)


def copy(event_id: str, day: int, **fields) -> dict:
    timestamps = {
        "created_at": "2024-01-01T00:00:00.000",
        "updated_at": f"2024-01-0{day}T00:00:00.000",
    }
    return {"event": event_id, "program": "P", **timestamps, **fields}


def test_only_newer_version_restores_deleted_event(spark, tmp_path):
    job = EventMirror(spark, str(tmp_path))
    ingest_rows(
        job, tracker_events=[copy("a", 2, deleted=True), copy("b", 2, deleted=True)]
    )
    assert job.read().isEmpty()
    ingest_rows(job, tracker_events=[copy("a", 1), copy("b", 3)])
    assert collect_sorted_rows(job.read().select("event")) == [("b",)]


def test_deduplicates_event_versions_across_replays_and_restarts(
    spark, tmp_path, monkeypatch
):
    job = DailyActivity(spark, str(tmp_path))
    ingest_rows_with_failure(
        job, monkeypatch, tracker_events=[copy("a", 2), copy("a", 2)]
    )
    ingest_rows(
        job, tracker_events=[copy("a", 2), copy("a", 1), copy("b", 2, deleted=True)]
    )
    result_df = job.read().selectExpr("day(day)", "creations", "edits", "deletions")
    assert collect_sorted_rows(result_df) == [(1, 1, 0, 0), (2, 0, 1, 1)]


def test_late_row_merges_two_sessions(spark, tmp_path):
    job = StudySessions(spark, str(tmp_path))
    ingest_rows(
        job,
        lms_completions=[{"userid": 1, "timemodified": ts} for ts in (0, 3000, 4800)],
    )
    assert job.read().count() == 3
    ingest_rows(job, lms_completions=[{"userid": 1, "timemodified": 1500}])
    result_df = job.read().selectExpr(
        "unix_seconds(started)", "unix_seconds(ended)", "completions"
    )
    assert collect_sorted_rows(result_df) == [(0, 3000, 3), (4800, 4800, 1)]


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    job = StudySessions(spark, str(tmp_path))
    ingest_rows(job, lms_completions=[{"userid": 1, "timemodified": 0}])
    (input_file,) = tmp_path.glob("inbox/*/part-*")
    os.utime(
        shutil.copy(input_file, input_file.with_name("delayed.parquet")), (10**9, 10**9)
    )
    ingest_rows(job)
    assert collect_sorted_rows(job.read().select("completions")) == [(2,)]


@pytest.mark.parametrize("order", list(permutations(CertificateMatch.inputs)))
def test_certificate_join_handles_late_data_on_either_side(
    spark, export, tmp_path, order
):
    catalog_dir = export(lms_catalog=[{"id": 1, "kind": "enrol", "courseid": 5}])
    job = CertificateMatch(spark, str(tmp_path), open_learning(spark, catalog_dir))
    membership = {"id": 1, "userid": 1, "enrolid": 1, "timecreated": 100}
    rows_by_table = {
        "lms_memberships": [
            membership | {"kind": "enrolment"},
            membership | {"kind": "cohort"},
        ],
        "lms_certificates": [
            {"id": 1, "userid": 1, "courseid": 5, "timecreated": 100 + delay}
            for delay in (-1, 0, 7_776_000, 7_776_001, 10**9)
        ],
    }
    for table in order:
        ingest_rows(job, **{table: rows_by_table[table]})
    assert collect_sorted_rows(job.read().select("seconds_between")) == [
        (0,),
        (7_776_000,),
    ]


def test_certificate_join_splits_skewed_key_across_tasks(spark, export, tmp_path):
    catalog_dir = export(lms_catalog=[{"id": 1, "kind": "enrol", "courseid": 5}])
    job = CertificateMatch(spark, str(tmp_path), open_learning(spark, catalog_dir))
    rows = [{"id": n, "userid": n if n % 3 else 0, "timecreated": n} for n in range(90)]
    ingest_rows(
        job,
        lms_memberships=[row | {"kind": "enrolment", "enrolid": 1} for row in rows],
        lms_certificates=[row | {"courseid": 5} for row in rows],
    )
    result_df = job.read().select(
        "enrolment_id", "certificate_id", "user_id", "_metadata.file_name"
    )
    expected = [
        (a, b) for a in range(90) for b in range(a, 90) if a == b or a % 3 == b % 3 == 0
    ]
    assert sorted(row[:2] for row in result_df.collect()) == expected
    assert result_df.filter("user_id = 0").select("file_name").distinct().count() >= 4


def test_failed_response_is_quarantined_once(spark, export, tmp_path, monkeypatch):
    job = ValueTransfer(spark, str(tmp_path), open_hub(spark, export()))
    denied_response = {
        "response_id": 1,
        "country": "A",
        "status": 401,
        "body": "Sign in",
    }
    ingest_rows_with_failure(job, monkeypatch, national_responses=[denied_response])
    assert collect_sorted_rows(job.quarantine.read().select("reason", "body")) == [
        ("denied", "Sign in")
    ]
    assert job.read().isEmpty()


def test_dropped_grade_is_recorded_once_with_reason(
    spark, export, tmp_path, monkeypatch
):
    export_dir = export()
    job = GradeOutbox(
        spark,
        str(tmp_path),
        open_learning(spark, export_dir),
        open_hub(spark, export_dir),
    )
    grade = {"id": 7, "userid": 1, "itemid": 1, "rawgrade": 1.0, "rawgrademax": 2.0}
    ingest_rows_with_failure(job, monkeypatch, lms_grades=[grade])
    assert collect_sorted_rows(job.dropped.read().select("grade_id", "reason")) == [
        (7, "no_entity")
    ]
    assert job.read().isEmpty()


def test_replay_commits_three_micro_batches(spark, untidy_dir, tmp_path):
    stream_study_sessions(spark, untidy_dir, str(tmp_path))
    assert len(list(tmp_path.glob("progress/commits/[0-9]"))) == 3
