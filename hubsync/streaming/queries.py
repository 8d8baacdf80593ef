"""Entry points that replay a full export through a streaming job and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubsync.session import new_scratch_path
from hubsync.sources.exports import open_export
from hubsync.sources.hub import open_hub
from hubsync.sources.learning import open_learning
from hubsync.streaming.base import StreamJob
from hubsync.streaming.events import DailyActivity, EventMirror
from hubsync.streaming.learning import (
    CertificateMatch,
    CompletionStatus,
    GradeOutbox,
    StudySessions,
)
from hubsync.streaming.replay import replay
from hubsync.streaming.values import ValueTransfer


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "stream")


def _replay(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, open_export(job.spark, data_dir))


def stream_event_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of live hub events as pages arrive."""
    return _replay(EventMirror(spark, _folder(spark, output_dir)), data_dir)


def stream_daily_event_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count event creations, edits and deletions per program and day."""
    return _replay(DailyActivity(spark, _folder(spark, output_dir)), data_dir)


def stream_value_transfer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest national value per hub key as responses arrive."""
    job = ValueTransfer(spark, _folder(spark, output_dir), open_hub(spark, data_dir))
    return _replay(job, data_dir)


def stream_grade_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an outbox of change records for grades that are missing or different in the hub."""
    sources = open_learning(spark, data_dir), open_hub(spark, data_dir)
    outbox = _replay(GradeOutbox(spark, _folder(spark, output_dir), *sources), data_dir)
    return outbox.drop("record_id", "program", "program_stage", "data_values")


def stream_completion_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each learner's completion status per course as quiz completions arrive."""
    job = CompletionStatus(
        spark, _folder(spark, output_dir), open_learning(spark, data_dir)
    )
    return _replay(job, data_dir)


def stream_study_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each learner's module completions using a 30-minute inactivity gap."""
    return _replay(StudySessions(spark, _folder(spark, output_dir)), data_dir)


def stream_certificate_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join course enrollments to the certificates issued for them within 90 days."""
    job = CertificateMatch(
        spark, _folder(spark, output_dir), open_learning(spark, data_dir)
    )
    return _replay(job, data_dir)
