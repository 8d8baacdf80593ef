"""Streaming jobs for LMS grades, completions, enrollments and certificates."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from hubsync.functions.learning import completion_status
from hubsync.operators.grouping import aggregate_by
from hubsync.operators.intervals import merge_intervals
from hubsync.plans.extract import snapshots
from hubsync.plans.sync import grades
from hubsync.plans.sync.records import filter_rejected
from hubsync.session import apply_defaults, run_concurrently, reused, stage
from hubsync.sinks.files import ensure_run_config
from hubsync.sinks.formats import JSON
from hubsync.sinks.tables import AppendLog
from hubsync.sources.exports import TableSource, override_tables
from hubsync.sources.hub import Hub
from hubsync.sources.learning import extract_learning_table
from hubsync.streaming.base import (
    ROCKSDB_PROVIDER,
    STATE_STORE_PROVIDER_KEY,
    MergeJob,
    StreamJob,
)

SESSION_GAP_SECONDS = 1800
CERTIFICATE_WINDOW_SECONDS = 90 * 86_400
CERTIFICATE_SALTS = 8

_OUTBOX_SCHEMA = """grade_id bigint, existing_id string, tracked_entity string, enrollment string,
    org_unit string, occurred_at string, course_id bigint, course_stage string, score double,
    record_id string, program string, program_stage string,
    data_values array<struct<data_element: string, value: string>>"""
_DROPPED_SCHEMA = (
    "grade_id bigint, user_id bigint, course_id bigint, item_name string, reason string"
)


class GradeOutbox(StreamJob):
    """Append grade change records to the outbox exactly once; rejected grades go to ``dropped``.

    Grades are compared against a hub snapshot taken during this instance's first micro-batch.
    """

    inputs = ("lms_grades",)
    needs = ("learning", "hub")

    def __init__(
        self, spark: SparkSession, folder: str, learning: TableSource, hub: Hub
    ):
        super().__init__(spark, folder)
        self.learning = learning
        self.hub = hub
        self.outbox = AppendLog(spark, f"{folder}/outbox", _OUTBOX_SCHEMA, JSON)
        self.dropped = AppendLog(spark, f"{folder}/dropped", _DROPPED_SCHEMA)

    @cached_property
    def _lookups(self) -> grades.GradeLookups:
        """Materialize the lookup tables for grade matching once, rather than per micro-batch."""
        plans = grades.build_grade_lookups(snapshots.courses(self.learning), self.hub)
        entity_users = plans.learners.select("tracked_entity", "user_id")
        plans = plans._replace(events=plans.events.join(entity_users, "tracked_entity"))
        staged = run_concurrently(
            self.spark, (partial(stage, plan, "lookup") for plan in plans)
        )
        return grades.GradeLookups(*staged)

    def _lookups_for(self, batch_df: DataFrame) -> grades.GradeLookups:
        """Filter lookups to the batch's users so a small batch doesn't shuffle all hub data."""
        courses, *user_lookups = self._lookups
        users = batch_df.selectExpr("userid AS user_id").distinct()
        learners, events = (
            df.join(users, "user_id", "left_semi") for df in user_lookups
        )
        return grades.GradeLookups(courses, learners, events.drop("user_id"))

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Idempotent, so Spark can safely retry it after a failure."""
        df = snapshots.grades(
            override_tables(self.learning, grades=batch_df), "id AS grade_id"
        )
        with reused(grades.triage_grades(df, self._lookups_for(batch_df))) as triaged:
            changes = grades.grade_changes(triaged, self.hub.settings)
            run_concurrently(
                self.spark,
                [
                    lambda: self.outbox.append(batch_id, changes),
                    lambda: self.dropped.append(batch_id, filter_rejected(triaged)),
                ],
            )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.take_batch)

    def read(self) -> DataFrame:
        return self.outbox.read()


class CompletionStatus(MergeJob):
    """Track each learner's highest quiz state per course, using only the target table as state."""

    inputs = ("lms_completions",)
    needs = ("learning",)
    schema = """user_id bigint, course_id bigint, max_state int, completions bigint,
        last_modified timestamp"""

    def __init__(self, spark: SparkSession, folder: str, learning: TableSource):
        super().__init__(spark, folder)
        self.learning = learning

    def changes(self, stream: DataFrame) -> DataFrame:
        quiz_completions = snapshots.completions(
            override_tables(self.learning, completions=stream)
        )
        return quiz_completions.filter("course_id IS NOT NULL").selectExpr(
            "user_id",
            "course_id",
            "completion_state AS max_state",
            "1L AS completions",
            "time_modified AS last_modified",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return aggregate_by(
            df,
            ["user_id", "course_id"],
            "max(max_state) AS max_state",
            "sum(completions) AS completions",
            "max(last_modified) AS last_modified",
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "user_id",
            "course_id",
            "max_state",
            f"{completion_status('max_state')} AS completion_status",
            "completions",
            "last_modified",
        )


class StudySessions(MergeJob):
    """Sessionize each learner's completions. Late-arriving rows can extend or merge sessions.

    Spark's built-in session window would require a watermark and therefore drop late rows.
    """

    inputs = ("lms_completions",)
    schema = "user_id bigint, started bigint, ended bigint, completions bigint"

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "userid AS user_id",
            "timemodified AS started",
            "timemodified AS ended",
            "1L AS completions",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_intervals(df, "user_id", "completions", SESSION_GAP_SECONDS)

    def read(self) -> DataFrame:
        timestamps = (
            f"timestamp_seconds({column}) AS {column}"
            for column in ("started", "ended")
        )
        return self.table.read().selectExpr("user_id", *timestamps, "completions")


class CertificateMatch(StreamJob):
    """Join enrollments to certificates issued within the time window, in any arrival order.

    The join key includes a window-sized time bucket, so rows are only compared with others close
    in time. Stateful joins get no automatic skew handling, so enrollments are also salted by ID
    across ``salts`` keys, and each certificate is replicated for every salt. The salt count cannot
    change for an existing job folder, and it multiplies the size of the certificate state.
    """

    inputs = ("lms_memberships", "lms_certificates")
    needs = ("learning",)
    _PAIRS = """enrolment_id bigint, certificate_id bigint, user_id bigint, course_id bigint,
        seconds_between bigint"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        learning: TableSource,
        salts: int = CERTIFICATE_SALTS,
    ):
        super().__init__(spark, folder)
        self.learning = learning
        self.salts = salts
        ensure_run_config(spark, f"{folder}/terms.json", {"salts": salts})
        if spark.conf.get(STATE_STORE_PROVIDER_KEY) == ROCKSDB_PROVIDER:
            # Use one RocksDB instance per partition for the join state instead of four.
            apply_defaults(spark, {"spark.sql.streaming.join.stateFormatVersion": "3"})

    def writer(
        self, memberships: DataFrame, certificates: DataFrame
    ) -> DataStreamWriter:
        window = CERTIFICATE_WINDOW_SECONDS
        time_bucket = f"floor(timecreated / {window})"
        enrolments = snapshots.enrollments(
            override_tables(
                self.learning,
                enrolments=extract_learning_table(memberships, "enrolments"),
            ),
            "id AS enrolment_id",
            "timecreated AS enrolled",
            f"{time_bucket} AS slot",
            f"pmod(xxhash64(id), {self.salts}) AS salt",
        ).drop("enrollment_date")
        # Non-nullable, so the state schema stays the same in a batch without certificates.
        issued_bucket = f"coalesce({time_bucket}, 0)"
        candidate_buckets = (
            f"explode(array({issued_bucket}, {issued_bucket} - 1)) AS begun"
        )
        certs = certificates.selectExpr(
            "id", "userid", "courseid", "timecreated", candidate_buckets
        )
        certs = certs.selectExpr(
            "*", f"explode(sequence(0L, {self.salts - 1}L)) AS offered_to"
        )
        join_expr = f"""user_id = userid AND course_id = courseid AND slot = begun AND salt = offered_to
            AND timecreated - enrolled BETWEEN 0 AND {window}"""
        pairs = enrolments.join(certs, expr(join_expr)).selectExpr(
            "enrolment_id",
            "id AS certificate_id",
            "user_id",
            "course_id",
            "timecreated - enrolled AS seconds_between",
        )
        return pairs.writeStream.format("parquet").option(
            "path", f"{self.folder}/pairs"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._PAIRS).parquet(f"{self.folder}/pairs")
