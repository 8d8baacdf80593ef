"""Extract snapshots from a learning system export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubsync.plans.extract import snapshots
from hubsync.session import new_scratch_path
from hubsync.sinks.formats import CSV
from hubsync.sources.learning import open_learning


def extract_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted users with their org unit and decoded profile fields."""
    return snapshots.users(open_learning(spark, data_dir))


def extract_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses with their category and a medical or management label."""
    return snapshots.courses(open_learning(spark, data_dir))


def extract_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null grades with their course, item name and percentage score."""
    return snapshots.grades(open_learning(spark, data_dir))


def extract_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments with their user, course and enrollment date."""
    return snapshots.enrollments(open_learning(spark, data_dir))


def extract_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issued certificates with their template name."""
    return snapshots.certificates(open_learning(spark, data_dir))


def extract_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quiz completions with their course and quiz name."""
    return snapshots.completions(open_learning(spark, data_dir))
