"""Analytics queries over an export directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hubsync.functions.months import MonthRange
from hubsync.plans.analytics import events, facilities, learning, training
from hubsync.plans.extract.snapshots import open_snapshots
from hubsync.plans.sync.grades import build_grade_lookups, link_grades
from hubsync.plans.sync.records import filter_accepted
from hubsync.settings import RUN_DATE
from hubsync.sources.hub import load_folder_settings, open_hub


def learning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the hub's learners improve from pre-test to post-test."""
    snapshots = open_snapshots(spark, data_dir)
    lookups = build_grade_lookups(snapshots("courses"), open_hub(spark, data_dir))
    return learning.learning_gain(
        filter_accepted(link_grades(snapshots("grades"), lookups))
    )


def course_uptake_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staff enrollments, completions and certifications per facility and category."""
    return learning.compute_course_uptake(
        open_snapshots(spark, data_dir), load_folder_settings(spark, data_dir)
    )


def course_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's mean score, adjusted for learner ability."""
    return learning.estimate_course_difficulty(
        open_snapshots(spark, data_dir)("grades")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles for each course."""
    return learning.compute_score_quantiles(open_snapshots(spark, data_dir)("grades"))


def approx_people_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct persons with events per program by month, by year and overall."""
    return events.estimate_distinct_persons(open_hub(spark, data_dir))


def approx_common_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each event data element's most frequent values, to identify codes to add as options."""
    return events.find_frequent_values(open_hub(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months within each series, to plan backfills."""
    return facilities.find_reporting_gaps(open_hub(spark, data_dir).values)


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each facility series, such as data entry errors."""
    return facilities.find_outliers(open_hub(spark, data_dir).values)


def org_unit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each org unit's ancestor path, so that reports can show its district and region."""
    return facilities.build_org_unit_paths(open_hub(spark, data_dir))


def value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up facility values through the org unit hierarchy, per data element and month."""
    return facilities.roll_up_values(open_hub(spark, data_dir))


def facility_training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly facility totals with cumulative staff, enrolled and certified counts."""
    return training.build_training_panel(
        open_hub(spark, data_dir).values, open_snapshots(spark, data_dir)
    )
