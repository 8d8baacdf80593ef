"""Build the six snapshots. Except for users, each joins one scan to the small course catalog."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from hubsync.functions.learning import course_category, percentage, clean_profile_label
from hubsync.functions.sql import recode
from hubsync.sources.exports import TableSource
from hubsync.sources.learning import open_learning

# Learning system codes for genders and the quiz module type.
GENDERS = {"1": "Male", "2": "Female"}
QUIZ_MODULE = 18


def users(source: TableSource, include_deleted: bool = False) -> DataFrame:
    """Return a decoded profile per user and cohort (org unit), omitting deleted users by default."""
    org_units = source("cohorts").selectExpr("id AS cohortid", "idnumber AS org_unit")
    members = source("cohort_members").selectExpr("userid AS id", "cohortid")
    accounts = (
        source("users") if include_deleted else source("users").filter("deleted = 0")
    )
    # Use inner + anti joins: Spark can't split skewed partitions (users with many memberships)
    # on the right side of a left outer join.
    df = accounts.join(members, "id").unionByName(
        accounts.join(members.select("id").distinct(), "id", "left_anti"),
        allowMissingColumns=True,
    )
    return df.join(org_units, "cohortid", "left").selectExpr(
        "id AS user_id",
        "firstname AS first_name",
        "lastname AS last_name",
        "timestamp_seconds(timecreated) AS time_created",
        "timestamp_seconds(lastaccess) AS last_access",
        "org_unit",
        f"{recode('gender', GENDERS)} AS gender",
        f"{clean_profile_label('cadre')} AS position",
        f"{clean_profile_label('program_stage')} AS phase",
        "IF(is_sister = 1, 'YES', 'NO') AS is_sister",
    )


def courses(source: TableSource) -> DataFrame:
    """Return courses with their catalog category and a label derived from the course name."""
    categories = source("categories").selectExpr(
        "id AS category", "id AS category_id", "name AS category_name"
    )
    df = source("courses").join(categories, "category", "left")
    return df.selectExpr(
        "id AS course_id",
        "name AS course_name",
        "category_id",
        "category_name",
        f"{course_category('name')} AS category",
    )


def grades(source: TableSource, *extra: str) -> DataFrame:
    """Return non-null grades with course, item name, percentage score and any ``extra`` columns."""
    items = source("grade_items").selectExpr("id AS itemid", "courseid", "name")
    df = source("grades").filter("rawgrade IS NOT NULL").join(items, "itemid", "left")
    return df.selectExpr(
        "userid AS user_id",
        "courseid AS course_id",
        "rawgrade AS grade",
        "rawgrademax AS grade_max",
        f"{percentage('rawgrade', 'rawgrademax')} AS score",
        "name AS item_name",
        "timestamp_seconds(timemodified) AS time_modified",
        *extra,
    )


def enrollments(source: TableSource, *extra: str) -> DataFrame:
    """Return enrollments with user, course, enrollment date and any ``extra`` columns."""
    methods = source("enrol_methods").selectExpr("id AS enrolid", "courseid")
    df = source("enrolments").join(methods, "enrolid", "left")
    return df.selectExpr(
        "userid AS user_id",
        "courseid AS course_id",
        "timestamp_seconds(timecreated) AS enrollment_date",
        *extra,
    )


def certificates(source: TableSource) -> DataFrame:
    """Return issued certificates with their template name."""
    templates = source("templates").selectExpr("id AS templateid", "name")
    df = source("certificates").join(templates, "templateid", "left")
    return df.selectExpr(
        "userid AS user_id",
        "name AS certificate_name",
        "timestamp_seconds(timecreated) AS issue_date",
        "courseid AS course_id",
    )


def completions(source: TableSource) -> DataFrame:
    """Return quiz completion states. ``instance`` is a quiz id only for quiz modules."""
    quizzes = source("quizzes").selectExpr("id AS instance", "name AS quiz_name")
    modules = (
        source("course_modules")
        .filter(f"module = {QUIZ_MODULE}")
        .selectExpr("id AS coursemoduleid", "courseid", "instance")
    )
    df = (
        source("completions")
        .join(modules, "coursemoduleid")
        .join(quizzes, "instance", "left")
    )
    return df.selectExpr(
        "userid AS user_id",
        "courseid AS course_id",
        "coursemoduleid AS course_module_id",
        "quiz_name",
        "completionstate AS completion_state",
        "timestamp_seconds(timemodified) AS time_modified",
    )


@dataclass(frozen=True)
class Snapshot:
    """A snapshot's build function, output schema and the id column used for distinct counts."""

    build: Callable[[TableSource], DataFrame]
    schema: str
    subject: str = "user_id"


SNAPSHOTS = {
    "users": Snapshot(
        users,
        """user_id bigint, first_name string, last_name string, time_created timestamp,
        last_access timestamp, org_unit string, gender string, position string, phase string,
        is_sister string""",
    ),
    "courses": Snapshot(
        courses,
        """course_id bigint, course_name string, category_id bigint, category_name string,
        category string""",
        subject="course_id",
    ),
    "grades": Snapshot(
        grades,
        """user_id bigint, course_id bigint, grade double, grade_max double, score double,
        item_name string, time_modified timestamp""",
    ),
    "enrollments": Snapshot(
        enrollments, "user_id bigint, course_id bigint, enrollment_date timestamp"
    ),
    "certificates": Snapshot(
        certificates,
        "user_id bigint, certificate_name string, issue_date timestamp, course_id bigint",
    ),
    "completions": Snapshot(
        completions,
        """user_id bigint, course_id bigint, course_module_id bigint, quiz_name string,
        completion_state int, time_modified timestamp""",
    ),
}


def open_snapshots(spark: SparkSession, data_dir: str) -> TableSource:
    """Return a table source that lazily builds snapshots by name from a learning system export."""
    source = open_learning(spark, data_dir)
    return cache(lambda name: SNAPSHOTS[name].build(source))
