"""Readers for learning management system (LMS) tables, from a Parquet export or the database.

Both expose the same fourteen tables under the same names, so a snapshot is defined only once.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from hubsync.session import stage
from hubsync.sources.database import Database
from hubsync.sources.exports import TableSource, open_export


@dataclass(frozen=True)
class LearningTable:
    """An LMS table's schema and source names. ``kind`` selects it from a shared export table."""

    export: str
    kind: str | None
    database: str
    columns: str
    database_names: dict[str, str] = field(default_factory=dict)

    def types(self) -> dict[str, str]:
        """Return the data type of each column, starting with the primary key."""
        return dict(
            column.split() for column in f"id bigint, {self.columns}".split(",")
        )


LEARNING_TABLES = {
    "users": LearningTable(
        "lms_users",
        None,
        "user",
        "firstname string, lastname string, timecreated bigint, lastaccess bigint, deleted int",
    ),
    "cohorts": LearningTable("lms_catalog", "cohort", "cohort", "idnumber string"),
    "cohort_members": LearningTable(
        "lms_memberships", "cohort", "cohort_members", "userid bigint, cohortid bigint"
    ),
    "categories": LearningTable(
        "lms_catalog", "category", "course_categories", "name string"
    ),
    "courses": LearningTable(
        "lms_catalog",
        "course",
        "course",
        "name string, category bigint",
        {"name": "fullname"},
    ),
    "enrol_methods": LearningTable("lms_catalog", "enrol", "enrol", "courseid bigint"),
    "enrolments": LearningTable(
        "lms_memberships",
        "enrolment",
        "user_enrolments",
        "userid bigint, enrolid bigint, timecreated bigint",
    ),
    "grade_items": LearningTable(
        "lms_catalog",
        "grade_item",
        "grade_items",
        "name string, courseid bigint",
        {"name": "itemname"},
    ),
    "grades": LearningTable(
        "lms_grades",
        None,
        "grade_grades",
        "userid bigint, itemid bigint, rawgrade double, rawgrademax double, timemodified bigint",
    ),
    "quizzes": LearningTable("lms_catalog", "quiz", "quiz", "name string"),
    "course_modules": LearningTable(
        "lms_catalog",
        "course_module",
        "course_modules",
        "courseid bigint, module int, instance bigint",
        {"courseid": "course"},
    ),
    "completions": LearningTable(
        "lms_completions",
        None,
        "course_modules_completion",
        "userid bigint, coursemoduleid bigint, completionstate int, timemodified bigint",
    ),
    "templates": LearningTable(
        "lms_catalog", "template", "tool_certificate_templates", "name string"
    ),
    "certificates": LearningTable(
        "lms_certificates",
        None,
        "tool_certificate_issues",
        "userid bigint, courseid bigint, templateid bigint, timecreated bigint",
    ),
}

# The export includes the optional profile columns in its users table. The database stores them
# in a separate table whose name varies by site.
PROFILES = LearningTable(
    "lms_users",
    None,
    "local_otp_customdata",
    "gender string, cadre string, program_stage string, is_sister int",
    {"id": "userid"},
)


def extract_learning_table(export_df: DataFrame, name: str) -> DataFrame:
    """Filter a batch or streaming export table to the rows of one LMS table."""
    kind = LEARNING_TABLES[name].kind
    return export_df.filter(f"kind = '{kind}'") if kind else export_df


def open_learning(spark: SparkSession, folder: str) -> TableSource:
    """Return a source for the LMS tables in an export."""
    export = open_export(spark, folder)
    return lambda name: extract_learning_table(
        export(LEARNING_TABLES[name].export), name
    )


def connect_learning(
    spark: SparkSession,
    database: Database,
    prefix: str = "mdl_",
    profile_table: str = PROFILES.database,
) -> TableSource:
    """Return a source that reads live LMS tables in parallel, partitioned by primary key range.

    The database only serves range scans; all joins run in Spark. Each table is staged on first
    access, so later reads and task retries see the same rows.
    """

    def read_and_stage(spec: LearningTable) -> DataFrame:
        db_columns = {
            column: spec.database_names.get(column, column) for column in spec.types()
        }
        df = database.read(spark, prefix + spec.database, db_columns["id"]).selectExpr(
            *(
                f"CAST({db_columns[c]} AS {data_type}) AS {c}"
                for c, data_type in spec.types().items()
            )
        )
        return stage(df, spec.database)

    @cache
    def load_table(name: str) -> DataFrame:
        df = read_and_stage(LEARNING_TABLES[name])
        profile_spec = replace(PROFILES, database=profile_table)
        return (
            df.join(read_and_stage(profile_spec), "id", "left")
            if name == "users"
            else df
        )

    return load_table
