"""Course uptake and learner performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hubsync.functions.sql import all_not_null
from hubsync.operators.grouping import aggregate_by
from hubsync.operators.joins import broadcast_if_small
from hubsync.plans.sync.courses import compute_course_progress
from hubsync.session import reused, stage
from hubsync.settings import Settings
from hubsync.sources.exports import TableSource

# Regularization: each effect is fitted as if it had this many extra grades at the global mean.
SHRINKAGE = 5
FIT_ITERATIONS = 10

# With one id and one effect per course, this caps the broadcast at about 16 MB.
MAX_BROADCAST_COURSES = 1_000_000

_HAS_COURSE_AND_SCORE = all_not_null(["course_id", "score"])


def learning_gain(linked_grades: DataFrame) -> DataFrame:
    """Compute each course's mean pre-test and post-test scores, per org unit and overall.

    Only learners who took both tests are included, using their latest attempt at each.
    """
    latest_score_template = (
        "max(struct(occurred_at, score)) FILTER (WHERE course_stage = '{}').score"
    )
    learners = aggregate_by(
        linked_grades.filter(f"{_HAS_COURSE_AND_SCORE} AND course_stage IS NOT NULL"),
        ["user_id", "course_id", "org_unit"],
        f"{latest_score_template.format('PRE_TEST')} AS pre",
        f"{latest_score_template.format('POST_TEST')} AS post",
    )
    return learners.sparkSession.sql(
        """SELECT IF(grouping(org_unit) = 1, 'course', 'org_unit') AS scope, course_id,
            coalesce(org_unit, '') AS org_unit, count(*) AS learners, avg(pre) AS mean_pre,
            avg(post) AS mean_post, count_if(post > pre) AS improved
        FROM {learners} WHERE pre IS NOT NULL AND post IS NOT NULL
        GROUP BY course_id, ROLLUP (org_unit)""",
        learners=learners,
    )


def compute_course_uptake(snapshots: TableSource, settings: Settings) -> DataFrame:
    """Count enrollments, completions and certifications per org unit and course category."""
    courses = (
        snapshots("courses")
        .filter(f"category_id <> {settings.test_category:d}")
        .selectExpr("course_id", "coalesce(category, 'OTHER') AS category")
    )
    enrollments = snapshots("enrollments").select("user_id", "course_id").distinct()
    progress = enrollments.join(
        compute_course_progress(snapshots), enrollments.columns, "left"
    )
    per_user = aggregate_by(
        progress.join(broadcast_if_small(courses), "course_id"),
        ["user_id", "category"],
        "count(*) AS studies",
        "count_if(state <> 0) AS completed",
        "count_if(certified) AS certified",
    )
    user_org_units = (
        snapshots("users").select("user_id", "org_unit").dropna().distinct()
    )
    return aggregate_by(
        user_org_units.join(per_user, "user_id"),
        ["org_unit", "category"],
        "count(*) AS learners",
        *(
            f"sum({metric}) AS {metric}"
            for metric in ("studies", "completed", "certified")
        ),
    )


def compute_score_quantiles(grades: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute exact count, min and max per course, and quantiles with rank error 1/``accuracy``."""
    score_stats = aggregate_by(
        grades.filter(_HAS_COURSE_AND_SCORE),
        ["course_id"],
        "count(*) AS grades",
        "min(score) AS min_score",
        "max(score) AS max_score",
        f"percentile_approx(score, array(0.1, 0.5, 0.9), {accuracy}) AS found",
    )
    return score_stats.selectExpr(
        "* EXCEPT (found)", "found[0] AS p10", "found[1] AS p50", "found[2] AS p90"
    )


def estimate_course_difficulty(
    grades: DataFrame, sweeps: int = FIT_ITERATIONS
) -> DataFrame:
    """Return each course's mean score, both raw and adjusted for learner ability.

    Fits score = global mean + user effect + course effect by alternating least squares. Grades
    are pre-aggregated to one row per user and course and kept partitioned by user, so each of the
    ``sweeps`` iterations shuffles only a few values per course.
    """
    user_course_totals = aggregate_by(
        grades.filter(_HAS_COURSE_AND_SCORE),
        ["user_id", "course_id"],
        "count(*) AS n",
        "sum(score) AS total",
    )
    with reused(
        user_course_totals.repartition("user_id").sortWithinPartitions("user_id")
    ) as totals:
        global_mean, num_courses = totals.selectExpr(
            "sum(total) / sum(n)", "count(DISTINCT course_id)"
        ).first()
        mean_expr = f"double('{global_mean or 0.0}')"
        maybe_broadcast = (
            broadcast if num_courses <= MAX_BROADCAST_COURSES else lambda df: df
        )
        with_effects = totals.selectExpr("*", "0D AS effect")
        for _ in range(sweeps):
            course_effects = _fit_course_effects(with_effects, mean_expr)
            with_effects = totals.join(
                maybe_broadcast(course_effects.select("course_id", "effect")),
                "course_id",
            )
        adjusted = course_effects.selectExpr(
            "* EXCEPT (effect)", f"{mean_expr} + effect AS adjusted_score"
        )
        return stage(adjusted, "difficulty")


def _fit_course_effects(df: DataFrame, mean_expr: str) -> DataFrame:
    user_window = "OVER (PARTITION BY user_id)"
    user_effect = f"sum(total - n * ({mean_expr} + effect)) {user_window} / (sum(n) {user_window} + {SHRINKAGE})"
    return aggregate_by(
        df.selectExpr("course_id", "n", "total", f"{user_effect} AS strength"),
        ["course_id"],
        "sum(n) AS grades",
        "sum(total) / sum(n) AS mean_score",
        f"sum(total - n * ({mean_expr} + strength)) / (sum(n) + {SHRINKAGE}) AS effect",
    )
