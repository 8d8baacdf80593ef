"""Predict which learners will earn a certificate, using features available at course start."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from hubsync.functions.learning import course_stage
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.plans.models.classifier import fit_classifier, with_probability
from hubsync.session import run_concurrently, stage
from hubsync.sinks import files
from hubsync.sinks.tables import Table
from hubsync.sources.exports import TableSource

_PROFILE_COLUMNS = ("gender", "position", "phase", "is_sister")
FEATURES = ("course", "pre_test", "pre_test_band", *_PROFILE_COLUMNS)

# Number of probability bins for computing AUC; predictions in the same bin are treated as ties.
_AUC_BINS = 10_000


def studies(snapshots: TableSource) -> DataFrame:
    """Return the first enrollment date, features and label for each enrolled user and course.

    Only pre-test grades are used, since other grades are not available at prediction time.
    """
    key_columns = ("user_id", "course_id")
    pre_tests = snapshots("grades").filter(f"{course_stage('item_name')} = 'PRE_TEST'")
    activity_dfs = [
        snapshots("enrollments"),
        snapshots("certificates").selectExpr(*key_columns, "true AS certificate"),
        pre_tests.filter("score IS NOT NULL").selectExpr(
            *key_columns, "least(greatest(score, 0), 100) AS score"
        ),
    ]
    summary_df = aggregate_by(
        stack(activity_dfs).filter("course_id IS NOT NULL"),
        key_columns,
        "min(enrollment_date) AS started",
        "count(certificate) > 0 AS certified",
        "round(avg(score)) AS score",
    )
    profiles = snapshots("users").selectExpr("user_id", *_PROFILE_COLUMNS).distinct()
    df = summary_df.filter("started IS NOT NULL").join(profiles, "user_id", "left")
    return df.selectExpr(
        *key_columns,
        "started",
        "certified",
        "CAST(course_id AS STRING) AS course",
        "(score - 50) / 20 AS pre_test",
        "coalesce(CAST(floor(score / 20) AS STRING), 'none') AS pre_test_band",
        *_PROFILE_COLUMNS,
    )


def compute_auc(predictions: DataFrame) -> float | None:
    """Return the area under the ROC curve, or None unless both classes are present."""
    histogram = aggregate_by(
        predictions,
        [f"floor(probability * {_AUC_BINS}) AS step"],
        "count_if(certified) AS certified",
        "count_if(NOT certified) AS others",
    )
    concordant_pairs = positives = negatives = 0
    for bucket in sorted(histogram.collect()):
        concordant_pairs += bucket.certified * (negatives + bucket.others / 2)
        positives += bucket.certified
        negatives += bucket.others
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def predict_certificates(
    snapshots: TableSource, cutoff: date, output_dir: str
) -> DataFrame:
    """Train on enrollments that started before ``cutoff`` and score the rest.

    Overwrites the ``predictions`` table, saving ``model`` and ``quality.json`` with each version.
    """
    examples = stage(studies(snapshots), "studies")
    spark = examples.sparkSession
    train_filter = f"started < TIMESTAMP '{cutoff} 00:00:00Z'"
    model = fit_classifier(
        examples.filter(train_filter), FEATURES, "certified", penalty=5.0, slots=2**14
    )
    scored = with_probability(model, examples.filter(f"NOT ({train_filter})"))
    table = Table(spark, f"{output_dir}/predictions")
    predictions = table.replace(
        scored.selectExpr("user_id", "course_id", "certified", "probability")
    )
    auc, _ = run_concurrently(
        spark,
        [lambda: compute_auc(predictions), lambda: model.save(table.beside("model"))],
    )
    files.write_json_file(spark, table.beside("quality.json"), {"area_under_roc": auc})
    return predictions
