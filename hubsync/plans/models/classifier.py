"""The logistic regression that the yes/no models share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from hubsync.operators.grouping import stack, aggregate_by
from hubsync.session import create_report_df, stage

MAX_ITERATIONS = 25

# Every iteration is a job, so smaller tasks would spend their time on being scheduled.
EXAMPLES_PER_TASK = 100_000


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float, slots: int
) -> PipelineModel:
    """Learn a boolean ``label``. Text features are categories, hashed into ``slots`` weights.

    Equal examples are counted rather than repeated. One blank example of each class is added as
    a prior, so that there is a model even when history is empty or all of one kind. ``penalty``
    pulls the weights of rare categories to zero, and matters less as history grows.
    """
    counted = aggregate_by(examples, [*features, label], "count(*) AS weight")
    blanks = [{label: outcome, "weight": 1} for outcome in (False, True)]
    prior = create_report_df(
        examples.sparkSession, blanks, f"{label} boolean, weight bigint"
    )
    weighted = stage(
        stack([counted, prior]).selectExpr("*", f"int({label}) AS label"), "examples"
    )
    distinct, total = weighted.selectExpr("count(*)", "sum(weight)").first()
    regression = LogisticRegression(
        weightCol="weight",
        probabilityCol="chances",
        regParam=penalty / total,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=slots
    )
    tasks = distinct // EXAMPLES_PER_TASK + 1
    return Pipeline(stages=[hasher, regression]).fit(weighted.coalesce(tasks))


def with_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the ``probability`` that the label is true."""
    probability = vector_to_array("chances")[1].alias("probability")
    return model.transform(rows).select(*rows.columns, probability)
