"""Prediction jobs on an export. Each writes its result alongside a ``quality.json`` file."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hubsync.functions.months import MonthRange
from hubsync.plans.extract.snapshots import open_snapshots
from hubsync.plans.models.certificates import predict_certificates
from hubsync.plans.models.forecast import compute_forecast_errors, forecast_values
from hubsync.plans.models.matching import evaluate_matches, propose_user_matches
from hubsync.session import new_scratch_path
from hubsync.sinks import files
from hubsync.sinks.tables import Table
from hubsync.sources.hub import open_hub
from hubsync.sources.learning import open_learning

CUT_OFF = date(2024, 1, 1)
FORECAST_MONTHS = MonthRange.within(date(2024, 10, 1), date(2024, 12, 31))


def certificate_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Predict each recent enrollment's certificate probability so mentors can intervene early."""
    output_path = output_dir or new_scratch_path(spark, "certificates")
    return predict_certificates(open_snapshots(spark, data_dir), cut_off, output_path)


def value_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ahead: MonthRange = FORECAST_MONTHS,
) -> DataFrame:
    """Forecast three months of values, for imputing missing reports or flagging outliers."""
    output_path = output_dir or new_scratch_path(spark, "forecast")
    forecasts = forecast_values(open_hub(spark, data_dir).values, ahead)
    table = Table(spark, f"{output_path}/forecasts")
    stored = table.replace(forecasts)
    files.write_json_file(
        spark, table.beside("quality.json"), compute_forecast_errors(stored)
    )
    return stored


def entity_user_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Predict the learning account of each entity that is recent or lacks a valid user id."""
    output_path = output_dir or new_scratch_path(spark, "matching")
    learning = open_learning(spark, data_dir)
    proposals = propose_user_matches(learning, open_hub(spark, data_dir), cut_off)
    table = Table(spark, f"{output_path}/proposals")
    stored = table.replace(proposals)
    metrics = evaluate_matches(stored, learning("users"))
    files.write_json_file(spark, table.beside("quality.json"), metrics)
    return stored
