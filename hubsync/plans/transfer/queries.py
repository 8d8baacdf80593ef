"""Transfer and transfer audit queries over an export with national responses and hub tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hubsync.functions.months import MonthRange
from hubsync.operators.grouping import aggregate_by
from hubsync.plans.hub.store import HubStore
from hubsync.plans.transfer import audits
from hubsync.session import new_scratch_path, stage
from hubsync.settings import RUN_DATE
from hubsync.sinks.tables import Table
from hubsync.sources.exports import open_export
from hubsync.sources.hub import Hub, open_hub
from hubsync.sources.responses import failed_responses, parse_responses, read_values
from hubsync.sources.schemas import VALUE_KEY

BACKFILL_COUNTRIES = ("ALDORIA", "CORMAVI", "ESKOVA")
BACKFILL_START = date(2023, 6, 15)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_export(spark, data_dir)("national_responses")


def _open_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Hub]:
    return _read_responses(spark, data_dir), open_hub(spark, data_dir)


def read_value_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per value in the valid national server responses."""
    return read_values(_read_responses(spark, data_dir))


def response_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine failed responses with their body and reason, and return a summary of each."""
    failed_df = failed_responses(
        parse_responses(_read_responses(spark, data_dir), ["deleted"])
    )
    quarantined_df = Table(
        spark, output_dir or new_scratch_path(spark, "failed-responses")
    ).replace(failed_df)
    return quarantined_df.selectExpr(
        "response_id",
        "country",
        "status",
        "reason",
        "CAST(length(body) AS BIGINT) AS body_length",
    )


def value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility values that the national servers revised between pulls."""
    return audits.revisions(_read_responses(spark, data_dir))


def hub_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hub against the national servers, including deletions and old corrections."""
    return audits.reconcile_values(*_open_inputs(spark, data_dir))


def transfer_period_coverage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count reporting facilities per country and closed month of the previous and current year."""
    months = MonthRange.closed_since(run_date.year - 1, run_date)
    return audits.compute_period_coverage(*_open_inputs(spark, data_dir), months)


def transfer_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, malformed, unknown and never reported ids in each country's element list."""
    return audits.audit_element_lists(*_open_inputs(spark, data_dir))


def approx_transfer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each country's values already exist in the hub before a backfill."""
    return audits.estimate_key_overlap(*_open_inputs(spark, data_dir))
