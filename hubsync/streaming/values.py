"""Streaming version of the value transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubsync.operators.grouping import latest
from hubsync.plans.transfer.values import STORABLE, triage_values, values_to_send
from hubsync.session import run_concurrently, reused
from hubsync.sinks.tables import AppendLog
from hubsync.sources.hub import Hub
from hubsync.sources.responses import ARRIVAL_ORDER, failed_responses
from hubsync.sources.schemas import VALUE_KEY
from hubsync.streaming.base import MergeJob

_QUARANTINE_SCHEMA = """response_id bigint, country string, fetched_at timestamp, status int, reason string,
    body string"""


class ValueTransfer(MergeJob):
    """Upsert the latest value per hub key for any month; quarantine each failed response once."""

    inputs = ("national_responses",)
    needs = ("hub",)
    schema = """data_element string, period string, org_unit string, category_option_combo string,
        value string, country string, fetched_at timestamp, response_id bigint, position int"""

    def __init__(self, spark: SparkSession, folder: str, hub: Hub):
        super().__init__(spark, folder)
        self.hub = hub
        self.quarantine = AppendLog(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def changes(self, stream: DataFrame) -> DataFrame:
        triaged = triage_values(stream, self.hub, months=None)
        return triaged.filter(f"position IS NULL OR (reason IS NULL AND {STORABLE})")

    def combine(self, df: DataFrame) -> DataFrame:
        values = df.selectExpr(*VALUE_KEY, "value", "country", *ARRIVAL_ORDER)
        return latest(values, VALUE_KEY, ARRIVAL_ORDER)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            run_concurrently(
                self.spark,
                [
                    lambda: self.table.merge(values_to_send(batch_df), batch_id),
                    lambda: self.quarantine.append(
                        batch_id, failed_responses(batch_df)
                    ),
                ],
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("fetched_at", "position")
