"""Tests for the export, raw JSON and database readers. All test documents are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException

from hubsync.plans.hub.events import InvalidFieldsError
from hubsync.plans.hub.queries import event_cast_quarantine
from hubsync.plans.transfer.queries import read_value_responses, response_quarantine
from hubsync.sources.hub import ENROLLMENTS, EVENTS, METADATA, open_hub
from tests.support import collect_sorted_rows


def test_missing_tables_are_empty_and_missing_columns_are_null(spark, tmp_path):
    partial_df = spark.sql("SELECT 'En1' AS enrollment, 1 AS extra")
    partial_df.write.parquet(f"{tmp_path}/{ENROLLMENTS}.parquet")
    (tmp_path / f"{METADATA}.parquet").mkdir()
    (tmp_path / "settings.json").write_text('{"learner_type": "Staff"}')
    hub = open_hub(spark, str(tmp_path))
    assert collect_sorted_rows(hub.enrollments) == [
        ("En1", None, None, None, None, None)
    ]
    assert hub.events.isEmpty() and "data_values" in hub.events.columns
    assert hub.settings.learner_type == "Staff"


@pytest.mark.parametrize("open_folder", [open_hub])
def test_missing_hub_directory_raises_path_not_found(spark, tmp_path, open_folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_folder(spark, str(tmp_path / "typo")).table(EVENTS)


def test_response_is_fully_parsed_or_quarantined_with_reason(spark, export):
    valid_body = '{"dataValues": [{"value": "\\u00e9\\n", "deleted": false}, {"deleted": "perhaps"}]}'
    expected_reasons = {
        (200, valid_body): None,
        (None, valid_body): "no_answer",
        (403, valid_body): "denied",
        (500, valid_body): "http_error",
        (200, valid_body[:-1]): "invalid_json",
        (200, valid_body + valid_body): "invalid_json",
        (200, valid_body + ',{"endOf":"x"}]'): "invalid_json",
        (200, '{"dataValues": [{"value": NaN}]}'): "invalid_json",
        (200, '{"dataValues": [{}, 1]}'): "no_values",
        (200, '{"dataValues": "none"}'): "no_values",
    }
    common_fields = {"country": "ALDORIA", "fetched_at": datetime.now(UTC)}
    export_dir = export(
        national_responses=[
            {
                "response_id": response_id,
                "status": status,
                "body": body,
                **common_fields,
            }
            for response_id, (status, body) in enumerate(expected_reasons)
        ]
    )
    reasons = dict(
        response_quarantine(spark, export_dir).select("response_id", "reason").collect()
    )
    assert [reasons.get(i) for i in range(len(expected_reasons))] == list(
        expected_reasons.values()
    )
    values_df = read_value_responses(spark, export_dir).select(
        "response_id", "position", "value", "deleted"
    )
    assert collect_sorted_rows(values_df) == [(0, 0, "é\n", False), (0, 1, None, None)]


def test_strict_quarantine_writes_invalid_fields_and_raises(
    spark, untidy_dir, export, tmp_path
):
    with pytest.raises(InvalidFieldsError):
        event_cast_quarantine(spark, untidy_dir, str(tmp_path), strict=True)
    assert list(tmp_path.glob("*/_SUCCESS"))
    assert event_cast_quarantine(spark, export(), strict=True).isEmpty()
