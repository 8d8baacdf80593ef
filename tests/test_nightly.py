"""Tests for the nightly refresh against each step's SQL definition and hand-computed results."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from hubsync.cli import main
from hubsync.sinks.tables import Table
from tests.clinic import build_clinic_tables

TABLE_STATS_SQL = """
SELECT source_id, kind, row_count, coalesce(filled, 0) AS value_count, learners
FROM {{reporting_table_sizes}}
LEFT JOIN (
  SELECT program_id AS source_id, count(*) AS filled FROM {{bi_program_tables}} GROUP BY ALL
  UNION ALL SELECT data_set_id, count(value) FROM {{bi_dataset_tables}} GROUP BY ALL
  UNION ALL SELECT option_set_id, count(code) FROM {{bi_option_tables}} GROUP BY ALL
) USING (source_id)
LEFT JOIN (
  SELECT program_id AS source_id, count(DISTINCT user_id) AS learners
  FROM {{bi_event_rows}} GROUP BY ALL
) USING (source_id)"""


def test_failed_import_aborts_refresh_before_reporting(spark, export, tmp_path):
    tables = build_clinic_tables()
    export_dir = export(**tables | {"hub_metadata": tables["hub_metadata"][:2]})
    with pytest.raises(SystemExit, match="unknown_org_unit"):
        main(
            f"nightly --source {export_dir} --responses {export_dir} --hub {export_dir} --output {tmp_path}".split()
        )
    assert (tmp_path / "snapshots").exists() and not (tmp_path / "reporting").exists()


def make_active_clinic_tables(period: str) -> dict[str, list[dict]]:
    """Build clinic tables with learning activity in 2023 and a national value for the given month."""
    tables = build_clinic_tables()
    for row in tables["lms_grades"] + tables["lms_memberships"]:
        row |= {"timemodified": 1_700_000_000, "timecreated": 1_700_000_000}
    assignments = {
        "organisation_units": [{"id": "Clinic"}],
        "elements": [{"data_element": {"id": "De"}}],
    }
    tables["hub_metadata"] += [
        {"id": key, "kind": kind, "name": key, **assignments}
        for key, kind in (("Land", "country"), ("Visits", "data_set"))
    ]
    value = {
        "dataElement": "De",
        "orgUnit": "Clinic",
        "categoryOptionCombo": "C",
        "value": "7",
    }
    response = {"response_id": 1, "country": "Land", "fetched_at": datetime(2025, 3, 1)}
    body = json.dumps({"dataValues": [value | {"period": period}]})
    return tables | {"national_responses": [response | {"status": 200, "body": body}]}
