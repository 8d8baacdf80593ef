"""Tests for the sync job on a three-user clinic dataset, small enough to verify by hand."""

from __future__ import annotations

import gzip
import json

import pytest

from hubsync.cli import main
from hubsync.plans.definitions import expand_sql
from hubsync.plans.hub.events import course_events, get_learning_events
from hubsync.plans.sync import queries, users
from hubsync.sinks import files
from hubsync.sinks.tables import Table
from tests.support import read_json_lines, options, run_sql


def counts(run) -> dict[str, tuple]:
    return {
        row.phase: (row.created, row.updated, row.ignored)
        for row in run.summary().collect()
    }


def test_full_resend_warns_about_org_units_outside_program(
    spark, untidy_dir, tmp_path, caplog
):
    records_df = queries.full_resend_entities(spark, untidy_dir, str(tmp_path))
    unassigned_units_sql = """SELECT DISTINCT org_unit FROM {{user_outcomes}}
        WHERE NOT in_learning AND org_unit <> ''"""
    org_units = sorted(
        run_sql(expand_sql(unassigned_units_sql), untidy_dir)["org_unit"].to_pylist()
    )
    assert org_units and caplog.messages[0].endswith(
        ": " + ", ".join(map(repr, org_units))
    )
    assert len(read_json_lines(tmp_path)) == records_df.count()
