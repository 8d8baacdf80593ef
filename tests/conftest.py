"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from hubsync.session import build_session
from tests.support import write_export
from tests.untidy import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("untidy"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture
def export(tmp_path_factory):
    """Return a factory that writes an export from lists of rows. Omitted tables are empty."""
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), **tables)
