"""Reporting tables built from a hub export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from hubsync.session import new_scratch_path
from hubsync.settings import RUN_DATE
from hubsync.sinks.tables import Table
from hubsync.sources.hub import open_hub
