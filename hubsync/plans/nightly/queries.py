"""Nightly refresh over an export of the learning system, national responses and hub."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from hubsync.plans.sync.validation import Validation
from hubsync.session import new_scratch_path
from hubsync.settings import RUN_DATE
from hubsync.sources.exports import open_export
from hubsync.sources.hub import open_hub
from hubsync.sources.learning import open_learning
