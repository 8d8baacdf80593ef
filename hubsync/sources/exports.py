"""Readers for exports: folders with one ``<table>.parquet`` file or folder per input table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from hubsync.session import (
    apply_defaults,
    scale_shuffle_partitions,
    get_table_size_bytes,
)
from hubsync.sinks import files
from hubsync.sources.schemas import SCHEMAS

TableSource = Callable[[str], DataFrame]


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a table in an export."""
    return f"{folder}/{name}.parquet"


def open_export(spark: SparkSession, folder: str) -> TableSource:
    """Return a function that loads export tables by name, listing each table's files only once."""
    apply_defaults(spark)

    @cache
    def load_table(name: str) -> DataFrame:
        return scale_shuffle_partitions(
            spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))
        )

    return load_table


def edition(table: DataFrame) -> str:
    """Return a fingerprint that changes if a table is re-exported or a file is added or removed."""
    hash_inputs = input_files = sorted(table.inputFiles())
    if input_files:
        modified_at = files.get_modification_time(
            table.sparkSession, unquote(input_files[0])
        )
        hash_inputs = [*input_files, get_table_size_bytes(table), modified_at]
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema that Spark can prune from a query plan."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>))").filter(
        "false"
    )


def override_tables(source: TableSource, **overrides: DataFrame) -> TableSource:
    """Return ``source`` with some tables overridden, e.g. by a stream of their new rows."""
    return lambda name: overrides[name] if name in overrides else source(name)
