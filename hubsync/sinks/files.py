"""File listing and JSON metadata helpers built on the Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class TermsChanged(ValueError):
    """Raised when a folder contains a run started with a different config or input."""


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they don't exist."""
    filesystem, path = resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size of a file in bytes."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.getFileStatus(path).getLen()


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return a file's modification time in milliseconds since the epoch."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.getFileStatus(path).getModificationTime()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def write_json_file(spark: SparkSession, location: str, data: Mapping) -> None:
    """Atomically create a small JSON file, failing if it already exists."""
    filesystem, path = resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(json.dumps(data, indent=2).encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)


def read_json_file(spark: SparkSession, location: str) -> dict | None:
    """Read a JSON file, or return None if it doesn't exist."""
    filesystem, path = resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        return None
    stream = filesystem.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def new_run_id() -> str:
    """Generate a unique, time-sortable id for a run's folder."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


def ensure_run_config(
    spark: SparkSession,
    location: str,
    options: Mapping,
    pinned_values: Mapping | None = None,
) -> dict:
    """Return the run config, persisting it as JSON on the first attempt.

    A restart must pass the same ``options`` and inherits the first attempt's ``pinned_values``.
    """
    config = read_json_file(spark, location)
    if config is None:
        config = {**options, **(pinned_values or {})}
        write_json_file(spark, location, config)
    if mismatched_keys := [
        key for key, value in options.items() if config.get(key) != value
    ]:
        raise TermsChanged(
            f"Not as in {location}: {', '.join(mismatched_keys)}. Use a new folder."
        )
    return config
