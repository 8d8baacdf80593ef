"""Spark session defaults, shared scratch space and concurrent actions."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from hubsync.sinks.files import resolve_hadoop_path

SQL_DEFAULTS = {
    # Without this, AQE skips skew join optimization whenever it would add a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With eight partitions, the default factor of 5 misses a hot key with a third of the rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer shuffled hash join to sort-merge join when every build-side partition fits at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Inputs compress 20x or more, so even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Write accepted and rejected files concurrently to avoid sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The JVM won't JIT-compile larger methods, which tables with dozens of elements would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Options that only take effect when a session is built.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A sync generates more classes than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_ACTIONS = 8

# This many bytes on disk decompress to a shuffle partition of a few hundred megabytes.
STORED_BYTES_PER_PARTITION = 32 * 2**20
MAX_PARTITIONS = 200_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AUTO_PARTITIONS_KEY = "spark.hubsync.chosenPartitions"

_scratch_names = [f"hubsync-{uuid.uuid4().hex}"]


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session with the job defaults. Leave ``master`` unset under spark-submit."""
    options = {**STARTUP_DEFAULTS, **(conf or {})}
    builder = SparkSession.builder.appName("hubsync").config(map=options)
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> SparkSession:
    """Apply defaults to unset session options, preserving explicitly configured values."""
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        is_local = sc.master.startswith("local")
        _set_shuffle_partitions(spark, cores if is_local else max(200, 4 * cores))
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _set_shuffle_partitions(spark: SparkSession, num_partitions: int) -> None:
    for key in (_SHUFFLE_PARTITIONS_KEY, _AUTO_PARTITIONS_KEY):
        spark.conf.set(key, str(num_partitions))


def get_table_size_bytes(df: DataFrame) -> int:
    """Return the size of a table's files, from the statistics Spark collected when listing them."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def scale_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Increase the shuffle partition count to fit the input size, unless the user has set it."""
    spark = df.sparkSession
    current_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    if current_partitions == spark.conf.get(_AUTO_PARTITIONS_KEY, None):
        target_partitions = min(
            get_table_size_bytes(df) // STORED_BYTES_PER_PARTITION, MAX_PARTITIONS
        )
        if target_partitions > int(current_partitions):
            _set_shuffle_partitions(spark, target_partitions)
    return df


def new_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with the same options and case-sensitive column names."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    new_session.conf.set("spark.sql.caseSensitive", "true")
    return new_session


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hubsync-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's scratch space under the shared folder."""
    return f"{get_shared_folder(spark)}/{_scratch_names[-1]}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder for the block and delete it on exit, including staged DataFrames."""
    _scratch_names.append(f"hubsync-{uuid.uuid4().hex}")
    try:
        yield
    finally:
        filesystem, scratch_path = resolve_hadoop_path(
            spark, f"{get_shared_folder(spark)}/{_scratch_names.pop()}"
        )
        filesystem.delete(scratch_path, True)


def stage(rows: DataFrame, label: str, into: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as shared Parquet and read them back, in session ``into`` if given.

    Staging survives executor loss, truncates the lineage, allows column pruning per reader and
    gives Spark accurate size statistics for choosing a join strategy.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return (into or rows.sparkSession).read.schema(rows.schema).parquet(path)


def stage_and_release_shuffle(rows: DataFrame, label: str) -> DataFrame:
    """Stage ``rows`` and eagerly clean up their shuffle files, which can hold all the text data."""
    conf = rows.sparkSession.conf
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = conf.get(cleanup_key)
    conf.set(cleanup_key, "true")
    try:
        return stage(rows, label)
    finally:
        conf.set(cleanup_key, previous_value)


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits actions to a thread pool, and wait for all of them on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent actions concurrently so straggler tasks don't leave the cluster idle."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def create_report_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few job summary records without starting Python workers."""
    records_col = from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records_col))
