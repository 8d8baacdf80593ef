"""Shared file source, Spark defaults and base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hubsync.session import SQL_DEFAULTS, apply_defaults
from hubsync.sinks.files import make_folder
from hubsync.sinks.tables import MergeTable
from hubsync.sources.schemas import SCHEMAS

# Caps the micro-batch size, which also limits how much data a hot key can send to one task.
MAX_BATCH_BYTES = 64 * 2**30

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# State never expires, so use RocksDB to keep it on disk rather than on the heap.
STREAM_DEFAULTS = {
    **SQL_DEFAULTS,
    STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a table's Parquet files recursively from ``folder``, creating it if missing."""
    make_folder(spark, folder)
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[table]).parquet(folder, recursiveFileLookup=True)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and outputs in ``folder``.

    ``inputs`` lists the tables read as streams, ``columns`` the columns used from them, and
    ``needs`` the static sources passed to the constructor.
    """

    inputs: tuple[str, ...]
    columns: tuple[str, ...] = ("*",)
    needs: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark, STREAM_DEFAULTS)
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return a writer for the job's sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with the given trigger options, resuming from any existing checkpoint."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()


class MergeJob(StreamJob):
    """A job that merges each micro-batch of ``changes`` into a keyed table with ``schema``."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeTable(spark, f"{folder}/table", self.schema, self.combine)

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the change records to merge."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce any mix of stored rows and change records to one row per key."""

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Idempotent, so Spark can safely retry it after a failure."""
        self.table.merge(batch_df, batch_id)

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.take_batch)
        )

    def read(self) -> DataFrame:
        return self.table.read()
