"""Tables stored as versioned folders.

Each write goes to a new folder and is committed once Spark writes its ``_SUCCESS`` marker.
A failed job therefore leaves the previous version intact, a job can overwrite a table it is
reading, and nothing is renamed or deleted. Retention of old versions is up to the storage owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hubsync.functions.sql import is_in
from hubsync.operators.upsert import align_to_schema
from hubsync.sinks import files
from hubsync.sinks.formats import PARQUET, Format


class _VersionedFolders:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        format: Format = PARQUET,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.format = format

    def folders(self) -> dict[int, str]:
        """Return the committed folders keyed by version, oldest first."""
        markers = files.glob_paths(self.spark, f"{self.path}/[0-9]*-*/_SUCCESS")
        folders = (marker.removesuffix("/_SUCCESS") for marker in markers)
        return {
            int(folder.rsplit("/", 1)[1].split("-")[0]): folder for folder in folders
        }

    def next_number(self) -> int:
        """Return the version number following the latest committed version."""
        return max(self.folders(), default=0) + 1

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read ``folders``. If there are none, return an empty DataFrame (requires a schema)."""
        if folders:
            reader = self.spark.read.options(**self.format.read)
            return reader.load(list(folders), self.format.name, self.schema)
        if self.schema is None:
            raise FileNotFoundError(f"No complete table at {self.path}")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _write(self, version: int, rows: DataFrame, partition_by: Sequence[str]) -> str:
        folder = f"{self.path}/{version:08d}-{uuid.uuid4().hex[:8]}"
        if partition_by:
            # An empty partitioned write produces no files to infer the schema from.
            files.write_json_file(
                self.spark, f"{folder}.schema.json", rows.schema.jsonValue()
            )
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            **self.format.write,
        }
        rows.write.save(
            folder, self.format.name, partitionBy=list(partition_by) or None, **options
        )
        return folder


class Table(_VersionedFolders):
    """A table written as full snapshots, where the latest committed version is current."""

    def location(self) -> str | None:
        """Return the current snapshot's folder, or None if nothing has been committed."""
        return next(reversed(self.folders().values()), None)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        location = self.location()
        if location and self.schema is None:
            schema_json = files.read_json_file(self.spark, f"{location}.schema.json")
            self.schema = schema_json and StructType.fromJson(schema_json)
        return self.read_folders([location] if location else [])

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` as a new snapshot and read it back."""
        folder = self._write(self.next_number(), rows, partition_by)
        self.schema = rows.schema
        return self.read_folders([folder])

    def beside(self, name: str) -> str:
        """Return a sidecar path that is versioned with the current snapshot."""
        return f"{self.location()}.{name}"


class OverlayTable:
    """A keyed table stored as a set of changes on top of ``seed``.

    Write cost scales with the accumulated changes, regardless of the seed's size.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, seed: DataFrame):
        self._changes = Table(
            spark, path, StructType([*seed.schema]).add("removed", "boolean")
        )
        self._key = key
        self._seed = seed

    def put(self, rows: DataFrame) -> None:
        """Upsert ``rows`` by key, treating those where ``removed`` is true as tombstones."""
        existing_df = self._changes.read()
        unchanged_df = existing_df.join(rows.select(self._key), self._key, "left_anti")
        self._changes.replace(
            align_to_schema(rows, existing_df).unionByName(unchanged_df)
        )

    def read(self) -> DataFrame:
        """Return the seed with all upserts and deletes applied."""
        if not self._changes.location():
            return self._seed
        changes_df = self._changes.read()
        unchanged_df = self._seed.join(changes_df, self._key, "left_anti").select(
            self._seed.columns
        )
        return unchanged_df.unionByName(
            changes_df.filter("removed IS NOT TRUE").drop("removed")
        )


class PartitionedTable(_VersionedFolders):
    """A table partitioned by ``partition_col`` whose partitions are overwritten independently.

    Values of overwritten partitions must be alphanumeric. ``seed`` is the initial data.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_col: str, seed: DataFrame
    ):
        super().__init__(spark, path, seed.schema)
        self._column = partition_col
        self._seed = seed

    def replace_parts(self, rows: DataFrame) -> DataFrame:
        """Atomically overwrite the partitions present in ``rows`` and read them back."""
        partitioned_df = rows.selectExpr("*", f"{self._column} AS part")
        folder = self._write(self.next_number(), partitioned_df, ["part"])
        return (
            self.spark.read.schema(partitioned_df.schema).parquet(folder).drop("part")
        )

    def read(self) -> DataFrame:
        """Read the latest version of each partition."""
        paths_per_version = (
            files.glob_paths(self.spark, f"{folder}/part=*")
            for folder in self.folders().values()
        )
        latest_partitions = {
            path.rsplit("=", 1)[1]: path
            for paths in paths_per_version
            for path in paths
        }
        if not latest_partitions:
            return self._seed
        unchanged_df = self._seed.filter(
            f"{is_in(self._column, latest_partitions)} IS NOT TRUE"
        )
        return unchanged_df.unionByName(
            self.read_folders(list(latest_partitions.values()))
        )


class AppendLog(_VersionedFolders):
    """An append-only table with idempotent writes keyed by batch id."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, format: Format = PARQUET
    ):
        super().__init__(spark, path, schema, format)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch, projected to the table's columns, unless its id is already committed.

        A replayed batch is still evaluated, because streaming state would not advance otherwise.
        """
        if files.glob_paths(self.spark, f"{self.path}/{batch_id:08d}-*/_SUCCESS"):
            rows.write.format("noop").mode("append").save()
        else:
            self._write(
                batch_id, rows.selectExpr(*StructType.fromDDL(self.schema).names), ()
            )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_folders(list(self.folders().values()))


class MergeTable:
    """A keyed merge-on-read table whose write cost scales with the batch rather than the table.

    ``combine`` reduces rows to one per key, and must give the same result however they were
    batched and pre-aggregated. Batches are stored reduced and merged on read; after
    ``fold_after`` batches they are compacted into a new base. ``seed`` is the initial data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        seed: DataFrame | None = None,
        fold_after: int = 32,
    ):
        self._bases = AppendLog(spark, f"{path}/folded", schema)
        self._changes = AppendLog(spark, f"{path}/changes", schema)
        self._combine = combine
        self._seed = seed
        self._fold_after = fold_after

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch. Previously merged batch ids are skipped, so retries are idempotent."""
        self.merge_reduced(self._combine(rows), batch_id)

    def merge_reduced(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch that already has one row per key, using the next batch id by default."""
        batch_id = self._changes.next_number() if batch_id is None else batch_id
        self._changes.append(batch_id, rows)
        if batch_id - max(self._bases.folders(), default=0) >= self._fold_after:
            self._bases.append(max(self._changes.folders()), self.read())

    def stored_rows(self) -> DataFrame:
        """Return the base and later changes unmerged, for callers that reduce them anyway."""
        base_batch_id, base_folder = max(
            self._bases.folders().items(), default=(-1, None)
        )
        change_folders = [
            folder
            for batch_id, folder in self._changes.folders().items()
            if batch_id > base_batch_id
        ]
        if base_folder:
            return self._changes.read_folders([base_folder, *change_folders])
        changes_df = self._changes.read_folders(change_folders)
        return changes_df if self._seed is None else self._seed.unionByName(changes_df)

    def read(self) -> DataFrame:
        """Read the merged table, with one row per key."""
        return self._combine(self.stored_rows())
