"""Utilities for running the operators' NumPy code in Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from hubsync.session import apply_defaults, get_shared_folder
from hubsync.sinks.files import resolve_hadoop_path, new_run_id

ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Approximate number of small rows needed to amortize the overhead of a task and its output file.
ROWS_PER_TASK = 2**18

_prepared_sessions = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to the Python workers.

    The sources are sent as a small zip file, kept in the shared folder for executors added later.
    """
    apply_defaults(spark, ARROW_DEFAULTS)
    if spark.sparkContext in _prepared_sessions:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("hubsync"), "hubsync"):
            archive.writestr(name, source)
    filesystem, path = resolve_hadoop_path(
        spark, f"{get_shared_folder(spark)}/hubsync-{new_run_id()}.zip"
    )
    stream = filesystem.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(filesystem.makeQualified(path).toString())
    _prepared_sessions.add(spark.sparkContext)


def _iter_source_files(directory, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def repartition_by_row_count(df: DataFrame, n_rows: int = 0) -> DataFrame:
    """Coalesce shuffle output to one partition per core, or more if ``n_rows`` requires it.

    The shuffle partition count is tuned for the full texts; most derived tables are much smaller.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(n_cores, n_rows // ROWS_PER_TASK))


def make_arrow_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to a string or binary column in slices.

    The UDF is marked nondeterministic only to prevent Spark from evaluating it twice per row.
    """

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(chunk) for chunk in slice_by_bytes(values, slice_bytes)]
        )

    prepare_workers(spark)
    return arrow_udf(apply, return_type).asNondeterministic()


def slice_by_bytes(values: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` bytes without splitting any value."""
    _, offsets = flatten_bytes(values)
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(values)]):
        yield values.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array and the offsets delimiting its values."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the concatenated text, its code points and the offsets that delimit each text."""
    joined_text = flatten_bytes(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    return (
        joined_text,
        code_points,
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, given in elements."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value to 64 bits using the output function of the SplitMix64 generator."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
