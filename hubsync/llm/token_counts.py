"""Count tokens per document in flat, unindexed token files.

Each file is a sequence of little-endian token IDs with a separator ID after each document. Files
are split into blocks that are scanned for separators in parallel. A prefix scan then gives each
block the number of preceding documents and the end offset of the last one, which resolves documents
that span block boundaries.

Tasks read their blocks as byte ranges with PyArrow, so file size is unlimited. Filesystems that
only Spark can access fall back to Spark's reader, which loads whole files of at most 2 GB.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from string import punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from hubsync.llm.scans import prefix_scan
from hubsync.llm.workers import prepare_workers
from hubsync.session import stage
from hubsync.sinks.files import resolve_hadoop_path

BLOCK_TOKENS = 2**22
BLOCKS_PER_TASK = 8

_SCANNED_BLOCK_SCHEMA = (
    "file string, file_tokens long, block_start long, ends array<long>"
)


def count_tokens(
    spark: SparkSession,
    input_dir: str,
    separator: int,
    id_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return the location and token count of each document in the files under ``input_dir``.

    The columns are ``file`` (a URI), ``document`` (zero-based index within the file), ``start``
    (offset of the first token), ``n_tokens`` (excluding the separator) and ``terminated``.
    Consecutive separators produce an empty document, and tokens after the last separator form an
    unterminated one. Documents can span any number of blocks, but not files, and are not
    deduplicated. A truncated trailing ID is ignored. Empty files and directories produce no rows.
    """
    prepare_workers(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(input_dir)
    )
    files = listing.selectExpr(
        "_metadata.file_path AS file",
        f"length DIV {id_bytes} AS file_tokens",
        "content",
    ).filter("file_tokens > 0")
    files = files.selectExpr(
        "*", f"sequence(0L, file_tokens - 1, {block_tokens}L) AS starts"
    )
    if _is_arrow_accessible(spark, input_dir):
        blocks = _plan_block_reads(files)
    else:
        blocks = _split_files_into_blocks(files, id_bytes, block_tokens)
    scan_blocks = partial(
        _find_separators,
        separator=separator,
        id_bytes=id_bytes,
        block_tokens=block_tokens,
    )
    scanned = blocks.mapInArrow(scan_blocks, _SCANNED_BLOCK_SCHEMA)
    block_stats = scanned.selectExpr(
        "*", "size(ends) AS documents", "array_max(ends) AS last_end"
    )

    cumulative_stats = prefix_scan(
        stage(block_stats, "separators"),
        ["file"],
        ["block_start"],
        ["documents"],
        ["last_end"],
    )
    documents = cumulative_stats.selectExpr(
        "file",
        "file_tokens",
        "documents_before",
        "posexplode(transform(ends, (at, n) -> named_struct('stop', at, 'start', "
        "coalesce(get(ends, n - 1), last_end_before, -1) + 1))) AS (n, span)",
    )
    return documents.selectExpr(
        "file",
        "documents_before + n AS document",
        "span.start",
        "span.stop - span.start AS n_tokens",
        "span.stop < file_tokens AS terminated",
    )


def _plan_block_reads(files: DataFrame) -> DataFrame:
    blocks = files.selectExpr("file", "file_tokens", "explode(starts) AS block_start")
    # Each row is tiny but triggers a large read, so set the partition count explicitly.
    return blocks.repartition(max(-(-blocks.count() // BLOCKS_PER_TASK), 1))


def _split_files_into_blocks(
    files: DataFrame, id_bytes: int, block_tokens: int
) -> DataFrame:
    data_expr = f"substring(bytes, at * {id_bytes} + 1, {block_tokens * id_bytes})"
    block_expr = f"named_struct('block_start', at, 'data', {data_expr})"
    # Bind the content to a lambda argument; a column reference would copy the whole file per block.
    blocks_expr = (
        f"transform(array(content), bytes -> transform(starts, at -> {block_expr}))[0]"
    )
    return files.selectExpr("file", "file_tokens", f"inline_outer({blocks_expr})")


def _find_separators(
    batches: Iterator[pa.RecordBatch], separator: int, id_bytes: int, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        start = block["block_start"]
        file_tokens = block["file_tokens"]
        n_tokens = min(block_tokens, file_tokens - start)
        data = block.pop("data", None) or _read(
            block["file"], start * id_bytes, n_tokens * id_bytes
        )
        token_ids = np.frombuffer(data, f"<u{id_bytes}", count=n_tokens)
        ends = start + np.flatnonzero(token_ids == separator)
        if start + n_tokens == file_tokens and token_ids[-1] != separator:
            ends = np.append(ends, file_tokens)
        yield pa.RecordBatch.from_pylist([{**block, "ends": ends}])


def _read(uri: str, offset: int, size: int) -> bytes:
    filesystem, path = _resolve_arrow_path(uri)
    with filesystem.open_input_file(path) as file:
        return file.read_at(size, offset)


def _is_arrow_accessible(spark: SparkSession, directory: str) -> bool:
    hadoop_fs, path = resolve_hadoop_path(spark, directory)
    try:
        arrow_fs, path = _resolve_arrow_path(
            hadoop_fs.makeQualified(path).toUri().toString()
        )
        return arrow_fs.get_file_info(path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    # Hadoop leaves non-ASCII characters unescaped in URIs, which PyArrow rejects.
    return FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=punctuation)
    )
