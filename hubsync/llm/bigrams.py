"""Bigram counts over word ids, packed with many bigrams per row.

Each row is a chunk with the arrays ``first``, ``second`` and ``n``, plus a grouping ``key``.
Spark shuffles and groups the chunks, and NumPy sums the counts within each group. One row per
bigram would be several times as expensive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hubsync.llm.workers import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    prepare_workers,
    splitmix64,
)
from hubsync.session import stage_and_release_shuffle

BIGRAM_CHUNK_SCHEMA = "key long, size long, first binary, second binary, n binary"

# Approximate maximum number of bigrams per hash bucket.
BUNDLE_SIZE = 2**18

_FIELD_DTYPES = {"first": "<i4", "second": "<i4", "n": "<i8"}
_LOW_32_MASK = 2**32 - 1


def count_bigrams(
    df: DataFrame,
    extract_sequences: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    n_tokens: int,
) -> DataFrame:
    """Count bigrams in word id sequences, wrapping around from each last word to the first.

    Returns one chunk per bucket. Bigrams are bucketed by a hash of both words, so bucket sizes are
    balanced and each word's bigrams are spread evenly across them.
    """
    n_buckets = n_tokens // BUNDLE_SIZE + 1

    def pack_by_bucket(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pack_bigram_chunks(
            splitmix64(pairs) % n_buckets, pairs >> 32, pairs & _LOW_32_MASK, counts
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_ids in (
            sequence for batch in batches for sequence in extract_sequences(batch)
        ):
            yield pack_by_bucket(
                *np.unique(
                    _pack_pairs(np.roll(word_ids, 1), word_ids), return_counts=True
                )
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = counts = np.zeros(0, np.int64)
        for first, second, batch_counts in map(unpacked, batches):
            pairs, inverse = np.unique(
                np.append(pairs, _pack_pairs(first, second)), return_inverse=True
            )
            counts = np.bincount(inverse, np.append(counts, batch_counts))
        yield pack_by_bucket(pairs, counts)

    prepare_workers(df.sparkSession)
    partial_counts = df.mapInArrow(count_partition, BIGRAM_CHUNK_SCHEMA)
    merged_counts = partial_counts.groupBy("key").applyInArrow(
        merge_counts, BIGRAM_CHUNK_SCHEMA
    )
    return stage_and_release_shuffle(merged_counts.coalesce(n_buckets), "bigrams")


def pack_bigram_chunks(keys: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
    """Pack the ``first``, ``second`` and ``n`` arrays into one chunk per key."""
    order = np.argsort(downcast_unsigned(keys), kind="stable")
    keys, sizes = np.unique(keys[order], return_counts=True)
    packed = {
        name: to_binary_array(field.astype(dtype)[order], lengths_to_offsets(sizes))
        for (name, dtype), field in zip(_FIELD_DTYPES.items(), fields)
    }
    return pa.record_batch({"key": keys.astype(np.int64), "size": sizes, **packed})


def unpacked(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Unpack a batch of chunks into flat ``first``, ``second`` and ``n`` arrays."""
    return [
        flatten_bytes(batch[name])[0].view(dtype)
        for name, dtype in _FIELD_DTYPES.items()
    ]


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | second
