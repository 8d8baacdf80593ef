"""Exact deduplication using composable polynomial fingerprints.

A text's bytes are the coefficients of a polynomial, and its fingerprint is that polynomial's
value at a few points. Since ``P(a + b) = P(a) + x^len(a) * P(b)``, chunks can be hashed
independently, shifted by their offsets and summed. Matching fingerprints only identify candidate
duplicates: each is then verified, chunk by chunk, against the document that would be kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from hubsync.llm.corpus import with_join_hint, deduplicate_by_doc_id, exclude_documents
from hubsync.llm.workers import flatten_bytes, prepare_workers
from hubsync.operators.grouping import aggregate_by
from hubsync.operators.joins import lookup, with_membership_flag
from hubsync.session import MAX_PARTITIONS, stage

PRIME = 2**31 - 1
# Arbitrary evaluation points below the prime. Each adds 31 bits to the fingerprint.
HASH_BASES = (1_103_515_245, 742_938_285, 950_706_376)
CHUNK_BYTES = 64 * 1024
# A longer chunk could overflow the 64-bit sum of its terms.
MAX_CHUNK_BYTES = 2**24
COPIES_PER_SALT = 256


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, points: Sequence[int] = HASH_BASES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Texts of any length are compared byte for byte, and the highest ``doc_id`` in each group is
    kept. Null text is treated as empty. Rows with a null id are dropped, rows with the same id
    count once, and other columns are ignored. Empty input produces empty output.
    """
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    duplicates = _find_verified_duplicates(texts, chunk_bytes, points)
    groups = texts.select("doc_id").join(with_join_hint(duplicates), "doc_id", "left")
    return groups.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keep_id, doc_id) = doc_id AS kept",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = _find_verified_duplicates(
        docs.select("doc_id", "text"), CHUNK_BYTES, HASH_BASES
    )
    return exclude_documents(docs, duplicates.filter("doc_id <> keep_id"))


def fingerprint_chunks(
    chunks: DataFrame, points: Sequence[int] = HASH_BASES
) -> DataFrame:
    """Compute a ``fingerprint`` per ``doc_id`` from rows of ``doc_id``, ``offset`` and ``chunk``.

    The result is independent of chunk boundaries and partitioning.
    """
    prepare_workers(chunks.sparkSession)
    hash_columns = [f"at_{index}" for index in range(len(points))]
    columns = ["doc_id", "n_bytes", *hash_columns]
    hashed = chunks.select("doc_id", "offset", "chunk").mapInArrow(
        partial(_hash_chunks, points=points, columns=columns),
        ", ".join(f"{column} long" for column in columns),
    )
    sums_expr = ", ".join(
        f"sum({column}) % {PRIME} AS {column}" for column in hash_columns
    )
    return aggregate_by(
        hashed,
        ["doc_id"],
        f"struct(sum(n_bytes) AS n_bytes, {sums_expr}) AS fingerprint",
    )


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], points: Sequence[int], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    powers = np.empty((len(points), 0), np.int64)
    for batch in batches:
        data, offsets = flatten_bytes(batch["chunk"])
        lengths = np.diff(offsets)
        if (max_length := int(lengths.max())) > MAX_CHUNK_BYTES:
            raise ValueError(f"A chunk may have at most {MAX_CHUNK_BYTES} bytes.")
        if max_length > powers.shape[1]:
            powers = _modular_powers(
                points, np.arange(1 << (max_length - 1).bit_length())
            )
        sums = [
            powers[:, : len(chunk)] @ chunk for chunk in np.split(data, offsets[1:-1])
        ]
        shifted = (
            np.array(sums).T
            % PRIME
            * _modular_powers(points, batch["offset"].to_numpy())
            % PRIME
        )
        yield pa.record_batch(
            [batch["doc_id"].cast(pa.int64()), lengths, *shifted], names=columns
        )


def _modular_powers(points: Sequence[int], exponents: np.ndarray) -> np.ndarray:
    """Raise each point to each exponent modulo ``PRIME``, using repeated squaring."""
    result = np.ones((len(points), len(exponents)), np.int64)
    square = np.array(points, np.int64)[:, None]
    for bit in range(int(exponents.max()).bit_length()):
        result = np.where(exponents >> bit & 1, result * square % PRIME, result)
        square = square * square % PRIME
    return result


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into rows of ``offset`` and ``chunk``. Empty text yields one empty chunk."""
    other_columns = [column for column in texts.columns if column != "text"]
    offsets_expr = f"sequence(0, greatest(length(bytes) - 1, 0), {chunk_bytes})"
    chunk_expr = (
        f"named_struct('offset', at, 'chunk', substring(bytes, at + 1, {chunk_bytes}))"
    )
    # Bind the bytes to a lambda argument: a column reference would copy them all for each chunk.
    bytes_expr = "array(CAST(coalesce(text, '') AS binary))"
    chunks_expr = f"transform({bytes_expr}, bytes -> transform({offsets_expr}, at -> {chunk_expr}))[0]"
    return texts.selectExpr(*other_columns, f"inline_outer({chunks_expr})")


def _find_verified_duplicates(
    texts: DataFrame, chunk_bytes: int, points: Sequence[int]
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` and ``group_size`` for documents whose text is not unique.

    False positives from hash collisions are regrouped among themselves until none remain.
    """
    is_long = coalesce(octet_length("text"), lit(0)) > chunk_bytes
    long_text_chunks = _split_into_chunks(
        texts.filter(is_long), chunk_bytes
    ).repartition("doc_id", "offset")
    chunks = _split_into_chunks(texts.filter(~is_long), chunk_bytes).unionByName(
        long_text_chunks
    )
    fingerprints = stage(fingerprint_chunks(chunks, points), "fingerprints")
    candidates = _find_duplicate_candidates(
        fingerprints.selectExpr("*", "0 AS refuted")
    )
    while not (
        false_positives := _find_false_positives(texts, candidates, chunk_bytes)
    ).isEmpty():
        flagged = with_membership_flag(
            candidates, false_positives, ["doc_id"], "differs"
        )
        mismatch_count_expr = "refuted + int(differs) AS refuted"
        candidates = _find_duplicate_candidates(
            flagged.selectExpr("doc_id", "fingerprint", mismatch_count_expr)
        )
    return candidates.select("doc_id", "keep_id", "group_size")


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return documents that share a fingerprint and a failed-verification count (``refuted``)."""
    keys = ["fingerprint", "refuted"]
    groups = aggregate_by(
        fingerprints, keys, "max(doc_id) AS keep_id", "count(*) AS group_size"
    )
    return stage(
        lookup(fingerprints, groups.filter("group_size > 1"), keys, "inner"), "nominees"
    )


def _find_false_positives(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return ids of candidates that differ from the kept document. Assumes equal text lengths."""
    ids = with_join_hint(candidates.select("doc_id", "keep_id", "group_size"))
    chunks = stage(_split_into_chunks(texts.join(ids, "doc_id"), chunk_bytes), "chunks")
    return (
        join_original_chunks(chunks)
        .filter("chunk <> original")
        .select("doc_id")
        .distinct()
    )


def join_original_chunks(chunks: DataFrame) -> DataFrame:
    """Join each chunk of a duplicate to the kept document's ``original`` chunk at the same offset.

    Duplicates compress so well that Spark's size-based skew detection would miss a large group.
    They are therefore salted based on ``group_size``, with the originals replicated for each salt.
    """
    n_salts_expr = f"least(ceil(group_size / {COPIES_PER_SALT}), {MAX_PARTITIONS})"
    originals = chunks.filter("doc_id = keep_id").selectExpr(
        "keep_id",
        "offset",
        f"explode(sequence(0, {n_salts_expr} - 1)) AS salt",
        "chunk AS original",
    )
    duplicates = chunks.filter("doc_id <> keep_id").selectExpr(
        "keep_id",
        "offset",
        f"pmod(xxhash64(doc_id), {n_salts_expr}) AS salt",
        "doc_id",
        "chunk",
    )
    return duplicates.join(originals.hint("merge"), ["keep_id", "offset", "salt"]).drop(
        "salt"
    )
