"""Align the tokens that two tokenizers, A and B, produce for the same texts.

The cumulative sums of the token lengths give each token's end byte offset. A hash table from B's
end offsets to its token indexes is probed with A's, yielding the shared boundaries in ascending
order. These split both id lists into groups that decode to the same bytes. Each group yields a
link: its last A token and last B token, the only two in the group with the same end offset.

Texts are never shuffled. Only the counts of linked id pairs are, and there are few such pairs at any
corpus size: when two tokens end at the same offset, one is a suffix of the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hubsync.llm.tokenizing import Tokenizer
from hubsync.llm.workers import (
    to_binary_array,
    make_arrow_udf,
    flatten_bytes,
    lengths_to_offsets,
    prepare_workers,
    slice_by_bytes,
)
from hubsync.operators.grouping import aggregate_by

_ALIGNMENT_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long,
    ids_a binary, ids_b binary, cuts binary, links binary, groups string"""
_LINK_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
# Delimiter after an id in the groups string: within a list, at the end of A's list, at the end of
# B's list, and at the end of a document.
_DELIMITERS = (",", "|", ";", "")
_SLICE_BYTES = 2**20


def align_tokens(
    docs: DataFrame, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer, id_bytes: int = 4
) -> DataFrame:
    """Encode each ``text``, prefixed with a space, with both tokenizers and align the tokens.

    Each output row has ``doc_id``, the counts ``n_a``, ``n_b`` and ``n_groups``, and a ``groups``
    string such as ``5,6|7;8|9,10``. The binary columns hold little-endian unsigned integers:
    ``ids_a``, ``ids_b`` and the id pairs in ``links`` use ``id_bytes`` per id, and ``cuts`` holds
    the cumulative A and B token counts at the end of each group, four bytes each.

    A text yields no tokens if it is null, empty or invalid UTF-8, or if either tokenizer fails to
    round-trip it. All other texts are aligned without truncation. Rows are processed independently,
    even with null or duplicate ids. Other columns are ignored, and empty input gives empty output.
    """
    if (
        id_bytes not in (2, 4)
        or max(len(tokenizer_a.spellings), len(tokenizer_b.spellings)) > 256**id_bytes
    ):
        raise ValueError(
            "id_bytes must be 2 or 4, and enough for the ids of both tokenizers."
        )
    prepare_workers(docs.sparkSession)
    tokenizers = docs.sparkSession.sparkContext.broadcast((tokenizer_a, tokenizer_b))
    texts = docs.selectExpr(
        "CAST(doc_id AS long)",
        "concat(' ', coalesce(try_validate_utf8(text), '')) AS text",
    )
    return texts.mapInArrow(
        partial(_align_batches, tokenizers=tokenizers, id_bytes=id_bytes),
        _ALIGNMENT_SCHEMA,
    )


def count_alignment_links(aligned: DataFrame, id_bytes: int = 4) -> DataFrame:
    """Return the count ``n`` and an ``is_best`` flag for each linked (``id_a``, ``id_b``) pair.

    The best pairs for a B id are those with its highest count; they map B's vocabulary onto A's.
    """
    prepare_workers(aligned.sparkSession)
    count_partition = partial(_count_links, id_bytes=id_bytes)
    partial_counts = aligned.select("links").mapInArrow(
        count_partition, "id_a long, id_b long, n long"
    )
    counts = aggregate_by(partial_counts, ["id_a", "id_b"], "sum(n) AS n")
    return counts.selectExpr("*", "n = max(n) OVER (PARTITION BY id_b) AS is_best")


def score_links(aligned: DataFrame, counts: DataFrame, id_bytes: int = 4) -> DataFrame:
    """Add ``n_links``, ``n_best`` (links that are a best pair) and ``count_sum`` (over all links).

    ``counts`` is the output of ``count_alignment_links`` for this or another corpus; missing pairs
    count as 0. It is small enough to broadcast, with at most one pair per token and suffix token.
    """
    counts_table = counts.toArrow()
    pairs = _stack_pairs(
        counts_table["id_a"].to_numpy(),
        counts_table["id_b"].to_numpy(),
        f"<u{id_bytes}",
    )
    scores = [np.append(counts_table[name].to_numpy(), 0) for name in ("is_best", "n")]
    lookup = aligned.sparkSession.sparkContext.broadcast(
        (_encode_id_pairs(pairs, id_bytes), scores)
    )

    def score_batch(links: pa.Array) -> pa.Array:
        (data, offsets), (pair_keys, scores) = flatten_bytes(links), lookup.value
        indices = (
            pc.index_in(_encode_id_pairs(data, id_bytes), pair_keys)
            .fill_null(-1)
            .to_numpy()
        )
        offsets //= 2 * id_bytes
        prefix_sums = [
            offsets,
            *(lengths_to_offsets(values[indices])[offsets] for values in scores),
        ]
        return pa.StructArray.from_arrays(
            map(np.diff, prefix_sums), _LINK_SCORE_COLUMNS
        )

    result_schema = ", ".join(f"{name} long" for name in _LINK_SCORE_COLUMNS)
    score_udf = make_arrow_udf(
        aligned.sparkSession, score_batch, result_schema, 8 * _SLICE_BYTES
    )
    scored = aligned.withColumn("n_links", score_udf(col("links")))
    return scored.withColumns(
        {name: col("n_links")[name] for name in _LINK_SCORE_COLUMNS}
    )


def _align_batches(
    batches: Iterator[pa.RecordBatch], tokenizers: Broadcast, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in slice_by_bytes(batch["text"].cast(pa.string()), _SLICE_BYTES):
            columns = _align_texts(texts, *tokenizers.value, f"<u{id_bytes}")
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].slice(row_offset, len(texts)), **columns}
            )
            row_offset += len(texts)


def _align_texts(
    texts: pa.Array, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer, id_dtype: str
) -> dict:
    """Align the texts as one concatenated sequence.

    Every text boundary is a token boundary for both tokenizers, so no group spans two texts.
    """
    (ids_a, offsets_a, ends_a), (ids_b, offsets_b, ends_b) = _tokenize_losslessly(
        texts, tokenizer_a, tokenizer_b
    )
    index_in_b = pc.index_in(ends_a, pa.array(ends_b)).fill_null(-1).to_numpy()
    last_a = np.flatnonzero(index_in_b >= 0)
    last_b = index_in_b[last_a]

    offsets = last_a.searchsorted(offsets_a)
    n_groups = np.diff(offsets)
    group_ends = (last_a + 1, last_b + 1)
    doc_starts = np.repeat(
        _stack_pairs(offsets_a, offsets_b, "<u4")[:-1], n_groups, axis=0
    )
    id_strings = _build_id_strings(
        max(len(tokenizer_a.spellings), len(tokenizer_b.spellings))
    )
    return {
        "n_a": np.diff(offsets_a),
        "n_b": np.diff(offsets_b),
        "n_groups": n_groups,
        "ids_a": to_binary_array(ids_a.astype(id_dtype), offsets_a),
        "ids_b": to_binary_array(ids_b.astype(id_dtype), offsets_b),
        "cuts": to_binary_array(
            (_stack_pairs(*group_ends, "<u4") - doc_starts).ravel(), 2 * offsets
        ),
        "links": to_binary_array(
            _stack_pairs(ids_a[last_a], ids_b[last_b], id_dtype).ravel(), 2 * offsets
        ),
        "groups": _format_groups(
            ids_a, ids_b, *group_ends, offsets_a + offsets_b, id_strings
        ),
    }


def _stack_pairs(values_a: np.ndarray, values_b: np.ndarray, dtype: str) -> np.ndarray:
    return np.stack([values_a, values_b], axis=1, dtype=dtype, casting="unsafe")


def _tokenize_losslessly(
    texts: pa.Array, *tokenizers: Tokenizer
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tokenizer's token ids, per-text offsets into them, and token end byte offsets."""
    encodings = [tokenizer.encode(texts) for tokenizer in tokenizers]
    is_valid = pc.binary_length(texts).to_numpy() > 1
    for tokenizer, ids in zip(tokenizers, encodings):
        decoded = _concat_pieces(
            tokenizer.spellings, ids.flatten(), lengths_to_offsets(ids.value_lengths())
        )
        is_valid &= pc.equal(decoded, texts.cast(pa.binary())).to_numpy(
            zero_copy_only=False
        )
    for tokenizer, ids in zip(tokenizers, encodings):
        n_tokens = ids.value_lengths().to_numpy()
        valid_ids = ids.flatten().to_numpy()[np.repeat(is_valid, n_tokens)]
        lengths = pc.binary_length(tokenizer.spellings).to_numpy()
        yield valid_ids, lengths_to_offsets(n_tokens * is_valid), np.cumsum(
            lengths[valid_ids], dtype=np.int32
        )


def _format_groups(
    ids_a: np.ndarray,
    ids_b: np.ndarray,
    group_ends_a: np.ndarray,
    group_ends_b: np.ndarray,
    offsets: np.ndarray,
    id_strings: pa.Array,
) -> pa.Array:
    """Build the ``groups`` strings by interleaving both id lists.

    Each id's position is shifted by the number of ids from the other list that precede it.
    """
    interleaved = np.empty(len(ids_a) + len(ids_b), np.int32)
    sides = (
        (ids_a, group_ends_a, np.append(0, group_ends_b)[:-1]),
        (ids_b, group_ends_b, group_ends_a),
    )
    for delimiter_index, (ids, group_ends, other_offsets) in enumerate(sides, 1):
        position_deltas = np.ones(len(ids), np.int32)
        position_deltas[np.append(0, group_ends)[:-1]] = (
            np.diff(other_offsets, prepend=1) + 1
        )
        string_indices = ids * len(_DELIMITERS)
        string_indices[group_ends - 1] += delimiter_index
        interleaved[np.cumsum(position_deltas)] = string_indices
    interleaved[np.unique(offsets)[1:] - 1] += 1
    return _concat_pieces(id_strings, interleaved, offsets).view(pa.string())


def _concat_pieces(
    pieces: pa.Array, indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the pieces at ``indices`` into one value per pair of consecutive offsets."""
    _, byte_offsets, data = pieces.take(indices).buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32)[offsets]
    return to_binary_array(np.frombuffer(data or b"", np.uint8), byte_offsets)


@cache
def _build_id_strings(n_ids: int) -> pa.Array:
    return pa.array(
        f"{token_id}{delimiter}"
        for token_id in range(n_ids)
        for delimiter in _DELIMITERS
    )


def _encode_id_pairs(packed_ids: np.ndarray, id_bytes: int) -> pa.Array:
    """Reinterpret each pair of packed ids as a single integer key."""
    return pa.array(packed_ids.ravel().view(f"<u{2 * id_bytes}"))


def _count_links(
    batches: Iterator[pa.RecordBatch], id_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair_keys, counts = pc.value_counts(
            _encode_id_pairs(flatten_bytes(batch["links"])[0], id_bytes)
        ).flatten()
        id_a, id_b = (
            pair_keys.to_numpy().view(f"<u{id_bytes}").astype(np.int64).reshape(-1, 2).T
        )
        yield pa.record_batch({"id_a": id_a, "id_b": id_b, "n": counts})
