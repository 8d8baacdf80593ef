"""Convert chat windows to training inputs: token ids and a per-token loss mask."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from hubsync.llm.bpe import encode
from hubsync.llm.vocabulary import Vocabulary
from hubsync.llm.workers import to_binary_array, flatten_bytes, lengths_to_offsets

# Start and end offsets of each non-empty loss span, converted from code points to bytes.
_LOSS_SPAN_OFFSETS_SQL = """flatten(transform(filter(loss_spans, span -> span.start < span.end),
    span -> array(octet_length(left(text, span.start)), octet_length(left(text, span.end)))))"""


def tokenize_windows(windows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``loss_mask`` to the output of ``format_chats``, without a shuffle.

    Ids are 4-byte little-endian integers. The mask has one byte per token: 1 if the token overlaps
    a loss span, even if it extends into an adjacent marker, and 0 otherwise. Repeated history and
    empty responses therefore have no targets. Windows are never truncated. Existing columns pass
    through unless they share an output column's name, and empty input gives empty output.
    """
    token_lengths = pc.binary_length(vocabulary.spellings[:-1]).to_numpy()
    broadcast_lengths = windows.sparkSession.sparkContext.broadcast(token_lengths)

    def compute_mask(ids: pa.Array, span_offsets: pa.Array) -> pa.Array:
        return _compute_loss_mask(ids, span_offsets, broadcast_lengths.value)

    encoded = encode(windows, vocabulary, match_special=False)
    loss_mask = arrow_udf(compute_mask, "binary")(
        "token_ids", expr(_LOSS_SPAN_OFFSETS_SQL)
    )
    return encoded.withColumn("loss_mask", loss_mask)


def _compute_loss_mask(
    ids: pa.Array, span_offsets: pa.Array, token_lengths: np.ndarray
) -> pa.Array:
    """Flag the tokens that overlap a loss span.

    A token overlaps a span if more spans start before its end than end at or before its start.
    """
    data, offsets = flatten_bytes(ids)
    offsets = offsets // 4
    token_offsets = lengths_to_offsets(token_lengths[data.view("<u4")])
    window_starts = np.repeat(
        token_offsets[offsets[:-1]], span_offsets.value_lengths().to_numpy()
    )
    starts, ends = (span_offsets.flatten().to_numpy() + window_starts).reshape(-1, 2).T
    mask = starts.searchsorted(token_offsets[1:]) > ends.searchsorted(
        token_offsets[:-1], "right"
    )
    return to_binary_array(mask.astype(np.uint8), offsets)
