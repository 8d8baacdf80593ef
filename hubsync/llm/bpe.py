"""Byte-pair encoding (BPE) using speculative matching with verification, plus decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder
therefore proposes tokens by greedy longest match, validates all adjacent pairs at once, and falls
back to rank-ordered merging only for words with an invalid pair. Words are deduplicated per slice.

Ids are packed as little-endian unsigned integers, which ``numpy.frombuffer`` reads without a copy.
Rows are processed independently: there is no shuffle, duplicates are preserved, and empty input
gives empty output. Nulls are treated as empty and texts are never truncated. All other columns
pass through, except that existing columns with an output column's name are overwritten.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hubsync.llm.corpus import sanitize_text
from hubsync.llm.vocabulary import Vocabulary, split_words
from hubsync.llm.workers import (
    to_binary_array,
    make_arrow_udf,
    flatten_bytes,
    expand_ranges,
)

# Longer words would become stragglers in the vectorized steps shared by all words in a batch.
LONG_WORD_BYTES = 128

_NO_MERGE = 2**30
_LOW_32_MASK = 2**32 - 1
# Larger slices deduplicate words better, but encoding one takes about 30x its size in memory.
_SLICE_BYTES = 2**20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_bytes: int = 4,
    match_special: bool = True,
) -> DataFrame:
    """Encode ``text`` as ``token_ids``. Special tokens are plain text unless ``match_special``."""
    if len(vocabulary.ranks) > 256**id_bytes:
        raise ValueError(f"The vocabulary's ids don't fit into {id_bytes} bytes.")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def encode_batch(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts, id_bytes, match_special)

    encode_udf = make_arrow_udf(docs.sparkSession, encode_batch, "binary", _SLICE_BYTES)
    return docs.withColumn("token_ids", encode_udf(sanitize_text()))


def decode(df: DataFrame, vocabulary: Vocabulary, id_bytes: int = 4) -> DataFrame:
    """Decode ``token_ids`` as ``decoded``, skipping unknown ids. Invalid UTF-8 becomes U+FFFD."""
    spellings = df.sparkSession.sparkContext.broadcast(vocabulary.spellings)

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        return _spell(packed_ids, spellings.value, id_bytes)

    decode_udf = make_arrow_udf(df.sparkSession, decode_batch, "string", _SLICE_BYTES)
    return df.withColumn("decoded", decode_udf(coalesce("token_ids", lit(b""))))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single pass through the Python workers."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))
    output_columns = ["token_ids", "decoded"]

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        packed_ids = encoder.value.encode(texts, id_bytes=4, match_special=True)
        decoded = _spell(packed_ids, encoder.value.vocabulary.spellings, id_bytes=4)
        return pa.StructArray.from_arrays([packed_ids, decoded], output_columns)

    schema = "token_ids binary, decoded string"
    round_trip_udf = make_arrow_udf(
        docs.sparkSession, round_trip_batch, schema, _SLICE_BYTES
    )
    result_df = docs.withColumn("token_ids", round_trip_udf(sanitize_text()))
    return result_df.withColumns(
        {name: col("token_ids")[name] for name in output_columns}
    )


class Encoder:
    """Batch BPE encoder. Token ids are stored at their start offsets in a per-byte array."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.lengths = pc.binary_length(vocabulary.spellings).to_numpy()
        # Token trie: the edge ``node * 256 + byte`` at index i leads to node i + 1.
        edges, token_by_node = {}, {}
        spellings = vocabulary.spellings.to_pylist()
        for token in np.flatnonzero(self._attainable()).tolist():
            node = 0
            for byte in spellings[token]:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            token_by_node[node] = token
        self.edges = pd.Index(list(edges))
        self.node_tokens = np.array(
            [token_by_node.get(node, -1) for node in range(len(edges) + 1)]
        )

    def encode(self, texts: pa.Array, id_bytes: int, match_special: bool) -> pa.Array:
        """Return the packed token ids for each text."""
        special_ids = self.vocabulary.special_ids if match_special else {}
        words, text_offsets = split_words(texts, special_ids)
        words = words.dictionary_encode()
        data, offsets = flatten_bytes(words.dictionary)

        tokens = self.propose(data, offsets)
        invalid_words = self.failing_words(tokens, offsets)
        self.merge_exactly(
            tokens, data, offsets[invalid_words], np.diff(offsets)[invalid_words]
        )
        for text, token in special_ids.items():
            if (word_idx := words.dictionary.index(text.encode()).as_py()) >= 0:
                tokens[offsets[word_idx] : offsets[word_idx + 1]] = -1
                tokens[offsets[word_idx]] = token

        pos = np.flatnonzero(tokens >= 0)
        encoded_words = to_binary_array(
            tokens[pos].astype(f"<u{id_bytes}"), np.searchsorted(pos, offsets)
        )
        return _concatenate(encoded_words.take(words.indices), text_offsets)

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Propose tokens by greedy longest match.

        Long words are matched in chunks, which is safe because the result is validated later.
        """
        long_words = np.flatnonzero(np.diff(offsets) > LONG_WORD_BYTES)
        splits = [
            np.arange(*offsets[i : i + 2], LONG_WORD_BYTES)[1:] for i in long_words
        ]
        boundaries = np.sort(np.concatenate([offsets, *splits]))
        tokens = np.full(len(data), -1)
        pos = boundaries[:-1]
        ends = boundaries[1:]
        while len(pos):
            tokens[pos] = self._longest_tokens(data, pos, ends)
            pos = pos + self.lengths[tokens[pos]]
            pos, ends = pos[pos < ends], ends[pos < ends]
        return tokens

    def _longest_tokens(
        self, data: np.ndarray, pos: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        longest = np.empty_like(pos)
        active = np.arange(len(pos))
        nodes = np.zeros_like(pos)
        while len(active):
            nodes = self.edges.get_indexer(nodes * 256 + data[pos]) + 1
            matches = self.node_tokens[nodes]
            longest[active[matches >= 0]] = matches[matches >= 0]
            can_advance = (nodes > 0) & (pos + 1 < ends[active])
            active = active[can_advance]
            nodes = nodes[can_advance]
            pos = pos[can_advance] + 1
        return longest

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        pos = np.flatnonzero(tokens >= 0)
        word_indices = np.searchsorted(offsets, pos, "right") - 1
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        codes, pairs = pd.factorize(
            tokens[pos[pair_starts]] << 32 | tokens[pos[pair_starts + 1]]
        )
        valid = self.compatible(
            pairs >> 32, pairs & _LOW_32_MASK, np.full(len(pairs), _NO_MERGE)
        )
        return pd.unique(word_indices[pair_starts[~valid[codes]]])

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, per token pair, that no merge ranked below ``rank_limit`` crosses its boundary.

        Repeatedly undoes the more recent of the two tokens' merges. At each step, the two parts at
        the boundary must not merge earlier than the undone merge. Ties go to the leftmost pair.
        """
        ranks = self.vocabulary.ranks
        merge_pairs = self.vocabulary.merges.to_numpy()
        valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._merge_ranks(left, right) < rank_limit
            valid[pending[crosses_boundary]] = False
            unresolved = ~crosses_boundary & (
                np.maximum(ranks[left], ranks[right]) >= 0
            )
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            undo_left = ranks[left] > ranks[right]
            rank_limit = np.where(undo_left, ranks[left], ranks[right] + 1)
            left = np.where(undo_left, merge_pairs[ranks[left]] & _LOW_32_MASK, left)
            right = np.where(undo_left, right, merge_pairs[ranks[right]] >> 32)
        return valid

    def _attainable(self) -> np.ndarray:
        """Flag the tokens that BPE produces from their own bytes. Others must never be proposed."""
        merged = self.vocabulary.merged
        merge_pairs = self.vocabulary.merges.to_numpy()
        left = merge_pairs >> 32
        right = merge_pairs & _LOW_32_MASK
        valid_merges = self.compatible(left, right, np.arange(len(merge_pairs)))
        reachable = np.zeros(len(self.vocabulary.ranks), bool)
        reachable[self.vocabulary.byte_tokens] = True
        for rank in np.flatnonzero(valid_merges):
            reachable[merged[rank]] = reachable[left[rank]] and reachable[right[rank]]
        return reachable

    def merge_exactly(
        self,
        tokens: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Re-encode words from bytes in place, always merging the leftmost lowest-rank pair."""
        pos = expand_ranges(starts, lengths)
        tokens[pos] = self.vocabulary.byte_tokens[data[pos]]
        is_short = lengths <= LONG_WORD_BYTES
        self._merge_together(tokens, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            word_slice = slice(start, start + length)
            tokens[word_slice] = self._merge_with_heap(tokens[word_slice])

    def _merge_together(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        pos = expand_ranges(starts, lengths)
        while len(lengths):
            ends, current = np.cumsum(lengths), tokens[pos]
            ranks = self._merge_ranks(current, np.roll(current, -1))
            ranks[ends - 1] = _NO_MERGE
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(pos)), ends - lengths
            )
            has_merge = best >> 32 < _NO_MERGE
            rank = best[has_merge] >> 32
            left_idx = best[has_merge] & _LOW_32_MASK
            tokens[pos[left_idx]], tokens[pos[left_idx + 1]] = (
                self.vocabulary.merged[rank],
                -1,
            )
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[left_idx + 1] = False
            pos = pos[keep_mask]
            lengths = lengths[has_merge] - 1

    def _merge_with_heap(self, byte_tokens: np.ndarray) -> list[int]:
        merges = self.vocabulary.merges
        merged = self.vocabulary.merged
        merge_pairs = merges.to_numpy()
        tokens = [*byte_tokens.tolist(), -1]
        prev_pos = list(range(-1, len(byte_tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        ranks = self._merge_ranks(byte_tokens[:-1], byte_tokens[1:]).tolist()
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank < _NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if tokens[pos] << 32 | tokens[next_pos[pos]] != merge_pairs[rank]:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(merged[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (pair := tokens[left] << 32 | tokens[right]) in merges:
                    heapq.heappush(heap, (merges.get_loc(pair), left))
        return tokens[:-1]

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.vocabulary.merges.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks)


def _spell(packed_ids: pa.Array, spellings: pa.Array, id_bytes: int) -> pa.Array:
    data, offsets = flatten_bytes(packed_ids)
    if (offsets % id_bytes).any():
        raise ValueError(
            f"Packed ids must come in whole multiples of {id_bytes} bytes."
        )
    ids = np.minimum(data.view(f"<u{id_bytes}"), len(spellings) - 1, dtype=np.int64)
    texts = _concatenate(spellings.take(ids), offsets // id_bytes)
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def _concatenate(pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
    data, piece_offsets = flatten_bytes(pieces)
    return to_binary_array(data, piece_offsets[offsets])
