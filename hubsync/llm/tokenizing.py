"""A common interface to BPE and SentencePiece tokenizers, for comparing their tokens by bytes."""

from __future__ import annotations

import os
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from hubsync.llm.bpe import Encoder
from hubsync.llm.vocabulary import Vocabulary
from hubsync.llm.workers import to_binary_array, flatten_bytes

DEFAULT_SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


class Tokenizer(Protocol):
    """Tokenizer interface. ``spellings`` maps each token ID to its bytes.

    Special-token strings in the input are encoded as plain text.
    """

    spellings: pa.Array

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token IDs. Each must start with a space; a lone space may get no IDs."""


class BytePairTokenizer:
    """Byte-level BPE tokenizer."""

    def __init__(self, vocabulary: Vocabulary):
        self.spellings = vocabulary.spellings[:-1]
        self._encoder = Encoder(vocabulary)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(
            self._encoder.encode(texts, id_bytes=4, match_special=False)
        )
        return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))


class SentencePieceTokenizer:
    """Tokenizer for a SentencePiece model that adds a leading space.

    The model is loaded from ``TOKENIZER_DIR`` by default.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_FILE
        )
        self._model = SentencePieceProcessor(model_file=path)
        token_bytes = [self._spell(token_id) for token_id in range(len(self._model))]
        self.spellings = pa.array(token_bytes)
        self._spans_words = any(b" " in token.lstrip(b" ") for token in token_bytes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts, tokenizing each distinct word only once unless pieces can span words."""
        if self._spans_words:
            return self._encode_each(texts)
        data, offsets = flatten_bytes(texts)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = is_space[1:-1] & ~is_space[:-2] & ~is_space[2:]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        words = to_binary_array(data, starts).dictionary_encode()
        ids = self._encode_each(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(starts.searchsorted(offsets)), ids.values
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        stripped = pc.utf8_slice_codeunits(texts.cast(pa.string()), 1).to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            self._model.encode(stripped.tolist(), num_threads=1), pa.list_(pa.int32())
        )

    def _spell(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARKER, " ").encode()
