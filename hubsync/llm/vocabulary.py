"""Vocabulary lookup tables and pre-tokenization for byte-level BPE."""

from __future__ import annotations

import base64
import json
import os
import re
import sys
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hubsync.llm.workers import to_binary_array, to_code_points, flatten_bytes

DEFAULT_FILE = "byte_bpe_50k.json"

# Contraction suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables indexed by token ID, merge rank and trie node (a few MB for 50,000 tokens)."""

    spellings: pa.Array
    special_ids: dict[str, int]
    byte_tokens: np.ndarray
    # Indexed by rank: the input pair, packed as ``left << 32 | right``, and the resulting token.
    merges: pd.Index
    merged: np.ndarray
    # Indexed by token ID: the rank of the merge that produces the token, or -1 if there is none.
    ranks: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a Hugging Face ``tokenizers`` JSON file, from ``TOKENIZER_DIR`` by default."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(Path(path).read_bytes())
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        reserved_ids = set(special_ids.values())
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in ids.items()
            if token_id not in reserved_ids
        }
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        return cls._of(
            id_to_bytes, special_ids, [ids[char] for char in alphabet], merges
        )

    @classmethod
    def load_ranks(
        cls, path: str, special_ids: Mapping[str, int] | None = None
    ) -> Vocabulary:
        """Load a ``tiktoken`` rank file, which has one Base64-encoded token and its ID per line.

        The format defines neither special tokens nor a split pattern; ``split_words`` is used.
        """
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ids = {base64.b64decode(token): int(token_id) for token, token_id in lines}
        pairs = (
            _find_last_merge(token, ids)
            for token in sorted(ids, key=ids.get)
            if len(token) > 1
        )
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        id_to_bytes = {token_id: token for token, token_id in ids.items()}
        byte_tokens = [ids[bytes([byte])] for byte in range(256)]
        return cls._of(id_to_bytes, dict(special_ids or {}), byte_tokens, merges)

    @classmethod
    def _of(
        cls,
        id_to_bytes: dict[int, bytes],
        special_ids: dict[str, int],
        byte_tokens: list[int],
        merges: list[tuple[int, int, int]],
    ) -> Vocabulary:
        if not id_to_bytes.keys().isdisjoint(special_ids.values()):
            raise ValueError("A special token needs an id that no other token has.")
        id_to_bytes = id_to_bytes | {
            token_id: text.encode() for text, token_id in special_ids.items()
        }
        vocab_size = max(id_to_bytes) + 1
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        order = np.arange(len(merged))
        ranks = np.full(vocab_size, -1)
        ranks[merged] = order
        if (
            (ranks[merged] != order) | (ranks[left] > order) | (ranks[right] > order)
        ).any():
            raise ValueError(
                "Every token must come from one merge, later than those of its parts."
            )
        return cls(
            spellings=pa.array(
                [id_to_bytes.get(token_id, b"") for token_id in range(vocab_size + 1)]
            ),
            special_ids=special_ids,
            byte_tokens=np.array(byte_tokens),
            merges=pd.Index(left << 32 | right),
            merged=merged,
            ranks=ranks,
        )


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Recover the pair that produces ``token`` by applying all lower-rank merges to its bytes."""
    token_rank = ranks[token]
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(a + b, token_rank), pos)
            for pos, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(f"No merges of a lower rank lead to the token {token!r}.")
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, options),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only byte-level BPE without normalizer, affixes or dropout is supported."
        )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 and up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def split_words(
    texts: pa.Array, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize texts into a flat array of words and the offsets that delimit each text's words.

    A word is a run of letters, numbers or other symbols with an optional leading space, a
    contraction, the remainder of a whitespace run, or one of the ``special_tokens``.
    """
    joined_text, code_points, text_offsets = to_code_points(texts)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = True
    special_spans = _find_special_token_spans(special_tokens, joined_text, text_offsets)
    is_boundary[np.array(special_spans, np.int64)] = True

    char_classes = _build_char_class_table().take(code_points)
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE)
        & (char_classes[1:] != _WHITE)
        & ~is_boundary[1:-1]
    )
    is_word_start[last_whitespace] = True
    is_word_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, char in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(char)]
        is_word_start[positions + 1], is_word_start[positions + 1 + len(suffix)] = (
            False,
            True,
        )
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False

    data, _ = flatten_bytes(texts)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    word_starts = np.flatnonzero(is_word_start)
    return to_binary_array(data, byte_offsets[word_starts]), np.searchsorted(
        word_starts, text_offsets
    )


def _find_special_token_spans(
    special_tokens: Collection[str], joined_text: str, offsets: np.ndarray
) -> list[tuple]:
    if not special_tokens:
        return []
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    return [
        m.span()
        for bounds in pairwise(offsets)
        for m in pattern.finditer(joined_text, *bounds)
    ]


@cache
def _build_char_class_table() -> np.ndarray:
    """Map every code point to its character class using Arrow's Unicode tables."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    chars = to_binary_array(data, np.flatnonzero(np.append(data & 0xC0 != 0x80, True)))
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _WHITE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        char_classes[
            code_points[
                predicate(chars.cast(pa.string())).to_numpy(zero_copy_only=False)
            ]
        ] = char_class
    # Arrow treats the four information separators as whitespace; Unicode's White_Space does not.
    char_classes[0x1C:0x20] = _OTHER
    return char_classes
