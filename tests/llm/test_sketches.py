"""Test scaled sketches against exact shingle sets."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from hubsync.llm.queries import fingerprint_likeness
from hubsync.llm.sketches import (
    sketch_to_hex,
    containment,
    containment_in_corpus,
    merge,
    sketch,
)


def words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


def chain_hashes(hashes: list[int]) -> int:
    """Reproduce Spark's multi-value xxhash64, where each hash seeds the next."""
    seed = 42
    for value in hashes:
        seed = xxh64_intdigest(value.to_bytes(8, "little"), seed)
    return seed


def plain_fingerprint(text: str | None, scale: int = 8) -> str:
    hashes = [
        xxh64_intdigest(word, 42) for word in (text or "").lower().encode().split()
    ]
    starts = range(max(len(hashes) - 4, 1) if hashes else 0)
    shingles = sorted({chain_hashes(hashes[i : i + 5]) >> 1 for i in starts})
    retained = [value for value in shingles if value < 2**63 // scale]
    return "".join(f"{value:016x}" for value in [chain_hashes(hashes), *retained])


def reference_similarity(*fingerprints: str) -> float:
    (digest, *hashes), (other_digest, *other_hashes) = (
        [text[i : i + 16] for i in range(0, len(text), 16)] for text in fingerprints
    )
    return (
        len({*hashes} & {*other_hashes}) / len(hashes)
        if hashes
        else float(digest == other_digest)
    )


def test_fingerprints_and_similarities_match_reference(frame, sample_documents):
    texts = [doc["text"] for doc in sample_documents[:100]] + [
        words(4 * n, 12) for n in range(40)
    ]
    texts += [None, "", "Two words", "two  words", words(0, 50_000), None]
    rows = [
        {
            "doc_id": n,
            "text": text,
            "edited_text": text and text[20:400],
            "next_text": next_text,
        }
        for n, (text, next_text) in enumerate(pairwise(texts))
    ]
    rows += [rows[0] | {"doc_id": None}] * 2
    schema = (
        "doc_id long, text string, edited_text string, next_text string, own string"
    )
    actual = fingerprint_likeness(frame(rows, schema)).collect()
    for row, input_row in zip(actual, rows, strict=True):
        input_texts = [input_row[name] for name in ("text", "edited_text", "next_text")]
        base, *others = map(plain_fingerprint, input_texts)
        assert (row.fingerprint, row.edited_fingerprint) == (base, others[0])
        assert [row.near_edited, row.near_next] == [
            reference_similarity(base, other) for other in others
        ]
        if len(base) == 16:
            base, *others = (plain_fingerprint(text, scale=1) for text in input_texts)
        assert [row.checked_edited, row.checked_next] == [
            reference_similarity(base, o) for o in others
        ]
    assert any(row.checked_next != row.near_next for row in actual)
    assert fingerprint_likeness(frame([], schema)).count() == 0


def test_sketch_retains_all_shingle_hashes_below_threshold(corpus):
    docs = corpus(f"{words(0, 3000)} {words(0, 3000)}")
    unscaled, scaled = docs.select(
        sketch("text", scale=1), sketch("text", scale=8)
    ).first()
    assert len(unscaled.hashes) == 3000
    assert scaled.hashes == [value for value in unscaled.hashes if value < 2**60]


def test_containment_with_very_different_text_lengths(frame):
    long_text = words(0, 100_000)
    rows = [
        {"part": words(start, 2004), "whole": long_text}
        for start in (500, 98_996, 200_000)
    ]
    sketches_df = frame(rows, "part string, whole string").select(
        sketch("part").alias("part"), sketch("whole").alias("whole")
    )
    part, whole = F.col("part"), F.col("whole")
    actual = sketches_df.select(
        containment(part, whole), containment(whole, part)
    ).collect()
    assert [row[0] for row in actual] == [1, pytest.approx(0.5, abs=0.1), 0]
    assert actual[0][1] == pytest.approx(0.02, abs=0.005)


def test_merge_is_commutative_and_unions_hashes(frame):
    row = {"a": words(0, 504), "b": words(500, 500), "both": words(0, 1000)}
    a, b, both = map(sketch, row)
    texts_df = frame([row], "a string, b string, both string")
    merged, swapped, expected = texts_df.select(merge(a, b), merge(b, a), both).first()
    assert merged == swapped
    assert merged.hashes == expected.hashes


def test_merge_is_idempotent(corpus):
    col = sketch("text")
    for merged, original in (
        corpus("short", words(0, 100)).select(merge(col, col), col).collect()
    ):
        assert merged == original


def test_sketch_handles_null_blank_and_short_texts(corpus):
    docs = corpus(None, "", " \n", "Two  WORDS", "two\twords ", "other words")
    source = sketch("text")
    target = sketch(lit("two words"))
    actual = docs.select(
        sketch_to_hex(source), containment(source, target), containment(source, source)
    ).collect()
    encoded, target_containment, self_containment = zip(*actual)
    assert (
        encoded[0] == encoded[1] == encoded[2] != encoded[3] == encoded[4] != encoded[5]
    )
    assert target_containment == (0, 0, 0, 1, 1, 0)
    assert set(self_containment) == {1}


def test_containment_in_corpus(corpus):
    duplicate = {"doc_id": 7, "text": words(5000, 300)}
    docs = corpus(
        words(100, 800), None, duplicate, duplicate, {"doc_id": None, "text": "no id"}
    )
    reference_docs = corpus(words(0, 504), words(500, 500), words(500, 500), None)
    actual = (
        containment_in_corpus(docs, reference_docs)
        .select("doc_id", "containment")
        .collect()
    )
    assert sorted(actual) == [(0, 1.0), (1, None), (7, 0.0)]
    assert containment_in_corpus(corpus(), reference_docs).count() == 0
