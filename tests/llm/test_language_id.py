"""Test the Bloom filters against exact n-gram sets, and predictions against held-out labels."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from hubsync.llm.language_id import (
    MIN_RELATIVE_SHARE,
    MIN_SHARE,
    FilterGroup,
    LanguageFilters,
    drop_unidentified,
    identify_languages,
    train_language_filters,
)
from hubsync.llm.queries import language_predictions

TRAINING_DOCS = [
    {"lang": "en", "text": "the quick brown fox jumps over the lazy dog"},
    {"lang": "en", "text": "common"},
    {"lang": "de", "text": "zwölf boxkämpfer jagen viktor über den deich common"},
    {"lang": None, "text": "ωψχ"},
    *({"lang": f"x{n}", "text": letter * 9} for n, letter in enumerate("абвгдежз")),
]


@pytest.fixture(scope="module")
def filters(corpus) -> LanguageFilters:
    return train_language_filters(corpus(*TRAINING_DOCS, {"lang": "en", "text": None}))


def grams(text: str) -> list[bytes]:
    padded = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    return [
        padded[start : start + n]
        for n in (3, 5)
        for start in range(len(padded) - n + 1)
    ]


def collect_filter_rows(filters: LanguageFilters) -> list:
    return sorted(filters.table.collect())


@pytest.mark.parametrize("block", [4, 1000])
def test_ngram_match_rates_agree_with_exact_sets(filters, monkeypatch, block):
    monkeypatch.setattr("hubsync.llm.language_id._BLOCK_GRAMS", block)
    texts = ["a", "the lazy viktor", "über зззз", "q"]
    (group,) = filters.groups()
    for text, match_rates in zip(texts, group.shares(pa.array(texts))):
        for language, match_rate in zip(group.languages, match_rates, strict=True):
            profile = {
                g
                for doc in TRAINING_DOCS
                if doc["lang"] == language
                for g in grams(doc["text"])
            }
            assert match_rate == pytest.approx(
                np.mean([g in profile for g in grams(text)]), abs=1e-6
            )


def test_match_rates_are_corrected_for_false_positives():
    rng = np.random.default_rng(0)
    dense_group = FilterGroup(
        ("xx",), rng.integers(2, size=(1, 2**20), dtype="u1"), np.r_[0.25]
    )
    random_text = bytes(rng.integers(97, 123, size=50_000, dtype="u1")).decode()
    assert dense_group.shares(pa.array([random_text]))[0, 0] < 0.02


def test_edge_case_rows(corpus, filters):
    mixed_text = "the fox " * 20_000 + "über den deich " * 100_000
    texts = [None, "", "12 + 3 €", "ÜBER, den Deich!", "common", "ωψχ", mixed_text]
    docs = corpus(*texts, *[{"doc_id": None, "lang": "de", "text": "lazy dog"}] * 2)
    actual = identify_languages(docs, filters).collect()
    assert [row.lang_pred for row in actual] == "und und und de en en de en en".split()
    assert [row.score for row in actual[:6]] == [0, 0, 0, 1, 1, 0]

    filtered_rows = drop_unidentified(docs, filters).collect()
    assert [row.doc_id for row in filtered_rows] == [3, 4, 6, None, None]
    assert {row.score for row in filtered_rows} == {"extra"}


def test_training_ignores_duplicate_documents(corpus, filters):
    with_duplicates = train_language_filters(
        corpus(*TRAINING_DOCS, *[TRAINING_DOCS[1]] * 500)
    )
    assert collect_filter_rows(with_duplicates) == collect_filter_rows(filters)


def test_sampling_selects_smallest_distinct_hashes_regardless_of_duplicates(
    spark, corpus
):
    texts = sorted(
        (f"text {letter * 5}" for letter in "abcdefghijklmnopqrst"),
        key=lambda text: xxh64_intdigest(text.encode(), 42) ^ 2**63,
    )
    docs = [{"lang": "en", "text": text} for text in texts]
    duplicates_df = spark.range(200_000).selectExpr(
        "'en' AS lang", f"IF(id % 2 = 0, '{texts[0]}', '{texts[-1]}') AS text"
    )
    with_duplicates = train_language_filters(
        corpus(*docs).select("lang", "text").union(duplicates_df), 5
    )
    assert collect_filter_rows(with_duplicates) == collect_filter_rows(
        train_language_filters(corpus(*docs[:5]))
    )


def test_identifies_300_languages_with_one_or_multiple_filter_groups(
    corpus, monkeypatch
):
    words = ["".join(letters) * 2 for letters in product("abcdefg", repeat=3)][:300]
    docs = [
        {"lang": f"l{n:03}", "text": f"{word} shared"} for n, word in enumerate(words)
    ]
    trained = train_language_filters(corpus(*docs))
    test_df = corpus(*docs, "shared", "zzz", "1")
    expected = identify_languages(test_df, trained).collect()
    assert [row.lang_pred for row in expected] == [d["lang"] for d in docs] + [
        "l000"
    ] * 2 + ["und"]

    monkeypatch.setattr("hubsync.llm.language_id.MAX_GROUP_BYTES", 2**22)
    assert [len(group.languages) for group in trained.groups()] == [128, 128, 44]
    assert sorted(identify_languages(test_df, trained).collect()) == expected


def test_saved_filters_give_same_predictions(spark, corpus, filters, tmp_path):
    docs = corpus(*TRAINING_DOCS)
    for name, trained in (
        ("taught", filters),
        ("blank", train_language_filters(corpus())),
    ):
        trained.save(str(tmp_path / name))
        loaded = LanguageFilters.load(spark, str(tmp_path / name))
        expected = identify_languages(docs, trained).collect()
        assert identify_languages(docs, loaded).collect() == expected


def test_empty_training_or_prediction_corpus(corpus, filters):
    assert identify_languages(corpus(), filters).count() == 0
    row = identify_languages(corpus("words"), train_language_filters(corpus())).first()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir, sample_documents):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    actual = language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in actual
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.99
    )


def test_predictions_match_exact_ngram_profiles(corpus, sample_documents):
    train_docs = sample_documents[:200]
    test_docs = [d for d in sample_documents[200:300] if d["text"]]
    frequencies = {}
    for language in {doc["lang"] for doc in train_docs}:
        texts = {doc["text"] for doc in train_docs if doc["lang"] == language}
        counts = Counter(gram for text in texts for gram in grams(text))
        total = counts.total()
        frequencies[language] = {
            gram: n / total for gram, n in counts.items() if n / total >= MIN_SHARE
        }

    def is_typical(gram: bytes, language: str) -> bool:
        max_frequency = max(freqs.get(gram, 0) for freqs in frequencies.values())
        return frequencies[language].get(gram, -1) >= MIN_RELATIVE_SHARE * max_frequency

    profiles = {
        lang: {g for g in freqs if is_typical(g, lang)}
        for lang, freqs in frequencies.items()
    }
    trained = train_language_filters(corpus(*train_docs))
    for row in identify_languages(corpus(*test_docs), trained).collect():
        ngrams = grams(row.text)
        exact_scores = {
            lang: np.mean([g in profile for g in ngrams])
            for lang, profile in profiles.items()
        }
        # The false-positive correction is only exact in expectation.
        assert row.score == pytest.approx(exact_scores[row.lang_pred], abs=0.02)
        assert row.lang_pred == max(exact_scores, key=exact_scores.get)


@pytest.mark.parametrize("label", [None, "en"])
def test_corpus_without_labelled_text_keeps_documents_with_letters(corpus, label):
    docs = corpus({"text": None, "lang": label}, "plain words", "ωψχ", "12 + 3", "")
    filtered_df = drop_unidentified(docs, train_language_filters(docs))
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in filtered_df.collect()] == [1, 2]
