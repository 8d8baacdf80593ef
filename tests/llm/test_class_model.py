"""Test the class bigram model against reference counts and its clustering against known classes."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from hubsync.llm.bigrams import count_bigrams, unpacked
from hubsync.llm.class_model import END, ClassModel, score_documents, train_class_model
from hubsync.llm.contexts import BLOCK_SIZE, ContextTable
from hubsync.llm.exchange import (
    MIN_GAIN,
    run_exchange_clustering,
    gains_by_class,
    log_likelihood,
)
from hubsync.llm.queries import language_model_scores
from hubsync.session import own_scratch


def tokens(text: str | None) -> list[str]:
    return [*(word.decode() for word in (text or "").encode().lower().split()), END]


def unigram_score(text: str | None, counts: Counter, total: int) -> float:
    return sum(
        log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens(text)
    )


def get_word_classes(model: ClassModel):
    classes = dict(model.vocabulary.select("word", "class").dropna().collect())

    def get_class(word: str) -> int:
        return classes.get(word, model.lexicon.value.look_up(pa.array([word]))[1][0])

    return get_class


def build_bigram_counts(frame, *sequences):
    df = frame(
        ({"words": np.array(seq, "<i4").tobytes()} for seq in sequences), "words binary"
    )

    def decode_sequences(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.frombuffer(words, "<i4") for words in batch["words"].to_pylist()]

    return count_bigrams(df, decode_sequences, sum(map(len, sequences)))


def run_clustering(*args) -> tuple[list[int], list]:
    classes, counts = run_exchange_clustering(*args)
    return [class_id for _, class_id in sorted(classes.collect())], counts.tolist()


def test_move_gain_equals_log_likelihood_change():
    rng = np.random.default_rng(0)
    word_ids = rng.integers(9, size=400)
    classes = np.arange(9) % 3
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (np.roll(word_ids, 1), word_ids), 1)

    def count_class_bigrams(first_class: int) -> np.ndarray:
        membership = np.eye(3)[[first_class, *classes[1:]]]
        return membership.T @ bigrams @ membership

    after, before = (
        np.bincount(classes[1:], n) for n in (bigrams[0, 1:], bigrams[1:, 0])
    )
    gains = gains_by_class(count_class_bigrams(0), 0, after, before, bigrams[0, 0])
    likelihoods = np.array(
        [log_likelihood(count_class_bigrams(target)) for target in range(3)]
    )
    assert gains - gains[0] == pytest.approx(likelihoods - likelihoods[0])


def test_exchange_clustering_recovers_known_classes(frame):
    rng = random.Random(0)
    word_ids = [rng.randrange(7) + 7 * (position % 2) for position in range(2000)]
    classes, _ = run_clustering(build_bigram_counts(frame, word_ids), 14, 2, 10)
    assert len({*classes[:7]}) == len({*classes[7:]}) == 1 and classes[0] != classes[7]


def test_clustering_is_independent_of_bundle_size_block_size_and_broadcast(
    frame, monkeypatch
):
    sequences = np.random.default_rng(0).zipf(1.3, (3, 1500)) % 200
    expected = run_clustering(build_bigram_counts(frame, *sequences), 200, 3, 3)

    monkeypatch.setattr("hubsync.llm.bigrams.BUNDLE_SIZE", 100)
    monkeypatch.setattr("hubsync.llm.contexts.BLOCK_SIZE", 30)
    monkeypatch.setattr("hubsync.llm.contexts.MAX_BROADCAST_WORDS", 0)
    bigrams = build_bigram_counts(frame, *sequences)
    entries = (
        entry
        for batch in bigrams.toArrow().to_batches()
        for entry in zip(*unpacked(batch))
    )
    expected_counts = Counter(
        pair for seq in sequences for pair in pairwise([seq[-1], *seq])
    )
    assert sorted(entries) == sorted((*pair, n) for pair, n in expected_counts.items())
    assert {
        row.is_whole for row in ContextTable.of(bigrams, 200, 3).rows.collect()
    } == {True, False}
    assert run_clustering(bigrams, 200, 3, 3) == expected


def test_skewed_word_context_is_split_into_bounded_parts(frame):
    neighbours = np.arange(1, 3_000_001)
    word_ids = np.column_stack([np.zeros_like(neighbours), neighbours]).ravel()
    contexts = ContextTable.of(
        build_bigram_counts(frame, *np.split(word_ids, 4)), len(neighbours) + 1, 32
    )
    parts = contexts.rows.selectExpr(
        "block", "length(after) + length(before) AS size"
    ).collect()
    assert sum(part.block == 0 for part in parts) > 10
    # Each part must stay below the block split threshold, at seven bytes per neighbour.
    assert max(part.size for part in parts) < 7 * 4 * BLOCK_SIZE


def test_clustering_runs_until_gain_drops_to_threshold(frame, caplog):
    rng, word_ids = np.random.default_rng(0), [0]
    successors = rng.integers(200, size=(200, 3))
    for choice in rng.integers(3, size=5000):
        word_ids.append(successors[word_ids[-1], choice])
    with caplog.at_level("INFO", "hubsync.llm.exchange"):
        run_exchange_clustering(build_bigram_counts(frame, word_ids), 200, 8)
    _, *intermediate_gains, final_gain = (record.args[1] for record in caplog.records)
    assert final_gain <= MIN_GAIN < min(intermediate_gains)


def test_many_words_with_same_suffix_are_clustered_by_context(corpus):
    nouns, verbs = ([f"{prefix}{i}ing" for i in range(3000)] for prefix in "nv")
    texts = [f"the {noun} is" for noun in nouns] + [f"we {verb} it" for verb in verbs]
    model = train_class_model(corpus(*texts * 5), broadcast_words=100)
    # Nouns and verbs are equally frequent, so any score difference must come from their classes.
    test_df = corpus(*(f"the {word} is" for word in nouns + verbs))
    scores = [row.score for row in sorted(score_documents(test_df, model).collect())]
    assert min(scores[:3000]) > max(scores[3000:]) + 1


def test_scores_are_independent_of_broadcast_and_partitioning(corpus):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(300)]
    weights = [1 / n for n in range(1, 301)]
    docs = corpus(*(" ".join(rng.choices(words, weights, k=30)) for _ in range(50)))
    join_scores, broadcast_scores = (
        [row.score for row in sorted(score_documents(docs, model).collect())]
        for model in (
            train_class_model(docs.repartition(3), 4, broadcast_words=0, max_steps=2),
            train_class_model(docs, 4, max_steps=2),
        )
    )
    assert join_scores == pytest.approx(broadcast_scores)


def test_scores_match_reference_including_edge_cases(corpus):
    rng = random.Random(0)
    words = [f"{stem}{suffix}" for stem in "abÉd" for suffix in ("", "ing", "ED", "s")]
    train_texts = [" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(40)]
    train_texts += [None, "x" * 100]
    model = train_class_model(
        corpus(*train_texts), 3, min_count=12, broadcast_words=8, max_steps=2
    )
    get_class = get_word_classes(model)

    counts = Counter(token for text in train_texts for token in tokens(text))
    transitions = Counter(
        p
        for text in train_texts
        for p in pairwise(map(get_class, [END, *tokens(text)]))
    )

    def probability(previous: str, word: str) -> float:
        prev_class = get_class(previous)
        word_class = get_class(word)
        transition_prob = (transitions[prev_class, word_class] + 1) / sum(
            transitions[prev_class, c] + 1 for c in range(3)
        )
        class_total = (
            sum(n + 1 for other, n in counts.items() if get_class(other) == word_class)
            + 1
        )
        return transition_prob * (counts[word] + 1) / class_total

    texts = [*train_texts[-5:], "", " \tAing\nunseen\x0bbs\xa0bs ", "as bed " * 100_000]
    duplicates = [{"doc_id": None, "text": texts[0]}] * 2
    actual = score_documents(corpus(*texts, *duplicates), model).collect()
    assert len(actual) == len(texts) + 2
    for row in actual:
        text = texts[row.doc_id or 0]
        pairs = Counter(pairwise([END, *tokens(text)]))
        assert row.n_tokens == len(tokens(text))
        assert row.n_known == sum(token in counts for token in tokens(text))
        assert row.unigram_score == pytest.approx(
            unigram_score(text, counts, counts.total())
        )
        assert row.score == pytest.approx(
            sum(n * log10(probability(*p)) for p, n in pairs.items())
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_saved_model_gives_same_scores_after_scratch_cleanup(spark, corpus, tmp_path):
    docs = corpus("a a a a b b b c c d e", "b a c f", None)
    with pytest.raises(FileNotFoundError):
        ClassModel.load(spark, str(tmp_path))
    with own_scratch(spark):
        model = train_class_model(docs, 2, min_count=3, broadcast_words=4, max_steps=2)
        expected = sorted(score_documents(docs, model).collect())
        model.save(str(tmp_path))
    loaded = ClassModel.load(spark, str(tmp_path))
    assert loaded.lexicon.value.words == model.lexicon.value.words
    assert sorted(score_documents(docs, loaded).collect()) == expected


def test_empty_corpus(corpus):
    model = train_class_model(corpus(), n_classes=10)
    assert score_documents(corpus(), model).count() == 0
    row = score_documents(corpus("two words"), model).first()
    assert row[1:] == (3, 0, 0, pytest.approx(-3), pytest.approx(10))


def test_query_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample_documents
):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens(texts[doc_id])
    )
    actual = language_model_scores(spark, sample_dir).collect()
    total = counts.total()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        assert (row.held_out, row.train_tokens) == (row.doc_id in held_out, total)
        assert row.base_score == pytest.approx(
            unigram_score(texts[row.doc_id], counts, total)
        )
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.9
