"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous) = P(class of word | class of previous) * P(word | class of word)

Both factors use add-one smoothing, and each class reserves probability mass for an unseen word.
Texts are ASCII-lowercased, split on ASCII whitespace and terminated with one end token.

Every word seen at least ``min_count`` times is clustered individually by its context, with no cap
on vocabulary size. Less frequent words are clustered in suffix buckets (pools), which also gives
unseen words a class. Word and bigram counts are exact. The counts and class assignments are stored
in tables that grow with the corpus. The most frequent words are broadcast to keep these hot keys
out of the joins that look up the remaining (rare) words; this does not affect results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length

from hubsync.llm.bigrams import count_bigrams
from hubsync.llm.exchange import run_exchange_clustering
from hubsync.llm.workers import (
    to_binary_array,
    flatten_bytes,
    repartition_by_row_count,
    lengths_to_offsets,
    prepare_workers,
    splitmix64,
)
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.session import stage, stage_and_release_shuffle
from hubsync.sinks.files import read_json_file, write_json_file

DEFAULT_NUM_CLASSES = 32
MIN_COUNT = 2
SUFFIX_BUCKETS = 512
SUFFIX_BYTES = 3
# Together these cap the broadcast size at 20 MB.
BROADCAST_WORDS = 2**18
BROADCAST_WORD_BYTES = 64

# Words are never empty, so the empty string can serve as the end-of-text token.
END = ""

# Classes of a rare token (from its suffix bucket) and its neighbours (-1 if they are also rare).
_CLASS_CONTEXT_DTYPE = np.dtype([("before", "<i2"), ("own", "<i2"), ("after", "<i2")])
_CLASS_ARRAYS = ("transition_counts", "class_types")
_LOW_32_MASK = 2**32 - 1


@dataclass(frozen=True)
class Lexicon:
    """Lookup table of counts and labels for the end token and the most frequent words.

    A label is a clustering unit id during training and a class id afterwards. Words clustered by
    suffix bucket have the label -1.
    """

    words: pa.Array
    counts: np.ndarray
    labels: np.ndarray
    pool_labels: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index (-1 if missing) and label, defaulting to its suffix bucket's."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        labels = np.append(self.labels, -1)[indices]
        return indices, np.where(
            labels >= 0, labels, self.pool_labels[_get_suffix_buckets(words)]
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``vocabulary`` holds every ``word`` seen in training and its count ``n``.

    Individually clustered words also have a ``class``; the rest use their suffix bucket's class.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    lexicon: Broadcast
    # Indexed by class pair and by class, respectively.
    transition_counts: np.ndarray
    class_types: np.ndarray

    def class_scores(self) -> np.ndarray:
        """Return log10 P(token) - log10(token count + 1), indexed by previous and current class."""
        smoothed = self.transition_counts + 1
        class_totals = self.transition_counts.sum(axis=0) + self.class_types + 1
        return np.log10(smoothed / smoothed.sum(axis=1, keepdims=True) / class_totals)

    def save(self, path: str) -> None:
        """Save the model to a new directory so that it outlives the temporary training files."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        metadata = {
            "n_tokens": self.n_tokens,
            "n_types": self.n_types,
            "broadcast_words": max(len(self.lexicon.value.words) - 1, 0),
            "pool_classes": self.lexicon.value.pool_labels.tolist(),
            **{name: getattr(self, name).tolist() for name in _CLASS_ARRAYS},
        }
        write_json_file(self.vocabulary.sparkSession, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassModel:
        """Load a model written by ``save``. Its vocabulary stays backed by files in ``path``."""
        metadata = read_json_file(spark, f"{path}/model.json")
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no complete model.")
        prepare_workers(spark)
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        if "class" not in vocabulary.columns:
            raise ValueError(
                f"{path} holds a model in an older format; train it again."
            )
        lexicon = _broadcast_top_words(
            vocabulary, metadata["broadcast_words"], "class", metadata["pool_classes"]
        )
        return cls(
            vocabulary,
            metadata["n_tokens"],
            metadata["n_types"],
            lexicon,
            **{name: np.array(metadata[name]) for name in _CLASS_ARRAYS},
        )


def train_class_model(
    docs: DataFrame,
    n_classes: int = DEFAULT_NUM_CLASSES,
    min_count: int = MIN_COUNT,
    broadcast_words: int = BROADCAST_WORDS,
    max_steps: int | None = None,
) -> ClassModel:
    """Train on all tokens in ``text``. Nulls are treated as empty, and duplicate rows are counted.

    The texts are scanned twice, to count words and then bigrams. Clustering runs until the gain per
    step is negligible or ``max_steps`` is reached.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word string, n long")
    word_counts = stage_and_release_shuffle(
        aggregate_by(partial_counts, ["word"], "sum(n) AS n"), "words"
    )
    n_tokens, n_types = aggregate_by(
        word_counts, [], "coalesce(sum(n), 0)", "count(*)"
    ).first()
    pooled_words = word_counts.filter(f"n < {min_count}")
    numbered = _assign_unit_ids(word_counts.filter(f"n >= {min_count}"), n_types)
    word_units = stage_and_release_shuffle(
        repartition_by_row_count(numbered, n_types), "units"
    )
    n_units = aggregate_by(
        word_units, [], f"coalesce(max(unit) + 1, {SUFFIX_BUCKETS})"
    ).first()[0]

    unit_lexicon = _broadcast_top_words(
        stack([word_units, pooled_words]),
        broadcast_words,
        "unit",
        range(SUFFIX_BUCKETS),
    )
    runs = repartition_by_row_count(
        _encode_unit_sequences(texts, word_units, unit_lexicon, n_tokens), n_tokens
    )
    bigrams = count_bigrams(runs, _resolve_rare_units, n_tokens)
    unit_lexicon.destroy()
    classes, transition_counts = run_exchange_clustering(
        bigrams, n_units, n_classes, max_steps
    )

    word_classes = word_units.join(
        classes.toDF("unit", "class").hint("shuffle_hash"), "unit"
    ).drop("unit")
    vocabulary = stack(
        [
            stage_and_release_shuffle(
                repartition_by_row_count(word_classes, n_types), "vocabulary"
            ),
            pooled_words,
        ]
    )
    pool_classes = [
        class_id
        for _, class_id in sorted(classes.filter(f"word < {SUFFIX_BUCKETS}").collect())
    ]
    lexicon = _broadcast_top_words(vocabulary, broadcast_words, "class", pool_classes)
    type_counts = vocabulary.mapInArrow(
        partial(_count_types, pools=pool_classes), "class long, n long"
    )
    types_by_class = dict(
        repartition_by_row_count(
            aggregate_by(type_counts, ["class"], "sum(n)")
        ).collect()
    )
    class_types = np.array(
        [types_by_class.get(class_id, 0) for class_id in range(n_classes)]
    )
    return ClassModel(
        vocabulary, n_tokens, n_types, lexicon, transition_counts, class_types
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each document with the model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the full, untruncated text, and ``unigram_score`` is an
    add-one unigram baseline. A null or empty text contains only the end token. Rows are scored
    independently, even with null or duplicate ids. Other columns are ignored, and empty input gives
    empty output. A model trained on no data assigns equal probability to all classes.
    """
    class_scores = model.class_scores()
    score_schema = (
        "doc_id long, n_tokens long, n_known long, words double, classes double"
    )
    partial_scores = docs.selectExpr("CAST(doc_id AS long)", "text").mapInArrow(
        partial(_score_batches, lexicon=model.lexicon, class_scores=class_scores),
        f"{score_schema}, around binary, rare array<string>",
    )
    partial_scores = stage(
        partial_scores.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_words = partial_scores.selectExpr(
        "row", "posexplode(rare) AS (at, word)"
    ).join(model.vocabulary, "word")
    rare_stats = aggregate_by(
        rare_words.repartition("row"),
        ["row"],
        "count(*) AS rare_known",
        "sum(log10(n + 1)) AS rare_words",
        "collect_list(shiftleft(bigint(at), 32) | class) AS placed",
    )
    joined = partial_scores.join(rare_stats, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(rare_known, 0) AS n_known",
        "words + coalesce(rare_words, 0) AS words",
        "classes",
        "around",
        "coalesce(placed, array()) AS placed",
    )
    return joined.mapInArrow(
        partial(_score_rare_tokens, class_scores=class_scores), score_schema
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "n_known",
        f"words - n_tokens * log10({model.n_tokens + model.n_types + 1}) AS unigram_score",
        "words + classes AS score",
        "pow(10, -(words + classes) / n_tokens) AS perplexity",
    )


def _assign_unit_ids(word_counts: DataFrame, n_types: int) -> DataFrame:
    """Assign each word a unique ``unit`` id above the bucket ids, independent of partitioning.

    Words are numbered within small hash groups, which leaves a few gaps but avoids a global sort.
    """
    n_groups = n_types // 1024 + 1
    grouped = word_counts.selectExpr("*", f"pmod(xxhash64(word), {n_groups}) AS group")
    rank_sql = "row_number() OVER (PARTITION BY group ORDER BY n DESC, word) - 1"
    unit_sql = f"int({SUFFIX_BUCKETS} + ({rank_sql}) * {n_groups} + group) AS unit"
    return grouped.selectExpr("word", "n", unit_sql)


def _get_suffix_buckets(words: pa.Array) -> np.ndarray:
    """Hash each word's suffix to a bucket id."""
    data, offsets = flatten_bytes(words)
    data = np.append(data, np.uint8(0))
    suffixes = np.zeros(len(words), np.int64)
    for i in range(1, SUFFIX_BYTES + 1):
        pos = np.where(np.diff(offsets) >= i, offsets[1:] - i, -1)
        suffixes = suffixes << 8 | data[pos]
    return (splitmix64(suffixes) % SUFFIX_BUCKETS).astype(np.int64)


def _encode_unit_sequences(
    texts: DataFrame, word_units: DataFrame, lexicon: Broadcast, n_tokens: int
) -> DataFrame:
    """Encode each batch of texts as one row of ``units``, negative for words not in the lexicon.

    Each such word has a fallback in ``pools``, and an override in ``placed`` if it has its own id.
    """
    encoded = texts.mapInArrow(
        partial(_map_tokens_to_units, lexicon=lexicon),
        "units binary, pools binary, rare array<string>",
    )
    runs = stage(encoded.withColumn("run", monotonically_increasing_id()), "runs")
    rare_words = runs.selectExpr("run", "posexplode(rare) AS (at, word)")
    matched = rare_words.join(word_units.hint("shuffle_hash"), "word")
    overrides = aggregate_by(
        matched, ["run"], "collect_list(shiftleft(bigint(at), 32) | unit) AS placed"
    )
    overrides = stage_and_release_shuffle(
        repartition_by_row_count(overrides, n_tokens), "placed"
    )
    joined = runs.join(overrides.hint("shuffle_hash"), "run", "left")
    return joined.selectExpr("units", "pools", "coalesce(placed, array()) AS placed")


def _broadcast_top_words(
    vocabulary: DataFrame, max_words: int, label: str, pools: Sequence[int]
) -> Broadcast:
    """Broadcast a lexicon of the end token and up to ``max_words`` words, most frequent first.

    The frequency cutoff is computed from the distinct counts, of which there are fewer than
    sqrt(2N) for N tokens, so no task has to sort the vocabulary.
    """
    is_short = octet_length("word").between(1, BROADCAST_WORD_BYTES)
    histogram = repartition_by_row_count(
        aggregate_by(vocabulary.filter(is_short), ["n"], "count(*) AS words")
    )
    cumulative = histogram.selectExpr(
        "n", "sum(words) OVER (PARTITION BY 0 ORDER BY n DESC) AS words"
    )
    cutoff = (
        cumulative.filter(f"words > {max_words}").coalesce(1).agg(F.max("n")).first()[0]
        or 0
    )
    top = vocabulary.filter((col("word") == END) | is_short & (col("n") > cutoff))
    sort_keys = [("is_word", "ascending"), ("n", "descending"), ("word", "ascending")]
    top = top.withColumn("is_word", col("word") != END).toArrow().sort_by(sort_keys)
    labels = top[label].fill_null(-1).to_numpy()
    lexicon = Lexicon(
        top["word"].combine_chunks(), top["n"].to_numpy(), labels, np.array(pools)
    )
    return vocabulary.sparkSession.sparkContext.broadcast(lexicon)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, each token's dictionary index, and the offsets of each text."""
    # Arrow would otherwise hold on to the previous batch's memory, where NumPy can't use it.
    pa.default_memory_pool().release_unused()
    texts = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    # Trailing whitespace makes the split emit a final empty string, which is the end token.
    terminated = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(texts, END, " "))
    token_lists = pc.ascii_split_whitespace(terminated)
    tokens = token_lists.flatten().dictionary_encode()
    return (
        tokens.dictionary,
        tokens.indices.to_numpy(),
        lengths_to_offsets(token_lists.value_lengths()),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, tokens, _ = _tokenize(batch["text"])
        yield pa.record_batch({"word": words, "n": np.bincount(tokens)})


def _map_tokens_to_units(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, tokens, _ = _tokenize(batch["text"])
        lexicon_idx, units = lexicon.value.look_up(words)
        rare_idx = np.flatnonzero(lexicon_idx < 0)
        units = units.astype("<i4")
        pool_units, units[rare_idx] = units[rare_idx], ~np.arange(len(rare_idx))
        yield pa.record_batch(
            {
                "units": [units[tokens].tobytes()],
                "pools": [pool_units.tobytes()],
                "rare": pa.ListArray.from_arrays(
                    [0, len(rare_idx)], words.take(rare_idx)
                ),
            }
        )


def _resolve_rare_units(runs: pa.RecordBatch) -> Iterator[np.ndarray]:
    for *packed, overrides in zip(*runs.columns):
        units, rare_units = (
            np.frombuffer(field.as_buffer(), "<i4").copy() for field in packed
        )
        overrides = overrides.values.to_numpy()
        rare_idx = np.flatnonzero(units < 0)
        rare_units[overrides >> 32] = overrides & _LOW_32_MASK
        units[rare_idx] = rare_units[~units[rare_idx]]
        yield units


def _count_types(
    batches: Iterator[pa.RecordBatch], pools: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        classes = batch["class"].fill_null(-1).to_numpy()
        counts = np.bincount(
            np.where(
                classes >= 0,
                classes,
                np.take(pools, _get_suffix_buckets(batch["word"])),
            )
        )
        yield pa.record_batch({"class": np.arange(len(counts)), "n": counts})


def _score_batches(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast, class_scores: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores, omitting terms that depend on ``rare`` words (not in the lexicon)."""
    word_scores = np.log10(np.append(lexicon.value.counts, 0) + 1)
    for batch in batches:
        words, tokens, offsets = _tokenize(batch["text"])
        lexicon_idx, word_classes = lexicon.value.look_up(words)
        classes = word_classes.astype(np.int16)[tokens]
        is_rare = (lexicon_idx < 0)[tokens]
        rare_idx = np.flatnonzero(is_rare)
        resolved = np.where(is_rare, -1, classes)
        rare_offsets = np.searchsorted(rare_idx, offsets)
        transition_scores = class_scores[np.roll(classes, 1), classes]
        transition_scores[is_rare | np.roll(is_rare, 1)] = 0
        context = [
            resolved[rare_idx - 1],
            classes[rare_idx],
            resolved[(rare_idx + 1) % len(tokens)],
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets) - np.diff(rare_offsets),
                "words": np.add.reduceat(
                    word_scores[lexicon_idx][tokens], offsets[:-1]
                ),
                "classes": np.add.reduceat(transition_scores, offsets[:-1]),
                "around": to_binary_array(
                    np.rec.fromarrays(context, dtype=_CLASS_CONTEXT_DTYPE), rare_offsets
                ),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, words.take(tokens[rare_idx])
                ),
            }
        )


def _score_rare_tokens(
    batches: Iterator[pa.RecordBatch], class_scores: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Add scores for transitions to and from rare tokens, using class overrides from ``placed``."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["around"])
        context, offsets = (
            data.view(_CLASS_CONTEXT_DTYPE),
            offsets // _CLASS_CONTEXT_DTYPE.itemsize,
        )
        prev_classes, classes, next_classes = (
            context[name].copy() for name in _CLASS_CONTEXT_DTYPE.names
        )
        overrides = batch["placed"].flatten().to_numpy()
        starts = np.repeat(offsets[:-1], batch["placed"].value_lengths().to_numpy())
        classes[starts + (overrides >> 32)] = overrides & _LOW_32_MASK
        transition_scores = class_scores[
            np.where(prev_classes < 0, np.roll(classes, 1), prev_classes), classes
        ]
        transition_scores += np.where(
            next_classes < 0, 0, class_scores[classes, next_classes]
        )
        row_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
        totals = batch["classes"].to_numpy() + np.bincount(
            row_idx, transition_scores, len(batch)
        )
        passthrough = batch.drop_columns(["classes", "around", "placed"])
        yield passthrough.append_column("classes", pa.array(totals))
