"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are stored slot by slot, one bit per language, so the AND of an n-gram's slots is the set of all
languages that contain it. The predicted language is the one whose bit is set most often, after
correcting for each filter's false positive rate.

Any number of languages is supported. The filters are stored in a table with one byte plane per
eight languages, sized to their n-gram counts, and are broadcast in groups of bounded size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit, xxhash64

from hubsync.llm.corpus import sanitize_text
from hubsync.llm.workers import (
    make_arrow_udf,
    flatten_bytes,
    prepare_workers,
    slice_by_bytes,
)
from hubsync.operators.grouping import aggregate_by
from hubsync.operators.numbering import number_rows
from hubsync.session import stage

UNDETERMINED = "und"

NGRAM_BYTES = (3, 5)
MAX_DOCUMENTS_PER_LANGUAGE = 50_000
# An n-gram is typical of a language if its share of that language's n-grams is at least MIN_SHARE
# (so at most 1 / MIN_SHARE qualify) and at least MIN_RELATIVE_SHARE of its top share in any language.
MIN_SHARE = 1 / 200_000
MIN_RELATIVE_SHARE = 0.25
MIN_SCORE = 0.1
MAX_GROUP_BYTES = 2**25

_FILTER_TABLE_SCHEMA = "first int, languages array<string>, false_positive_rates array<double>, plane binary"
# Keeps the false positive rate under 1.4% and, together with MIN_SHARE, each plane under 4 MB.
_SLOTS_PER_NGRAM = 16
_MIN_SLOTS = 2**18
# Odd multipliers, one per hash function.
_HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_SLICE_BYTES = 2**16
_BLOCK_GRAMS = 2**21
_LETTER = r"\pL"
_SPACE = ord(" ")
# ASCII digits, punctuation and control characters carry little signal, so normalize them to spaces.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class FilterGroup:
    """In-memory Bloom filters for a group of ``languages``."""

    languages: tuple[str, ...]
    planes: Sequence[np.ndarray]
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the share of each text's n-grams that are in each language's filter."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros(len(texts))
        for ngrams, counts in _extract_ngrams(texts):
            slots = {
                size: _hash_to_slots(ngrams, size)
                for size in set(map(len, self.planes))
            }
            row_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
            totals += counts
            for index, plane in enumerate(self.planes):
                masks = np.bitwise_and(*map(plane.take, slots[len(plane)]))
                mask_counts = np.bincount(
                    row_offsets + masks, minlength=len(texts) * 256
                )
                hits[:, index] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
        hit_rates = hits.reshape(len(texts), -1) / np.maximum(totals, 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip(
            (hit_rates[:, : len(fp_rates)] - fp_rates) / (1 - fp_rates), 0, 1
        )


@dataclass(frozen=True)
class LanguageFilters:
    """A trained model, stored as a ``table`` with one row per eight languages, most frequent first."""

    table: DataFrame

    def save(self, folder: str) -> None:
        """Write the filters to a new folder so they outlive the temporary files from training."""
        self.table.write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageFilters:
        """Load filters written by ``save``."""
        return cls(spark.read.schema(_FILTER_TABLE_SCHEMA).parquet(folder))

    def groups(self) -> Iterator[FilterGroup]:
        """Yield the filters in order, in groups of up to ``MAX_GROUP_BYTES`` but at least one plane."""
        offset = 0
        max_planes = MAX_GROUP_BYTES // _MIN_SLOTS
        while plane_sizes := self._planes(
            offset, max_planes, "first", "length(plane) AS size"
        ):
            n_planes = max(
                1,
                np.sum(np.cumsum([row.size for row in plane_sizes]) <= MAX_GROUP_BYTES),
            )
            rows = self._planes(offset, n_planes, "*")
            yield FilterGroup(
                tuple(language for row in rows for language in row.languages),
                [np.frombuffer(row.plane, np.uint8) for row in rows],
                np.array([rate for row in rows for rate in row.false_positive_rates]),
            )
            offset += n_planes

    def _planes(self, start: int, count: int, *columns: str) -> list:
        rows = self.table.filter(
            f"first >= {8 * start} AND first < {8 * (start + count)}"
        )
        return sorted(rows.selectExpr(*columns).collect())


def train_language_filters(
    labelled: DataFrame, max_documents_per_language: int = MAX_DOCUMENTS_PER_LANGUAGE
) -> LanguageFilters:
    """Train language filters on the rows with non-null ``text`` and ``lang``.

    Each language is trained on at most ``max_documents_per_language`` distinct texts, sampled by
    lowest hash. Duplicates count once throughout, so they do not affect the model.
    """
    prepare_workers(labelled.sparkSession)
    labelled = (
        labelled.select("text", "lang").dropna().withColumn("hash", xxhash64("text"))
    )
    ranked = number_rows(
        labelled.select("lang", "hash").distinct(), ["lang"], ["hash"], "place"
    )
    cutoff_expr = (
        f"max(hash) FILTER (WHERE place < {max_documents_per_language}) AS last_hash"
    )
    language_stats = aggregate_by(
        ranked, ["lang"], "-count(*) AS rarity", cutoff_expr
    ).withColumn("all", lit(0))
    languages = stage(
        number_rows(language_stats, ["all"], ["rarity", "lang"], "language"),
        "languages",
    )

    sampled_docs = labelled.join(languages, "lang").filter("hash <= last_hash")
    sample = sampled_docs.select(
        col("language").cast("int"), sanitize_text().alias("text")
    ).distinct()
    language_ngrams = languages.join(
        _select_typical_ngrams(sample).hint("merge"), "language", "left"
    )
    by_plane = language_ngrams.selectExpr(
        "language DIV 8 AS eight", "language", "lang", "grams"
    )
    return LanguageFilters(
        stage(
            by_plane.groupBy("eight").applyInArrow(
                _build_filter_row, _FILTER_TABLE_SCHEMA
            ),
            "filters",
        )
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, the share of n-grams typical of that language.

    Predictions use the full text and no other column. Texts that are null or have no letters get
    "und" and 0, as do all texts if the model has no languages. Ties are broken by most distinct
    training texts, then by name. Rows are scored independently, so duplicates are preserved and
    empty input produces empty output.
    """
    predictions, prediction_col = _with_prediction(docs, filters)
    output_columns = {
        "lang_pred": col(prediction_col)["language"],
        "score": col(prediction_col)["score"],
    }
    return predictions.withColumns(output_columns).drop(prediction_col)


def drop_unidentified(
    docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score above ``min_score`` in a trained language, preserving all columns.

    Empty filters provide no evidence against a text, so if all filters are empty, only texts
    that are null or have no letters are dropped.
    """
    if filters.table.filter("array_max(false_positive_rates) > 0").isEmpty():
        return docs.filter(sanitize_text().rlike(_LETTER))
    predictions, prediction_col = _with_prediction(docs, filters)
    return predictions.filter(col(prediction_col)["score"] > min_score).drop(
        prediction_col
    )


def _with_prediction(
    docs: DataFrame, filters: LanguageFilters
) -> tuple[DataFrame, str]:
    """Add a column with the best prediction, and return the DataFrame and the column name.

    Rows are staged between filter groups so that only one group is in memory at a time.
    """
    spark = docs.sparkSession
    prediction_col = f"guess_{uuid.uuid4().hex}"
    broadcast = None
    default_expr = (
        f"struct(0D AS score, {-(2**31)} AS precedence, '{UNDETERMINED}' AS language)"
    )
    df = docs.withColumn(prediction_col, expr(default_expr))
    for index, group in enumerate(filters.groups()):
        if broadcast:
            df = stage(df, "guesses")
            broadcast.destroy()
        broadcast = spark.sparkContext.broadcast(group)
        df = df.withColumn(
            prediction_col,
            greatest(col(prediction_col), _predict_language(spark, broadcast, -index)),
        )
    return df, prediction_col


def _predict_language(
    spark: SparkSession, broadcast: Broadcast, precedence: int
) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        labels = pa.array([UNDETERMINED, *broadcast.value.languages])
        has_letters = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        undetermined_scores = np.where(has_letters, -1.0, 0.0)
        scores = np.column_stack(
            [undetermined_scores, broadcast.value.shares(texts) * has_letters[:, None]]
        )
        columns = {
            "score": scores.max(axis=1).clip(0),
            "precedence": np.full(len(texts), precedence, np.int32),
            "language": labels.take(scores.argmax(axis=1)),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "score double, precedence int, language string"
    return make_arrow_udf(spark, predict, schema, _SLICE_BYTES)(sanitize_text())


def _select_typical_ngrams(sample: DataFrame) -> DataFrame:
    partial_counts = sample.mapInArrow(_count_ngrams, "language int, gram long, n long")
    counts = stage(
        aggregate_by(partial_counts, ["language", "gram"], "sum(n) AS n"), "grams"
    )
    totals = stage(aggregate_by(counts, ["language"], "sum(n) AS total"), "totals")
    frequent = counts.join(totals, "language").filter(f"n / total >= {MIN_SHARE}")
    relative_share_expr = (
        "n / total / max(n / total) OVER (PARTITION BY gram) AS relative"
    )
    typical = frequent.selectExpr("*", relative_share_expr).filter(
        f"relative >= {MIN_RELATIVE_SHARE}"
    )
    return aggregate_by(typical, ["language"], "collect_list(gram) AS grams")


def _build_filter_row(eight: pa.Table) -> pa.Table:
    """Build the filter table row for up to eight languages."""
    eight = eight.sort_by("language")
    ngrams = [
        np.array(ngram_list.values or [], np.int64).view(np.uint64)
        for ngram_list in eight["grams"]
    ]
    required_slots = max(_MIN_SLOTS, _SLOTS_PER_NGRAM * max(map(len, ngrams)))
    plane = np.zeros(2 ** (required_slots - 1).bit_length(), np.uint8)
    fp_rates = []
    for bit, language_ngrams in enumerate(ngrams):
        slots = np.unique(np.concatenate(_hash_to_slots(language_ngrams, len(plane))))
        plane[slots] |= 1 << bit
        fp_rates.append((len(slots) / len(plane)) ** len(_HASH_MULTIPLIERS))
    return pa.table(
        {
            "first": eight["language"][:1].cast(pa.int32()),
            "languages": [eight["lang"].to_pylist()],
            "false_positive_rates": [fp_rates],
            "plane": [plane.tobytes()],
        }
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            blocks = (
                ngrams
                for part in slice_by_bytes(texts, 2**20)
                for ngrams, _ in _extract_ngrams(part)
            )
            partial_counts = pa.concat_arrays(
                [pc.value_counts(ngrams.view(np.int64)) for ngrams in blocks]
            )
            table = pa.Table.from_struct_array(partial_counts)
            sums = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            columns = [
                pa.repeat(language, len(sums)),
                sums["values"],
                sums["counts_sum"],
            ]
            yield from pa.table(columns, ["language", "gram", "n"]).to_batches()


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-bounded blocks of integer-encoded n-grams, each with its n-gram count per text."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    padded = np.insert(
        _BYTE_NORMALIZATION_TABLE.take(data), np.repeat(offsets, 2)[1:-1], _SPACE
    )
    starts = offsets[:-1] + 2 * np.arange(len(texts))
    is_repeated_space = np.concatenate(
        [[False], (padded[1:] == _SPACE) & (padded[:-1] == _SPACE)]
    )
    is_repeated_space[starts] = False
    normalized = padded[~is_repeated_space]
    starts -= np.searchsorted(np.flatnonzero(is_repeated_space), starts)
    ends = np.append(starts[1:], len(normalized))

    # Sliding 8-byte windows, one per position. The n-gram is the window's low n bytes.
    windows = np.ndarray(
        len(normalized), "<u8", np.append(normalized, np.zeros(8, np.uint8)), 0, (1,)
    )
    for n in NGRAM_BYTES:
        in_bounds = np.ones(len(normalized), bool)
        in_bounds[np.maximum(ends[:, None] - np.arange(1, n), starts[:, None])] = False
        for block_start in range(0, len(normalized), _BLOCK_GRAMS):
            block_end = block_start + _BLOCK_GRAMS
            counts = (ends - n + 1).clip(block_start, block_end) - starts.clip(
                block_start, block_end
            )
            yield (windows[block_start:block_end] & np.uint64(256**n - 1))[
                in_bounds[block_start:block_end]
            ], counts.clip(0)


def _hash_to_slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    shift = 64 - (n_slots - 1).bit_length()
    return [
        (ngrams * multiplier >> shift).view(np.int64)
        for multiplier in _HASH_MULTIPLIERS
    ]
