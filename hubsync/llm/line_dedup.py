"""Remove exact and near-duplicate lines (edit distance at most 1) across a corpus.

Two lines are within edit distance 1 if deleting at most one character from each, at the same
position, makes them equal (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).
Each deletion variant is hashed together with its edit position (the gap). All lines that share a
variant are therefore within one edit of each other and only need verifying against the earliest.

A line has one variant per character, so emitting them all would greatly inflate the data. An edit
leaves one half of the line unchanged, so lines can only share a variant if they share that half.
Halves are matched first as blocking keys, which prunes variants without losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from hubsync.llm.corpus import deduplicate_by_doc_id
from hubsync.llm.workers import (
    to_code_points,
    prepare_workers,
    splitmix64,
    slice_by_bytes,
)
from hubsync.operators.grouping import aggregate_by
from hubsync.operators.joins import lookup
from hubsync.session import stage, stage_and_release_shuffle

MIN_FUZZY_CHARS = 16

_LINE_KEYS = ("doc_id", "line_no")
_SLICE_BYTES = 2**19


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = MIN_FUZZY_CHARS
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``removed_lines`` per document.

    Lines are split on line feeds, numbered from 0 and ordered by document id and line number. A
    line is removed if any earlier line, even a removed one, is within ``max_edits`` (0 or 1)
    character insertions, deletions or substitutions. Lines shorter than ``min_fuzzy_chars`` only
    match exactly, and blank lines are always kept. Lines are never truncated for comparison.

    Null text stays null and has no lines. Rows with a null id are dropped, rows are deduplicated by
    id, and other columns are ignored. Empty input returns an empty result.
    """
    return _remove_duplicate_lines(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), max_edits, min_fuzzy_chars
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = MIN_FUZZY_CHARS
) -> DataFrame:
    """Replace each document's ``text`` with its ``dedup_lines`` result, even if that is empty.

    All other columns are unchanged, including those derived from the text, such as its length.
    """
    metadata_struct = struct("*").withField("text", lit("")).alias("row")
    unique_docs = deduplicate_by_doc_id(docs).select("doc_id", "text", metadata_struct)
    cleaned = _remove_duplicate_lines(unique_docs, max_edits, min_fuzzy_chars)
    return cleaned.withColumn("row", col("row").withField("text", col("text"))).select(
        "row.*"
    )


def _remove_duplicate_lines(
    docs: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return the ``dedup_lines`` columns, followed by any other columns of ``docs``."""
    if max_edits not in (0, 1) or min_fuzzy_chars < 1:
        raise ValueError("max_edits must be 0 or 1, and min_fuzzy_chars at least 1.")
    prepare_workers(docs.sparkSession)
    fuzzy_condition = f"length(line) >= {min_fuzzy_chars}" if max_edits else "false"
    candidates = stage_and_release_shuffle(
        _find_candidate_lines(docs, fuzzy_condition), "suspect-lines"
    )

    distinct_lines = aggregate_by(
        candidates,
        ["line"],
        "min(struct(doc_id, line_no)) AS first",
        "bit_or(halves) AS halves",
    )
    distinct_lines = stage_and_release_shuffle(
        distinct_lines.select("first.*", "line", "halves"), "first-lines"
    )
    exact_duplicates = candidates.select(*_LINE_KEYS).join(
        distinct_lines.select(*_LINE_KEYS), [*_LINE_KEYS], "left_anti"
    )
    removed_lines = aggregate_by(
        exact_duplicates.unionByName(_find_near_duplicate_lines(distinct_lines)),
        ["doc_id"],
        "sort_array(collect_list(line_no)) AS removed",
    )
    removed_lines = stage_and_release_shuffle(removed_lines, "removed-lines")
    joined = docs.join(removed_lines.hint("shuffle_hash"), "doc_id", "left")
    remaining_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    return joined.selectExpr("*", r"split(text, '\n') AS lines").selectExpr(
        "doc_id",
        rf"IF(removed IS NULL, text, array_join({remaining_sql}, '\n')) AS text",
        "IF(text IS NULL, 0, size(lines)) AS n_lines",
        "coalesce(removed, array()) AS removed_lines",
        *docs.drop("doc_id", "text").columns,
    )


def _with_half_keys(lines: DataFrame) -> DataFrame:
    """Add the blocking ``key`` for the part of the line selected by ``half`` (0 to 3).

    ``frame`` is the length including the gap: the line's length when the gap replaces a character
    (halves 0 and 1), or one more when it is inserted (2 and 3). Odd halves are suffixes.
    """
    with_frame = lines.selectExpr("*", "chars + shiftright(half, 1) AS frame")
    half_sql = "IF(half % 2 = 0, left(line, middle), substring(line, middle + 1 - (frame - chars)))"
    return with_frame.selectExpr("*", "shiftright(frame, 1) AS middle").selectExpr(
        "*", f"xxhash64(frame, half % 2, {half_sql}) AS key"
    )


def _find_candidate_lines(docs: DataFrame, fuzzy_condition: str) -> DataFrame:
    """Find lines that share a half, with a bitmask of the ``halves`` shared by differing lines."""
    lines = docs.selectExpr(
        "doc_id", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    hashed_lines = lines.filter(r"btrim(line, ' \t\r\u000B\u000C') <> ''").selectExpr(
        "*",
        "length(line) AS chars",
        "xxhash64(line) AS digest",
        f"{fuzzy_condition} AS fuzzy",
    )
    keyed = _with_half_keys(
        hashed_lines.selectExpr("*", "explode(sequence(0, IF(fuzzy, 3, 0))) AS half")
    )
    half_keys = stage(
        keyed.selectExpr(
            *_LINE_KEYS, "half", "digest", "IF(fuzzy, key, digest) AS key"
        ),
        "halves",
    )
    shared_keys = aggregate_by(
        half_keys,
        ["key"],
        "count(*) > 1 AND min(half) < 2 AS is_shared",
        "min(digest) <> max(digest) AS varies",
    ).filter("is_shared")
    matches = lookup(half_keys.drop("digest"), shared_keys, ["key"], "inner")
    per_line = aggregate_by(
        matches, _LINE_KEYS, "bit_or(shiftleft(int(varies), half)) AS halves"
    )
    per_document = aggregate_by(
        per_line, ["doc_id"], "collect_list(struct(line_no, halves)) AS marks"
    )

    joined = docs.join(
        stage_and_release_shuffle(per_document, "marks").hint("shuffle_hash"), "doc_id"
    )
    line_sql = (
        "struct(m.line_no AS line_no, m.halves AS halves, lines[m.line_no] AS line)"
    )
    candidates_sql = rf"transform(array(split(text, '\n')), lines -> transform(marks, m -> {line_sql}))[0]"
    return joined.selectExpr("doc_id", f"inline({candidates_sql})")


def _find_near_duplicate_lines(distinct_lines: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``line_no`` of distinct lines within one edit of an earlier line."""
    shared_halves_sql = (
        "explode(filter(sequence(0, 3), n -> bit_get(halves, n) = 1)) AS half"
    )
    fuzzy_candidates = distinct_lines.filter("halves > 0")
    keyed = _with_half_keys(
        fuzzy_candidates.selectExpr("*", "length(line) AS chars", shared_halves_sql)
    )
    other_half_sql = "IF(half % 2 = 0, substring(line, middle + 1), left(line, middle - (frame - chars)))"
    padding_sql = "repeat(' ', frame - chars)"
    variants = keyed.selectExpr(
        "CAST(doc_id AS long)",
        "line_no",
        "key",
        "IF(half % 2 = 0, middle, 0) AS offset",
        f"{other_half_sql} || {padding_sql} AS before_gap",
        f"{padding_sql} || {other_half_sql} AS after_gap",
    ).mapInArrow(_hash_edit_variants, "doc_id long, line_no int, variant long, gap int")

    # Lines that share a variant differ in one character, so the alphabet bounds the window size.
    window_sql = (
        "OVER (PARTITION BY variant ORDER BY doc_id, line_no ROWS UNBOUNDED PRECEDING)"
    )
    earliest_columns = (
        f"first(doc_id) {window_sql} AS other_id",
        f"first(line_no) {window_sql} AS other_no",
    )
    is_later = "doc_id <> other_id OR line_no <> other_no"
    matches = variants.selectExpr(*_LINE_KEYS, "gap", *earliest_columns).filter(
        is_later
    )
    # Every gap in a repeated-character run matches. Deduplicate pairs to shuffle their text once.
    candidate_pairs = aggregate_by(
        matches, [*_LINE_KEYS, "other_id", "other_no"], "min(gap) AS gap"
    )
    lines = fuzzy_candidates.select(*_LINE_KEYS, "line")
    other_lines = lines.toDF("other_id", "other_no", "other")
    pairs = candidate_pairs.join(other_lines, ["other_id", "other_no"]).join(
        lines, [*_LINE_KEYS]
    )
    # The edit distance is at most 1 if the lines match on both sides of the gap.
    suffix_length = "greatest(length(line), length(other)) - gap - 1"
    match_condition = f"left(line, gap) = left(other, gap) AND right(line, {suffix_length}) = right(other, {suffix_length})"
    verified = pairs.filter(
        f"abs(length(line) - length(other)) <= 1 AND {match_condition}"
    )
    return verified.select(*_LINE_KEYS).distinct()


def _hash_edit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the variant for every gap position in the edited half, in linear time.

    Each hash is the unchanged half's key plus a term for each remaining character and its position
    in the frame. ``before_gap`` and ``after_gap`` hold the characters aligned to the positions they
    take before and after the gap.
    """
    for batch in batches:
        row_offset = 0
        for chunk in slice_by_bytes(batch["before_gap"], _SLICE_BYTES):
            rows = batch.slice(row_offset, len(chunk))
            row_offset = row_offset + len(chunk)
            _, before, offsets = to_code_points(rows["before_gap"])
            _, after, _ = to_code_points(rows["after_gap"])
            row_indices = np.repeat(np.arange(len(rows)), np.diff(offsets))
            starts = offsets[row_indices]
            ends = offsets[row_indices + 1]
            gaps = np.arange(len(row_indices)) - starts
            before, after = (
                np.cumulative_sum(
                    splitmix64(gaps << 32 | code_points), include_initial=True
                )
                for code_points in (before, after)
            )
            hashes = (before[:-1] - before[starts] + after[ends] - after[1:]).view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "line_no": rows["line_no"].take(row_indices),
                    "variant": hashes + rows["key"].to_numpy()[row_indices],
                    "gap": (gaps + rows["offset"].to_numpy()[row_indices]).astype(
                        np.int32
                    ),
                }
            )
