"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random

import pytest

from hubsync.llm.line_dedup import dedup_lines, drop_repeated_lines
from hubsync.llm.queries import deduplicated_lines


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def brute_force_dedup(texts: list[str], max_edits: int, min_chars: int) -> dict:
    def is_duplicate(a: str, b: str) -> bool:
        is_fuzzy_candidate = (
            min(len(a), len(b)) >= min_chars and abs(len(a) - len(b)) <= max_edits
        )
        return a == b or is_fuzzy_candidate and edit_distance(a, b) <= max_edits

    seen, expected = [], {}
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(lines):
            if line.strip():
                removed += [index] * any(
                    is_duplicate(line, earlier) for earlier in seen
                )
                seen.append(line)
        remaining_lines = (
            line for index, line in enumerate(lines) if index not in removed
        )
        expected[doc_id] = ("\n".join(remaining_lines), len(lines), removed)
    return expected


def collect_dedup_results(docs, **kwargs) -> dict:
    return {row[0]: row[1:] for row in dedup_lines(docs, **kwargs).collect()}


@pytest.mark.parametrize("max_edits, min_chars", [(1, 1), (1, 5), (0, 5)])
def test_matches_brute_force(corpus, max_edits, min_chars):
    rng = random.Random(min_chars)
    lines = ["".join(rng.choices("abé😀 ", k=rng.randrange(10))) for _ in range(400)]
    texts = ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]
    actual = collect_dedup_results(
        corpus(*texts), max_edits=max_edits, min_fuzzy_chars=min_chars
    )
    assert actual == brute_force_dedup(texts, max_edits, min_chars)


def test_query_removes_near_duplicates_of_any_length(spark, corpus, tmp_path):
    texts = ["The, end.\na\nsixteen letters!", "The end.\nb\n\nsixteen letters\nunlike"]
    corpus(*texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = {
        row[0]: row[1:] for row in deduplicated_lines(spark, str(tmp_path)).collect()
    }
    assert actual == {0: (texts[0], 3, []), 1: ("\nunlike", 5, [0, 1, 3])}


def test_edge_case_rows(corpus):
    long_line = "".join(random.Random(1).choices("abcdefgh ", k=700_000))
    docs = corpus(
        None,
        "",
        f"short\n\n{long_line}",
        f"{long_line[:-1]}\n\nshort\nshorn\n{long_line[:9]}!{long_line[9:]}",
        f"!{long_line[1:-1]}!",
        {"doc_id": 9, "text": "twice"},
        {"doc_id": 9, "text": "twice"},
        {"doc_id": None, "text": "no id"},
    )
    assert collect_dedup_results(docs) == {
        0: (None, 0, []),
        1: ("", 1, []),
        2: (f"short\n\n{long_line}", 3, []),
        3: ("\nshorn", 5, [0, 2, 4]),
        4: (f"!{long_line[1:-1]}!", 1, []),
        9: ("twice", 1, []),
    }


def test_long_runs_of_one_character(corpus):
    dashes = "-" * 300_000
    assert collect_dedup_results(corpus(dashes, f"{dashes}-")) == {
        0: (dashes, 1, []),
        1: ("", 1, [0]),
    }


def test_empty_corpus(corpus):
    assert collect_dedup_results(corpus()) == {}


def test_drop_repeated_lines_preserves_other_columns(corpus):
    duplicate = {"doc_id": 2, "text": "own\nall rights are reserved!", "source": "web"}
    docs = corpus("all rights are reserved", None, duplicate, duplicate, "own")
    docs = docs.selectExpr("*", "7 AS removed", "8 AS `n.lines`")
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    actual = sorted(deduped_df.collect())
    assert [(row.doc_id, row.text, row.source) for row in actual] == [
        (0, "all rights are reserved", None),
        (1, None, None),
        (2, "own", "web"),
        (4, "", None),
    ]
    assert {(row.row, row.removed, row["n.lines"]) for row in actual} == {
        ("extra", 7, 8)
    }
