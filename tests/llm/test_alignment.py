"""Test token alignment against a set-based reference built on the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hubsync.llm.alignment import align_tokens, count_alignment_links, score_links
from hubsync.llm.queries import token_alignments
from hubsync.llm.tokenizing import BytePairTokenizer, SentencePieceTokenizer

# Synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "a▁b",
    "<s> <|endoftext|> <unk> <0x41>",
    "😀 ﬁn 漢字 \x00 � it's\r\n",
    "x" * 5000,
    *("".join(parts) for parts in product(["", " ", "  ", "\n", "né"], repeat=4)),
]


@pytest.fixture(scope="module")
def tokenizers(vocabulary) -> tuple:
    return BytePairTokenizer(vocabulary), SentencePieceTokenizer()


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference function that aligns a text into ``(ids_a, ids_b)`` token groups."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    )

    def decode_piece(token_id: int) -> bytes:
        piece = b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple]:
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        if b"".join(map(decode_piece, ids_b)) != f" {text}".encode():
            return []
        # Tokenizer A's vocabulary entries have one character per byte.
        ends_a = list(accumulate((len(a.id_to_token(n)) for n in ids_a), initial=0))
        ends_b = list(accumulate((len(decode_piece(n)) for n in ids_b), initial=0))
        common = set(ends_a) & set(ends_b)
        bounds = (
            [n for n, end in enumerate(ends) if end in common]
            for ends in (ends_a, ends_b)
        )
        return [(ids_a[i:k], ids_b[j:m]) for (i, j), (k, m) in pairwise(zip(*bounds))]

    return align_text


def format_groups(groups: list[tuple]) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_edge_case_groups_match_reference(corpus, tokenizers, plain_groups, id_bytes):
    texts = ["worldly things", *EDGE_CASE_TEXTS, "a rather überlong text. " * 50_000]
    docs = corpus(*texts, *[{"doc_id": None, "text": texts[0]}] * 2)
    actual = align_tokens(docs, *tokenizers, id_bytes).collect()
    assert [row.doc_id for row in actual] == [*range(len(texts)), None, None]
    for row in actual:
        groups = plain_groups(texts[row.doc_id or 0])
        packed = (row.ids_a, row.ids_b, row.links)
        ids_a, ids_b, links = (
            np.frombuffer(ids, f"<u{id_bytes}").tolist() for ids in packed
        )
        bounds = pairwise(
            [(0, 0), *np.frombuffer(row.cuts, "<u4").reshape(-1, 2).tolist()]
        )
        assert [(ids_a[i:k], ids_b[j:m]) for (i, j), (k, m) in bounds] == groups
        assert links == [ids[-1] for group in groups for ids in group]
        assert (row.n_a, row.n_b, row.n_groups) == (len(ids_a), len(ids_b), len(groups))
        assert row.groups == format_groups(groups)


def test_invalid_utf8_produces_no_tokens(corpus, tokenizers):
    # Deliberately corrupted for this test.
    docs = corpus("text").selectExpr("doc_id", "text || string(X'FF') AS text")
    aligned = align_tokens(docs, *tokenizers)
    row = score_links(aligned, count_alignment_links(aligned)).first()
    assert (row.n_a, row.n_b, row.groups, row.n_links, row.n_best) == (0, 0, "", 0, 0)


def test_scores_links_with_counts_from_another_corpus(corpus, tokenizers):
    counts = count_alignment_links(
        align_tokens(corpus("the the", "the end"), *tokenizers)
    )
    row = score_links(
        align_tokens(corpus("the end of the"), *tokenizers), counts
    ).first()
    assert (row.n_links, row.n_best, row.count_sum) == (4, 3, 3 + 1 + 0 + 3)


def test_empty_corpus_returns_no_rows(corpus, tokenizers):
    aligned = align_tokens(corpus(), *tokenizers)
    assert score_links(aligned, count_alignment_links(aligned)).count() == 0


def test_rejects_insufficient_id_width(corpus, tokenizers):
    with pytest.raises(ValueError):
        align_tokens(corpus(), *tokenizers, id_bytes=1)


def test_query_matches_reference_counts(
    spark, tmp_path, sample_documents, plain_groups
):
    texts = [doc["text"] for doc in sample_documents[:300]] + EDGE_CASE_TEXTS
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    docs = list(map(plain_groups, texts))
    counts = Counter((a[-1], b[-1]) for groups in docs for a, b in groups)
    max_counts = Counter()
    for (_, id_b), n in counts.items():
        max_counts[id_b] = max(max_counts[id_b], n)

    actual = sorted(token_alignments(spark, str(tmp_path)).collect())
    for row, groups in zip(actual, docs, strict=True):
        links = [(a[-1], b[-1]) for a, b in groups]
        assert row[1:] == (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
    assert 0 < sum(row.n_best for row in actual) < sum(row.n_links for row in actual)
