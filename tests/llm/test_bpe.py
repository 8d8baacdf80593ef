"""Test BPE encoding and decoding against the tokenizers and tiktoken libraries."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from hubsync.llm.bpe import Encoder, decode, encode, round_trip
from hubsync.llm.queries import token_round_trip
from hubsync.llm.vocabulary import DEFAULT_FILE, Vocabulary, split_words
from hubsync.llm.workers import flatten_bytes

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
# Fragments used to generate deliberately garbled texts for fuzz testing.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　\0'.-_sStdm1٣²éß字😀́",
    "  ",
    "re",
    "ve",
    "ll",
]
TEXT_FRAGMENTS += ["the", " tion", "<|endoftext|>", "<|end", "oftext|>"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(TOKENIZER_PATH))


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def assert_same_ids(encoder, library, texts, match_special=True):
    actual = encoder.encode(pa.array(texts, pa.string()), 4, match_special).to_pylist()
    for text, packed in zip(texts, actual, strict=True):
        assert (
            unpack_token_ids(packed)
            == library.encode(text, add_special_tokens=False).ids
        ), text[:80]


@pytest.mark.parametrize("match_special", [True, False])
def test_fuzzed_texts_match_reference(encoder, match_special):
    rng = random.Random(0)
    library = Tokenizer.from_file(str(TOKENIZER_PATH))
    library.encode_special_tokens = not match_special
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(8000)
    ]
    assert_same_ids(encoder, library, texts, match_special)


def test_encodes_long_words_and_empty_inputs(encoder, library):
    random_word = "".join(random.Random(0).choices("etaoinsé", k=20_000))
    assert_same_ids(
        encoder, library, ["a" * 5001, "-" * 999, " " * 300 + "x", random_word]
    )
    for texts in ([], [""], ["", ""], ["a"]):
        assert_same_ids(encoder, library, texts)


def test_pre_tokenization_matches_reference_across_unicode(library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x20000, 3),
    ]
    code_points += range(0x20000, sys.maxunicode, 211)
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
    )
    words, _ = split_words(pa.array([text]), ())
    expected = library.pre_tokenizer.pre_tokenize_str(text)
    assert [len(word) for word in words.to_pylist()] == [
        len(word) for word, _ in expected
    ]


def test_validation_flags_exactly_the_incorrect_proposals(
    encoder, library, sample_documents
):
    texts = pa.array([doc["text"] for doc in sample_documents[:20]])
    words = split_words(texts, ())[0].unique()
    data, offsets = flatten_bytes(words)
    tokens = encoder.propose(data, offsets)
    proposed_ids = [
        part[part >= 0].tolist() for part in np.split(tokens, offsets[1:-1])
    ]
    expected_ids = [library.encode(word.decode()).ids for word in words.to_pylist()]
    mismatches = [
        i for i, expected in enumerate(expected_ids) if proposed_ids[i] != expected
    ]
    assert 0 < len(mismatches) < len(words)
    assert encoder.failing_words(tokens, offsets).tolist() == mismatches


def test_token_unreachable_by_merges_is_not_proposed(tmp_path):
    definition = json.loads(TOKENIZER_PATH.read_bytes())
    ids = {token: n for token, n in definition["model"]["vocab"].items() if n < 256}
    definition["model"]["vocab"] = ids | {"bc": 256, "ab": 257, "abc": 258}
    definition["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    (path := tmp_path / "odd.json").write_text(
        json.dumps(definition | {"added_tokens": []})
    )
    assert_same_ids(
        Encoder(Vocabulary.load(path)), Tokenizer.from_file(str(path)), ["abc", "abab"]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(TOKENIZER_PATH.with_name("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(corpus, vocabulary):
    texts = [None, "", "it's<|endoftext|> né", "word " * 1_000_000]
    docs = corpus(*texts, *[{"doc_id": None, "text": "again"}] * 2)
    actual = decode(
        encode(docs, vocabulary, id_bytes=2), vocabulary, id_bytes=2
    ).collect()
    assert [row.decoded for row in actual] == [
        *(text or "" for text in texts),
        "again",
        "again",
    ]
    assert {row.key for row in actual} == {"extra"}
    assert round_trip(corpus(), vocabulary).count() == 0


def test_decoding_arbitrary_ids_matches_reference(frame, vocabulary, library):
    rng = random.Random(0)
    candidate_ids = [*range(90, 256), 50256, 50257, 2**31, 447, 12520]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(500)]
    rows = [{"token_ids": np.array(ids, "<u4").tobytes()} for ids in sequences]
    actual = decode(frame([*rows, {}], "token_ids binary"), vocabulary).collect()
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in [*sequences, []]
    ]
    assert [row.decoded for row in actual] == expected


def test_query_matches_reference_on_sample_data(
    spark, sample_dir, sample_documents, library
):
    actual = {row[0]: row[1:] for row in token_round_trip(spark, sample_dir).collect()}
    for doc in sample_documents:
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        contents = np.array(ids, "<u4").tobytes(), doc["text"].encode()
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        assert actual[doc["doc_id"]] == (len(ids), *digests)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(corpus, sample_documents, name):
    path = TOKENIZER_PATH.with_name(name)
    specials = {"<|endoftext|>": 50_256}
    lines = map(bytes.split, path.read_bytes().splitlines())
    library = tiktoken.Encoding(
        name,
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines},
        special_tokens=specials,
    )
    rng = random.Random(0)
    texts = [doc["text"] for doc in sample_documents[:100]]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(1000)]
    texts += [library.decode(rng.choices(range(50_256), k=20)) for _ in range(3000)]
    rows = round_trip(
        corpus(*texts), Vocabulary.load_ranks(str(path), specials)
    ).collect()
    for text, row in zip(texts, rows, strict=True):
        assert unpack_token_ids(row.token_ids) == library.encode(
            text, allowed_special="all"
        ), text[:80]
        assert row.decoded == text


@pytest.mark.parametrize("token, specials", [(b"abc", {}), (b"ab", {"<end>": 256})])
def test_rejects_invalid_rank_files(tmp_path, token, specials):
    tokens = [*(bytes([byte]) for byte in range(256)), token]
    path = tmp_path / "ranks"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    with pytest.raises(ValueError):
        Vocabulary.load_ranks(str(path), specials)
