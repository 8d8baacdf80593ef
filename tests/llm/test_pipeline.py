"""Test the pipeline end to end with known duplicates and edge-case rows."""

from __future__ import annotations

from functools import partial
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hubsync.llm.bpe import encode
from hubsync.llm.corpus import read_documents
from hubsync.llm.line_dedup import dedup_lines
from hubsync.llm.mixing import (
    MixConfig,
    compute_document_sizes,
    mix_documents,
    plan_mix,
    compute_source_targets,
)
from hubsync.session import stage
from hubsync.sinks.files import TermsChanged


def dies(spark, docs, sf_dir):
    return docs.filter("raise_error('out of luck') IS NULL")


def test_each_stage_consumes_previous_stage_output(spark, corpus):
    long_text = "the quick brown fox jumps over the lazy dog " * 2_000
    texts = [
        long_text,
        f"{long_text} fox",
        "a lazy fox",
        "a lazy fox",
        None,
        "",
        "12 345",
        "ωψχ φυτ",
    ]
    duplicate = {"doc_id": 8, "text": "brown dog"}
    labelled = (
        {"text": text, "lang": "en" if n < 6 else None} for n, text in enumerate(texts)
    )
    docs = raw_df = corpus(
        *labelled, duplicate, duplicate, {"doc_id": None, "text": "quick dog"}
    )

    ids_by_stage = []
    for name, transform in corpus_pipeline.STAGES:
        mixed_columns = [*raw_df.drop("shard").columns, "shard", "position", "places"]
        assert docs.columns == (
            mixed_columns if name == "bpe_encoding" else raw_df.columns
        )
        docs = stage(transform(spark, docs, ""), name)
        ids_by_stage.append(
            sorted((row.doc_id for row in docs.select("doc_id").collect()), key=str)
        )
    assert ids_by_stage[:3] == [[0, 1, 2, 3, 8, 8, None], [0, 1, 3, 8], [0, 3, 8]]
    assert (
        set(ids_by_stage[3]) == {0, 3, 8}
        and len(ids_by_stage[3]) > 3
        and ids_by_stage[4] == ids_by_stage[3]
    )
    assert all(
        row.lossless and len(row.token_ids) == 4 * row.n_tokens
        for row in docs.collect()
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [2, 3, 3, None]),
        ("exact_dedup", [1, 2, 3]),
        ("simhash_near_dedup", [0, 2, 3]),
        ("mix_sources", [2, 3, 3]),
        ("bpe_encoding", [0, 1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, corpus, name, kept):
    long_doc = {"text": "a long text " * 200_000, "lang": "en", "source": "books"}
    duplicate = {"doc_id": 3, "text": "long", "source": "web"}
    docs = corpus(
        None, "", long_doc, duplicate, duplicate, {"doc_id": None, "text": "a text"}
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == kept


def test_invalid_utf8_does_not_fail_job(spark, corpus):
    # Deliberately append invalid UTF-8 to each text.
    texts = (
        {"text": f"a line that is nearly the same {n}", "lang": "en"} for n in range(2)
    )
    docs = corpus(*texts).selectExpr(
        "* EXCEPT (text)", "text || string(X'FF20') AS text"
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [
        row.lossless
        for row in corpus_pipeline.tokenize(spark, filtered_df, "").collect()
    ] == [0, 0]
    assert sorted(row.removed_lines for row in dedup_lines(docs).collect()) == [[], [0]]


def test_empty_corpus(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": pa.array([], pa.int64())}), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    def write_documents(texts: list) -> None:
        rows = [
            {"doc_id": n, "text": text, "lang": "en"} for n, text in enumerate(texts)
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")

    def run_stages(stages: list):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_resumably(spark, *directories)

    directories = (str(tmp_path), str(tmp_path / "work"))
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, dies) for name, _ in stages]
    write_documents(["a lazy fox", "a lazy fox", "A  lazy fox", "the brown dog", None])
    with pytest.raises(Exception, match="out of luck"):
        run_stages(stages[:2] + failing_stages[2:])
    assert {
        row.doc_id for row in run_stages(failing_stages[:2] + stages[2:]).collect()
    } == {1, 3}
    assert corpus_pipeline.funnel(spark, *directories).collect() == [
        (None, 5, 4, 3, 2, 3, 3)
    ]

    write_documents(["other documents"])
    with pytest.raises(TermsChanged):
        run_stages(stages)


def test_resumed_run_with_300_languages_writes_tokens_in_mix_order(
    spark, vocabulary, tmp_path, monkeypatch
):
    words = ["".join(letters) * 2 for letters in product("abcdefg", repeat=3)][:300]
    rows = [
        {"doc_id": n, "text": w, "lang": w, "source": w[-1]}
        for n, w in enumerate(words)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    config = MixConfig(block_documents=2, shard_blocks=8)
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "mix_documents", partial(mix_documents, recipe=config)
    )
    argv = [str(tmp_path), str(tmp_path / "tokens"), "--work", str(tmp_path / "work")]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:-1], (stages[-1][0], dies)]
    )
    with pytest.raises(Exception, match="out of luck"):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main(argv)

    docs = read_documents(spark, str(tmp_path))
    sizes = compute_document_sizes(docs)
    token_ids = dict(encode(docs, vocabulary).select("doc_id", "token_ids").collect())
    plan = plan_mix(sizes, compute_source_targets(sizes, config), config).sort(
        "shard", "position"
    )
    shard_tables = [
        pq.read_table(path) for path in sorted(tmp_path.glob("tokens/part-*"))
    ]
    written_rows = [
        (n, row) for n, table in enumerate(shard_tables) for row in table.to_pylist()
    ]
    assert len(shard_tables) > 24 and all(n == row["shard"] for n, row in written_rows)
    assert [
        (n, row["position"], row["doc_id"], row["token_ids"]) for n, row in written_rows
    ] == [
        (row.shard, row.position, row.doc_id, token_ids[row.doc_id])
        for row in plan.collect()
    ]
