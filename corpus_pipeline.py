"""Build a tokenized training mix from raw documents.

Each stage consumes the output of the previous one. Its result is materialized to shared storage and
read back, so losing an executor only reruns tasks of the current stage.

Every stage treats null text as empty, processes texts without truncation, and returns empty output
for empty input. Extra columns pass through all stages but the last, whatever their names, except
that the mixing stage overwrites ``shard``, ``position`` and ``places``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hubsync.llm.bpe import round_trip
from hubsync.llm.corpus import read_documents
from hubsync.llm.exact_dedup import drop_exact_duplicates
from hubsync.llm.language_id import drop_unidentified, train_language_filters
from hubsync.llm.mixing import get_sampled_documents, mix_documents, write_shards
from hubsync.llm.simhash import drop_near_duplicates
from hubsync.llm.vocabulary import Vocabulary
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.session import build_session, own_scratch, stage
from hubsync.sinks.files import ensure_run_config
from hubsync.sinks.tables import Table
from hubsync.sources.exports import edition


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in the labelled documents.

    Texts without letters are also dropped. Rows are classified by text alone, so a null ``lang`` or
    id has no effect and duplicate rows get the same result. A tie between languages does not drop a
    row. If no text is labelled, all texts with letters are kept.
    """
    return drop_unidentified(docs, train_language_filters(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the highest id.

    Empty texts are duplicates of each other. Null ids are dropped, and duplicate ids count once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each SimHash cluster.

    Texts without words form one cluster. Null ids are dropped, and duplicate ids count once.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and shuffle the result into shards.

    A null source is treated as a separate source, and sources without words are excluded. Ties in
    the random order are broken by id. Null ids are dropped, and duplicate ids count once. Ordering
    columns are appended so the mix's order can be restored regardless of file read order.
    """
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mix as packed token ids, and flag whether it decodes losslessly.

    Returns one row per input row, with its ``shard`` and ``position``, but a document sampled
    several times is encoded only once. Rows that do not come from a mix get nulls in those columns,
    and may be duplicated or have a null id. An empty text has no tokens.
    """
    encoded = round_trip(get_sampled_documents(docs), Vocabulary.load()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "length(token_ids) DIV 4 AS n_tokens",
        "token_ids",
        "decoded = coalesce(text, '') AS lossless",
        "places",
    )
    return encoded.selectExpr("* EXCEPT (places)", "inline(places)")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``work_dir`` and skip completed stages.

    A failed job resumes from the interrupted stage. Reusing the directory with different documents
    or stages raises an error.
    """
    docs = read_documents(spark, sf_dir)
    run_config = {"documents": edition(docs), "stages": [name for name, _ in STAGES]}
    ensure_run_config(spark, f"{work_dir}/run.json", run_config)
    for name, transform in STAGES:
        checkpoint = Table(spark, f"{work_dir}/{name}")
        if not checkpoint.location():
            with own_scratch(spark):
                checkpoint.replace(transform(spark, docs, sf_dir))
        docs = checkpoint.read()
    return docs


def funnel(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Count rows per source in ``documents`` and after each stage of a completed resumable run."""
    stage_dfs = {"documents": read_documents(spark, sf_dir)}
    stage_dfs |= {name: Table(spark, f"{work_dir}/{name}").read() for name, _ in STAGES}
    combined_df = stack(
        docs.selectExpr("source", f"'{name}' AS step")
        for name, docs in stage_dfs.items()
    )
    return aggregate_by(
        combined_df,
        ["source"],
        *(f"count_if(step = '{name}') AS {name}" for name in stage_dfs),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Write an export's tokenized mix as one Parquet file per shard, and clean up scratch files."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("export", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--work", help="folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with own_scratch(spark):
        mix = (
            run_resumably(spark, args.export, args.work)
            if args.work
            else run(spark, args.export)
        )
        write_shards(mix, args.output)
    if args.work:
        Table(spark, f"{args.work}/funnel").replace(
            funnel(spark, args.export, args.work)
        ).show()


if __name__ == "__main__":
    main()
