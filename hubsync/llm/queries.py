"""Queries that apply the corpus operators to the full tables of an export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, format_string, length, lit, sha2

from hubsync.llm.alignment import align_tokens, count_alignment_links, score_links
from hubsync.llm.bpe import round_trip
from hubsync.llm.chat import compute_conversation_digests, format_chats
from hubsync.llm.class_model import score_documents, train_class_model
from hubsync.llm.corpus import read_documents, read_pages, deduplicate_by_doc_id
from hubsync.llm.exact_dedup import find_exact_duplicates
from hubsync.llm.language_id import identify_languages, train_language_filters
from hubsync.llm.line_dedup import dedup_lines
from hubsync.llm.manifest import build_manifest, verify_documents
from hubsync.llm.mixing import compute_document_sizes, plan_mix, compute_source_targets
from hubsync.llm.simhash import find_near_duplicates
from hubsync.llm.sketches import sketch_to_hex, containment, sketch, text_containment
from hubsync.llm.tokenizing import BytePairTokenizer, SentencePieceTokenizer
from hubsync.llm.url_filter import RULES_SCHEMA, classify_urls
from hubsync.llm.vocabulary import Vocabulary
from hubsync.operators.grouping import aggregate_by
from hubsync.session import create_report_df, stage

URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)

# DuckDB SQL reference implementations of two of the queries.
URL_VERDICTS_SQL = """
WITH rules(site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
       arg_max(site || prefix, length(site || prefix)) AS rule,
       coalesce(arg_max(verdict, length(site || prefix)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def deduplicated_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Remove lines within one edit of an earlier line in the corpus, with no minimum length."""
    return dedup_lines(read_documents(spark, export_dir), min_fuzzy_chars=1)


def token_round_trip(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip(read_documents(spark, export_dir), Vocabulary.load()).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def fingerprint_likeness(df: DataFrame) -> DataFrame:
    """Return the sketch of each ``text`` and its containment in ``edited_text`` and ``next_text``.

    ``near_edited`` and ``near_next`` use only the fingerprints. ``checked_edited`` and
    ``checked_next`` fall back to comparing all shingles when a text is too short to retain a hash.
    Null text is treated as empty, and text is never truncated. Rows, including duplicates, are
    processed independently. Other columns are ignored, and empty input returns an empty result.
    """
    text_columns = {"own": "text", "edited": "edited_text", "next": "next_text"}
    filled = df.selectExpr(
        "doc_id", *(f"coalesce({c}, '') AS {c}" for c in text_columns.values())
    )
    sketches = filled.withColumns(
        {name: sketch(column) for name, column in text_columns.items()}
    )
    base_sketch = col("own")
    comparison_columns = ("edited", "next")
    return sketches.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        sketch_to_hex(base_sketch).alias("fingerprint"),
        sketch_to_hex(col("edited")).alias("edited_fingerprint"),
        *(
            containment(base_sketch, col(c)).alias(f"near_{c}")
            for c in comparison_columns
        ),
        *(
            text_containment(base_sketch, col(c), "text", text_columns[c]).alias(
                f"checked_{c}"
            )
            for c in comparison_columns
        ),
    )


def near_duplicate_groups(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, export_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def url_verdicts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule."""
    return classify_urls(
        read_pages(spark, export_dir), create_report_df(spark, URL_RULES, RULES_SCHEMA)
    )


def exact_duplicate_groups(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each document's canonical document id, duplicate group size and text digest."""
    docs = deduplicate_by_doc_id(read_documents(spark, export_dir))
    digests = docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS text_sha256")
    return find_exact_duplicates(docs).join(digests, "doc_id")


def language_model_scores(spark: SparkSession, export_dir: str) -> DataFrame:
    """Score each document with a class bigram model trained on six of seven folds."""
    docs = read_documents(spark, export_dir)
    held_out = _assign_fold(7) == 2
    model = train_class_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def language_predictions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Predict each document's language with filters trained on two of three folds."""
    docs = read_documents(spark, export_dir).withColumn(
        "held_out", _assign_fold(3) == 1
    )
    filters = train_language_filters(docs.filter("NOT held_out"))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each document's source target, sampled word count and assigned shards."""
    sizes = compute_document_sizes(read_documents(spark, export_dir))
    targets = compute_source_targets(sizes)
    sample_totals = aggregate_by(
        plan_mix(sizes, targets),
        ["doc_id"],
        "sum(size) AS taken",
        "sort_array(collect_list(shard)) AS shards",
    )
    source_targets = targets.selectExpr("source AS named", "source_size", "target")
    joined = sizes.join(source_targets, expr("source <=> named")).join(
        sample_totals, "doc_id", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
        "coalesce(shards, array()) AS shards",
    )


def manifest_audit(docs: DataFrame, delivered_docs: DataFrame) -> DataFrame:
    """Verify ``delivered_docs`` against a manifest of ``docs``, returning one row per leaf."""
    siblings_sql = "array_join(transform(proof, step -> step.before || step.after), '')"
    return verify_documents(delivered_docs, build_manifest(docs)).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({siblings_sql}, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and targets, reconstructed from its windows."""
    return compute_conversation_digests(format_chats(turns, Vocabulary.load()))


def token_alignments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Align the output of two tokenizers for each document and score its links by frequency."""
    tokenizers = BytePairTokenizer(Vocabulary.load()), SentencePieceTokenizer()
    aligned = align_tokens(read_documents(spark, export_dir), *tokenizers, id_bytes=2)
    base_columns = ("doc_id", "n_a", "n_b", "n_groups")
    digest_sql = "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    links = stage(aligned.selectExpr(*base_columns, digest_sql, "links"), "links")
    scored = score_links(links, count_alignment_links(links, id_bytes=2), id_bytes=2)
    return scored.select(
        *base_columns, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
