"""Readers for the corpus tables, and helpers to join, deduplicate and filter documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from hubsync.session import apply_defaults, scale_shuffle_partitions, stage
from hubsync.sources.exports import get_table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# With a few numeric columns per row, this gives a hash table of about 100 MB.
MAX_BROADCAST_IDS = 2_000_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table from an export."""
    return _read(spark, get_table_path(folder, "documents"), DOCUMENTS_SCHEMA)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``pages`` table from an export."""
    return _read(spark, get_table_path(folder, "pages"), PAGES_SCHEMA)


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``conversations`` table, which has one row per turn, from an export."""
    return _read(spark, get_table_path(folder, "conversations"), CONVERSATIONS_SCHEMA)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return scale_shuffle_partitions(
        apply_defaults(spark).read.schema(schema).parquet(path)
    )


def sanitize_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def with_join_hint(ids: DataFrame) -> DataFrame:
    """Add a hint to a staged table of numeric columns for joining it with the documents.

    Triggers a row count. A small table is broadcast to avoid shuffling the texts. A larger one uses
    a shuffle hash join, which shuffles both sides but avoids sorting the texts.
    """
    return ids.hint("broadcast" if ids.count() <= MAX_BROADCAST_IDS else "shuffle_hash")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that identify documents by id.

    Rows with a null id are dropped. Among rows with the same id, the one with the greatest text
    is kept. The check for duplicates reads only the id column.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = with_join_hint(stage(duplicate_ids, "repeated-ids"))
    row = struct("*")
    max_row = max_by(row, struct("text", to_json(row))).alias("row")
    deduplicated = (
        valid_docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    return deduplicated.select("row.*").unionByName(
        valid_docs.join(duplicate_ids, "doc_id", "left_anti")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    ids = with_join_hint(stage(excluded.select("doc_id"), "dropped-ids"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")
