"""Parsing of raw national server responses. Valid bodies are ``{"dataValues": [{...}, ...]}``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hubsync.functions.sql import first_matching_label, is_in

# JSON field name for each column of a reported value.
JSON_FIELD_NAMES = {
    "data_element": "dataElement",
    "period": "period",
    "org_unit": "orgUnit",
    "category_option_combo": "categoryOptionCombo",
    "value": "value",
    "comment": "comment",
    "deleted": "deleted",
}

# Sort key that orders values by arrival.
ARRIVAL_ORDER = ("fetched_at", "response_id", "position")

_IS_FULLY_PARSED = (
    "size(items) = 2 AND get(items, 1).endOf = CAST(response_id AS STRING)"
)
_ENTRIES_EXPR = "get(items, 0).dataValues"

# Failure reasons for responses that yield no values; the first matching condition applies.
FAILURE_CONDITIONS = {
    "no_answer": "status IS NULL",
    "denied": "status IN (401, 403)",
    "http_error": "status <> 200",
    "invalid_json": f"({_IS_FULLY_PARSED}) IS NOT TRUE OR get(items, 0) IS NULL",
    "no_values": f"get({_ENTRIES_EXPR}, 0) IS NULL OR exists({_ENTRIES_EXPR}, entry -> entry IS NULL)",
}

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_responses(
    responses_df: DataFrame, columns: Sequence[str] = tuple(JSON_FIELD_NAMES)
) -> DataFrame:
    """Parse each response into either its ``entries`` or a failure ``reason``.

    Only the JSON fields for ``columns`` are parsed, and only failed responses keep their body.
    Spark's parser stops after one JSON value and ignores trailing content, so the body is wrapped
    in an array and followed by a sentinel that is reached only if the whole body is well-formed.
    All fields are read as strings so that a type mismatch can't invalidate the entire response.
    """
    entry_fields = ", ".join(
        f"{JSON_FIELD_NAMES[column]}: string" for column in columns
    )
    json_schema = (
        f"array<struct<dataValues: array<struct<{entry_fields}>>, endOf: string>>"
    )
    entries_type = (
        f"array<struct<{', '.join(f'{column}: string' for column in columns)}>>"
    )
    wrapped_body = """IF(status = 200, concat('[', body, ',{"endOf":"', response_id, '"}]'), NULL)"""
    parsed_df = responses_df.selectExpr(
        "*",
        f"from_json({wrapped_body}, '{json_schema}', {_STRICT_JSON_OPTIONS}) AS items",
    )
    return parsed_df.selectExpr(
        "*", f"{first_matching_label(FAILURE_CONDITIONS)} AS reason"
    ).selectExpr(
        "response_id",
        "country",
        "fetched_at",
        "status",
        "reason",
        "IF(reason IS NOT NULL, body, NULL) AS body",
        f"IF(reason IS NULL, CAST({_ENTRIES_EXPR} AS {entries_type}), NULL) AS entries",
    )


def explode_responses(
    responses_df: DataFrame, columns: Sequence[str] = tuple(JSON_FIELD_NAMES)
) -> DataFrame:
    """Return one row per value, with its zero-based ``position``, and one per failed response."""
    # A non-outer explode would also make Spark reparse each body to check for an empty array.
    exploded_df = parse_responses(responses_df, columns).selectExpr(
        "* EXCEPT (entries)", "posexplode_outer(entries) AS (position, entry)"
    )
    deleted_expr = "CASE entry.deleted WHEN 'true' THEN true WHEN 'false' THEN false END AS deleted"
    field_exprs = (
        deleted_expr if column == "deleted" else f"entry.{column}" for column in columns
    )
    return exploded_df.selectExpr("* EXCEPT (entry)", *field_exprs)


def read_values(
    responses_df: DataFrame, columns: Sequence[str] = tuple(JSON_FIELD_NAMES)
) -> DataFrame:
    """Return the reported values from all valid responses."""
    values_df = explode_responses(responses_df.filter("status = 200"), columns).filter(
        "position IS NOT NULL"
    )
    return values_df.selectExpr(
        "response_id", "position", "country", "fetched_at", *columns
    )


def failed_responses(parsed_df: DataFrame) -> DataFrame:
    """Filter parsed or exploded responses to the failed ones, with their body and reason."""
    failed_df = parsed_df.filter(is_in("reason", FAILURE_CONDITIONS))
    return failed_df.selectExpr(
        "response_id", "country", "fetched_at", "status", "reason", "body"
    )
