"""Format conversations as training windows that fit a token budget.

Window boundaries come from prefix sums of token counts and always fall between turns. Each window
repeats the system turn and some recent history before its new turns. The loss mask excludes this
repeated context, so each assistant response is trained on exactly once.

Long conversations are split into sections, each with a copy of the context turns it needs, and the
sections are formatted independently. Texts are therefore shuffled once, and no task collects more
than one section at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    substr,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hubsync.llm.bpe import encode
from hubsync.llm.chat_template import ChatTemplate, unescape
from hubsync.llm.corpus import with_join_hint, sanitize_text
from hubsync.llm.vocabulary import Vocabulary
from hubsync.llm.workers import prepare_workers
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.operators.numbering import number_rows
from hubsync.session import stage

SYSTEM, ASSISTANT = "system", "assistant"

_SECTION_KEYS = ("conv_id", "section", "n_sections")
_SECTION_WINDOW_SPEC = (
    f"PARTITION BY {', '.join(_SECTION_KEYS)} ORDER BY place, turn, role, said"
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_windows")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_CONVERSATION_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


@dataclass(frozen=True)
class TokenBudget:
    """Size limits for training windows.

    A window holds at most ``tokens`` tokens, including markers, unless a single turn exceeds that.
    Its history is the longest sequence of preceding turns that fits the window, ``history_tokens``
    and ``history_turns``. A new window also starts after every ``section_turns`` turns.
    """

    tokens: int = 1024
    history_tokens: int = 384
    history_turns: int = 4
    section_turns: int = 1024

    def __post_init__(self) -> None:
        if self.tokens < 1 or self.history_tokens < 0:
            raise ValueError(
                "tokens must be positive, and history_tokens not negative."
            )
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than section_turns."
            )


def format_chats(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    budget: TokenBudget = TokenBudget(),
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per window: ``conv_id``, ``section``, ``n_sections``, ``first_turn`` (zero-based
    index of its first new turn), ``n_repeated`` (number of context turns before it), ``n_tokens``,
    ``text`` and ``loss_spans`` (``start`` and ``end`` of each new response, in code points).

    The first turn is the system turn if its role is "system". A prompt stays with its response if
    both fit in one window. An oversized turn gets its own window and is never truncated. Turns are
    ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input gives empty output.
    """
    normalized = turns.select(
        col("conv_id").cast("long"),
        "turn",
        make_valid_utf8(coalesce("role", lit(""))).alias("role"),
        sanitize_text().alias("said"),
    )
    rendered = template.render(col("role"), col("said"))
    sections = _assign_sections(normalized, budget).withColumn("text", rendered)
    with_token_counts = encode(sections, vocabulary, match_special=False).selectExpr(
        "* EXCEPT (text, token_ids)", "length(token_ids) DIV 4 AS n_tokens"
    )
    partitioned = with_token_counts.repartition(*_SECTION_KEYS).withColumns(
        {"text": rendered, "header_chars": length(template.header(col("role")))}
    )
    return _build_windows(
        _with_window_bounds(_with_prefix_sums(partitioned), budget), template, budget
    )


def extract_loss_texts() -> Column:
    """Return the unescaped text of each loss span in a window."""

    def extract_span(span: Column) -> Column:
        return unescape(substr("text", span.start + 1, span.end - span.start))

    return transform("loss_spans", extract_span)


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Checksum each conversation from its windows, to verify that nothing was lost or duplicated.

    Returns one row per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and text,
    each followed by a newline; ``loss_chars`` and ``loss_sha256`` over all loss spans;
    ``formatted_chars`` and ``n_windows``. SHA-256 can't be computed in parallel, so the sections of
    a long conversation are streamed through one task. Single-section conversations are hashed in
    the partition that already holds them.
    """
    prepare_workers(windows.sparkSession)
    new_turns = F.filter(
        template.parse(col("text")), lambda _, i: i >= col("n_repeated")
    )
    parsed = windows.withColumns({"own": new_turns, "masked": extract_loss_texts()})
    lines_sql = "transform(own, turn -> concat(turn.role, chr(10), turn.text, chr(10)))"
    concat_sql = "array_join(flatten(sort_array(collect_list(struct(first_turn, {} AS t))).t), '')"
    sections = aggregate_by(
        parsed,
        _SECTION_KEYS,
        "sum(size(own)) AS n_turns",
        "sum(length(array_join(masked, ''))) AS loss_chars",
        "sum(length(text)) AS formatted_chars",
        "count(*) AS n_windows",
        *(
            f"{concat_sql.format(expr)} AS {name}"
            for name, expr in zip(_DIGEST_COLUMNS, (lines_sql, "masked"))
        ),
    )
    digest_exprs = (
        f"IF(n_sections = 1, sha2({c}, 256), {c}) AS {c}" for c in _DIGEST_COLUMNS
    )
    partials = sections.selectExpr(
        *_SECTION_KEYS, *_COUNT_COLUMNS, *digest_exprs
    ).repartition("conv_id")
    return partials.sortWithinPartitions("conv_id", "section").mapInArrow(
        _merge_section_batches, from_arrow_schema(_CONVERSATION_DIGEST_SCHEMA)
    )


def _assign_sections(df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Emit each turn once per section that may include it. Only long chats get a ``place`` here."""
    size = budget.section_turns
    section_counts = aggregate_by(
        df, ["struct(conv_id) AS chat"], f"ceil(count(*) / {size}) AS n_sections"
    )
    long_chats = stage(section_counts.where("n_sections > 1"), "long-chats")
    df = df.selectExpr("*", "struct(conv_id) AS chat")
    long_chats = with_join_hint(long_chats)
    short_df = df.join(long_chats, "chat", "left_anti").selectExpr(
        "*", "0 AS section", "1 AS n_sections"
    )

    long_df = df.join(long_chats, "chat").withColumn(
        "copy", monotonically_increasing_id()
    )
    numbered = number_rows(
        stage(long_df, "turns"), ["chat"], ["turn", "role", "said", "copy"], "place"
    )
    last_section_sql = f"""IF(place = 0 AND role = '{SYSTEM}', n_sections - 1,
        least((place + {budget.history_turns}) DIV {size}, n_sections - 1))"""
    exploded = numbered.selectExpr(
        "*", f"explode(sequence(place DIV {size}, {last_section_sql})) AS section"
    )
    return stack([short_df, exploded]).drop("chat", "copy")


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add each turn's ``number`` in its conversation and its offsets within its section."""
    running_window = f"OVER ({_SECTION_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
    return df.selectExpr(
        "*",
        f"coalesce(place, row_number() OVER ({_SECTION_WINDOW_SPEC}) - 1) AS number",
        f"sum(n_tokens) {running_window} - n_tokens AS tokens_before",
        f"sum(length(text)) {running_window} AS chars_after",
    ).selectExpr("*", f"number = 0 AND role = '{SYSTEM}' AS is_system")


def _with_window_bounds(df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add ``reach``, the token offset that a window must extend to in order to include the turn.

    Also add the bounds of a window starting at this turn: ``history`` (its number of history turns)
    and ``limit`` (its maximum token offset).
    """
    section_window = f"OVER ({_SECTION_WINDOW_SPEC})"
    history_window = (
        f"OVER ({_SECTION_WINDOW_SPEC} ROWS {budget.history_turns} PRECEDING)"
    )
    with_context = df.selectExpr(
        "*",
        f"first(IF(is_system, n_tokens, 0)) {section_window} AS system_tokens",
        f"lead(role) {section_window} = '{ASSISTANT}' AND role <> '{ASSISTANT}' AS is_prompt",
        f"n_tokens + lead(n_tokens) {section_window} AS with_next",
        f"collect_list(tokens_before) {history_window} AS starts",
    )
    capacity_sql = f"({budget.tokens} - system_tokens)"
    reach_sql = f"tokens_before + IF(is_prompt AND with_next <= {capacity_sql}, with_next, n_tokens) AS reach"
    min_start_sql = f"greatest(system_tokens, tokens_before - {budget.history_tokens}, reach - {capacity_sql})"
    history_sql = (
        f"filter(starts, start -> start >= {min_start_sql} AND start < tokens_before)"
    )
    limit_sql = f"""IF(is_system, greatest({budget.tokens}, with_next),
        coalesce(array_min({history_sql}), tokens_before) + {capacity_sql})"""
    return with_context.selectExpr("*", reach_sql).selectExpr(
        "*", f"size({history_sql}) AS history", f"{limit_sql} AS limit"
    )


def _build_windows(
    df: DataFrame, template: ChatTemplate, budget: TokenBudget
) -> DataFrame:
    """Render windows, starting a new one at each turn that exceeds the current window's limit."""
    excluded_chars = 1 if template.learn_closing else len(template.closing) + 1
    turn_sql = f"""struct(
        number, is_system, role = '{ASSISTANT}' AS is_answer, n_tokens, text, chars_after,
        chars_after - length(text) + header_chars AS start, chars_after - {excluded_chars} AS end)"""
    section_filter = f"FILTER (WHERE number DIV {budget.section_turns} = section)"
    sections = aggregate_by(
        df,
        _SECTION_KEYS,
        f"sort_array(collect_list({turn_sql})) AS turns",
        f"sort_array(collect_list(struct(number, reach, history, limit)) {section_filter}) AS candidates",
    )
    first_turns_sql = """aggregate(candidates, slice(candidates, 1, 0), (open, turn) ->
        IF(turn.reach <= try_element_at(open, -1).limit, open, open || array(turn)))"""
    ranges_sql = """transform(openers, (turn, at) -> named_struct(
        'first_turn', turn.number,
        'since', turn.number - turn.history,
        'until', coalesce(get(openers, at + 1).number - 1, element_at(turns, -1).number)))"""
    included_sql = (
        "filter(turns, turn -> turn.is_system OR turn.number BETWEEN since AND until)"
    )
    windows = (
        sections.selectExpr("*", f"{first_turns_sql} AS openers")
        .selectExpr(*_SECTION_KEYS, "turns", f"inline({ranges_sql})")
        .selectExpr(*_SECTION_KEYS, "first_turn", f"{included_sql} AS shown")
        .selectExpr("*", "array_join(shown.text, '') AS text")
        .selectExpr("*", "element_at(shown, -1).chars_after - length(text) AS skipped")
    )
    responses_sql = (
        "filter(shown, turn -> turn.is_answer AND turn.number >= first_turn)"
    )
    span_sql = "named_struct('start', int(turn.start - skipped), 'end', int(turn.end - skipped))"
    return windows.selectExpr(
        *_SECTION_KEYS,
        "first_turn",
        "size(filter(shown, turn -> turn.number < first_turn)) AS n_repeated",
        "aggregate(shown, 0L, (total, turn) -> total + turn.n_tokens) AS n_tokens",
        "text",
        f"transform({responses_sql}, turn -> {span_sql}) AS loss_spans",
    )


def _merge_section_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sections = (section for batch in batches for section in batch.to_pylist())
    chats = (
        _merge_sections(chat) for _, chat in groupby(sections, itemgetter("conv_id"))
    )
    while chunk := list(islice(chats, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _CONVERSATION_DIGEST_SCHEMA)


def _merge_sections(sections: Iterator[dict]) -> dict:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    digests = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
    for section in sections:
        if section["n_sections"] == 1:
            return section
        for name in _COUNT_COLUMNS:
            counts[name] += section[name]
        for name in _DIGEST_COLUMNS:
            digests[name].update(section[name].encode())
    return (
        section
        | counts
        | {name: digest.hexdigest() for name, digest in digests.items()}
    )
