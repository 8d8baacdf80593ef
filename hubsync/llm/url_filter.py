"""Allow or block URLs by nested host and path rules, with a sort-merge range join.

With its labels reversed, ``blog.example.net`` becomes ``net.example.blog.``, so a host and all its
subdomains are the keys that start with the host's own: an interval of the sort order. Such
intervals nest or are disjoint. One sweep over the sorted rules and URLs finds the stack of rule
hosts around each URL, and a second one the stack of rule paths under each of those hosts.

Nothing is broadcast, so both the rules and the URLs of one host may be many. Only built-in
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    translate,
    xxhash64,
)

from hubsync.llm.scans import prefix_scan
from hubsync.operators.grouping import aggregate_by
from hubsync.session import stage

RULES_SCHEMA = "host string, path string, verdict string"

# The host and the path, as they follow the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"^.*@|\.?(:[0-9]*)?$"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", bare_hosts: bool = False
) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, the deciding ``rule`` and its ``verdict``.

    A rule fits its host and all subdomains if the URL's path starts with the rule's. The longest
    rule wins; among equally long ones the longer host, and then "block". Without one, ``rule`` is
    null and the verdict is ``default``. With ``bare_hosts``, a URL's credentials, port and closing
    dot are no part of its host, so that they don't get it past a rule.

    A URL that is null or lacks "://" has an empty host and path. Rows equal in id and URL give one
    result, and a null id is an id like any other. A rule without a path fits every path, and one
    without a host or verdict is ignored. So are other columns. No pages give no rows.
    """
    return _apply_url_rules(pages, rules, default, bare_hosts).drop("url")


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow", bare_hosts: bool = False
) -> DataFrame:
    """The rows, repeated ones too and with all their columns, that ``judge_urls`` doesn't block."""
    blocked = _apply_url_rules(pages, rules, default, bare_hosts).filter(
        "verdict = 'block'"
    )
    blocked = stage(blocked.select("page_id", "url"), "blocked")
    same = [pages[column].eqNullSafe(blocked[column]) for column in blocked.columns]
    return pages.join(blocked, same, "left_anti")


def _apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str, bare_hosts: bool
) -> DataFrame:
    host = (
        regexp_replace(_extract_url_part(1), _HOST_STRIP_PATTERN, "")
        if bare_hosts
        else _extract_url_part(1)
    )
    urls = pages.select(
        "page_id",
        "url",
        _ascii_lower(host).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    rules = rules.dropna(subset=["host", "verdict"]).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rank = struct(
        length(concat("host", "path")).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        concat("host", "path").alias("rule"),
    )
    rules = rules.select(_reversed_host_key().alias("site"), "path", rank.alias("rank"))

    sites = rules.selectExpr("site AS key", "site AS value").distinct()
    in_sites = match_prefixes(urls.withColumn("key", _reversed_host_key()), sites)
    probes = in_sites.select(*urls.columns, explode_outer("stack").alias("site"))

    # No host contains a slash, so it keeps the paths of different sites apart.
    path_key = "concat(site, '/', path)"
    paths = aggregate_by(rules, [f"{path_key} AS key"], "max(rank) AS value")
    in_paths = match_prefixes(
        probes.selectExpr(*urls.columns, f"{path_key} AS key"), paths
    )
    return aggregate_by(in_paths, urls.columns, "max(array_max(stack)) AS best").select(
        "page_id",
        "url",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack``: the ``value`` of each prefix of the point's ``key``, outermost first.

    ``prefixes`` has distinct keys. In sort order, a prefix comes just before all that starts with
    it. So each point takes over the stack of the last prefix opened before it, and pops the
    entries whose interval has ended since.
    """
    openings = _build_prefix_stacks(prefixes).selectExpr(
        "key", "struct(key, stack) AS opened"
    )
    # Openings have no tie-breaker and so sort first. Points get one that spreads equal keys.
    events = points.withColumn("tie", xxhash64(*points.columns))
    events = events.unionByName(stage(openings, "openings"), allowMissingColumns=True)
    swept = prefix_scan(events, [], ["key", "tie"], maxima=["opened"]).filter(
        "tie IS NOT NULL"
    )
    active = "filter(opened_before.stack, entry -> startswith(key, entry.key))"
    return swept.selectExpr(*points.columns, f"{active}.value AS stack")


def _build_prefix_stacks(prefixes: DataFrame) -> DataFrame:
    """Per prefix, the ``stack`` at the start of its interval: itself on top of those around it."""
    beginnings = "transform(sequence(0, length(key)), n -> left(key, n))"
    candidates = prefixes.selectExpr(
        "key AS inner_key", f"explode({beginnings}) AS key"
    )
    return aggregate_by(
        candidates.join(stage(prefixes, "prefixes"), "key"),
        ["inner_key AS key"],
        "sort_array(collect_list(struct(key, value))) AS stack",
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PARTS_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _LETTERS.upper(), _LETTERS)


def _reversed_host_key() -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))
