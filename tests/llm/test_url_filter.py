"""Test URL classification against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import random

import duckdb

from hubsync.llm.queries import URL_VERDICTS_SQL, url_verdicts
from hubsync.llm.url_filter import RULES_SCHEMA, drop_blocked, classify_urls
from tests.support import options

PAGES_SCHEMA = "page_id long, url string, host string, key string, stack string"


def make_rules_df(frame, rules):
    return frame(
        (dict(zip(("host", "path", "verdict"), rule)) for rule in rules), RULES_SCHEMA
    )


def test_nested_rules_match_brute_force_across_partitions(spark, frame):
    rng = random.Random(0)

    def generate_host_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "a-b", ""], k=rng.randint(1, 3))
        return ".".join(labels), "/" + "".join(rng.choices("x/é", k=rng.randrange(4)))

    rules = [(*generate_host_path(), rng.choice(["allow", "block"])) for _ in range(80)]
    host_paths = [generate_host_path() for _ in range(600)] + [rules[0][:2]] * 300
    pages = (
        {"page_id": n, "url": f"http://{h}{p}?q"} for n, (h, p) in enumerate(host_paths)
    )
    with options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = classify_urls(
            frame(pages, PAGES_SCHEMA), make_rules_df(frame, rules), "unknown"
        ).collect()

    assert sorted(row[:3] for row in actual) == [
        (n, *pair) for n, pair in enumerate(host_paths)
    ]
    for row in actual:
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "unknown", None)
        )[2:]


def test_classifies_edge_case_urls(frame):
    rules = [("NET", "/", "block"), ("ok.net", None, "allow"), (None, "/", "block")]
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        "HTTP://É.A.NET/X#y/z": ("É.a.net", "/X", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://ok.net?to=http://b.net/": ("ok.net", "", "ok.net", "allow"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "://net/" + "x\n" * 50_000: ("net", "/" + "x\n" * 50_000, "net/", "block"),
    }
    pages_df = frame(
        [{"url": url, "host": "extra"} for url in expected] * 2, PAGES_SCHEMA
    )
    actual = classify_urls(pages_df, make_rules_df(frame, rules)).collect()
    assert sorted((row[1:] for row in actual), key=str) == sorted(
        expected.values(), key=str
    )


def test_handles_empty_pages_or_rules(frame):
    pages_df = frame([{"page_id": 1, "url": "http://a/"}], PAGES_SCHEMA)
    assert classify_urls(pages_df, make_rules_df(frame, [])).collect() == [
        (1, "a", "/", None, "allow")
    ]
    assert (
        classify_urls(
            frame([], PAGES_SCHEMA), make_rules_df(frame, [("a", "/", "block")])
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
    expected = connection.sql(URL_VERDICTS_SQL).fetchall()
    assert sorted(url_verdicts(spark, sample_dir).collect()) == sorted(expected)


def test_host_normalization_prevents_rule_bypass(frame):
    # These are dummy credentials.
    hosts = [
        "example.com:8080",
        "me:pw@Example.com.",
        "a.example.com.:1",
        "example.com@other.org",
    ]
    urls = [{"page_id": n, "url": f"http://{host}/"} for n, host in enumerate(hosts)]
    rule = {"host": "example.com", "path": "/", "verdict": "block"}
    pages_df = frame(urls, PAGES_SCHEMA)
    rules_df = frame([rule], RULES_SCHEMA)
    actual = sorted(classify_urls(pages_df, rules_df, bare_hosts=True).collect())
    assert [row.host for row in actual] == ["example.com"] * 2 + [
        "a.example.com",
        "other.org",
    ]
    assert [row.verdict for row in actual] == ["block"] * 3 + ["allow"]


def test_drop_blocked_preserves_allowed_rows(frame):
    urls = [None, "http://a.net/", "http://ok.net/", "http://ok.net/"]
    pages_df = frame([{"url": url, "host": "extra"} for url in urls], PAGES_SCHEMA)
    rules_df = make_rules_df(frame, [("net", "/", "block"), ("ok.net", "/", "allow")])
    allowed_df = drop_blocked(pages_df, rules_df, default="block")
    assert allowed_df.collect() == [(None, "http://ok.net/", "extra", None, None)] * 2
