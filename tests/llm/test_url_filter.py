"""Tests for URL filter rules and their propagation to aliases. All URLs are synthetic."""

import re

import pyarrow.parquet as pq

from lossrank.llm import queries
from lossrank.llm.url_filter import RULE_SCHEMA, evaluate_url_rules
from lossrank.runtime import create_small_df
from tests.llm.support import to_sorted_tuples, with_conflicting_columns


def reference_url_verdict(url):
    host, path = re.search("://([^/?#]*)([^?#]*)|$", url or "").groups("")
    host = host.encode().lower().decode()
    matches = [
        (h + p, v)
        for v, h, p in queries.URL_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, "allow")),
    )


def run_url_filter(spark, pages, rules=queries.URL_RULES, redirects=()):
    pages = with_conflicting_columns(
        create_small_df(spark, pages, "page_id long, url string, html string")
    )
    redirects_df = create_small_df(spark, redirects, "source string, target string")
    return evaluate_url_rules(
        pages, create_small_df(spark, rules, RULE_SCHEMA), redirects_df
    ).collect()


def make_canonical_link(href):
    return f'<link href="{href}" REL=canonical>'


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        ("block", "bad.example", "/"),
        ("allow", "good.example", "/"),
        ("block", "site.example", "/a/spam"),
    ]
    rules += [
        ("block", "tie.example", "/"),
        ("allow", "tie.example", "/"),
        ("block", None, "/"),
    ]
    redirects = [
        ("http://short.example/1", "http://hop.example"),
        ("https://HOP.example:443/", "http://bad.example/x"),
    ]
    cases = [
        ("http://short.example/1?utm_source=feed#top", None, "block"),
        ("http://short.example/1?page=2", None, "allow"),
        ("http://mirror.example/", make_canonical_link("//short.example/1"), "block"),
        (
            "http://moved.example/",
            "<meta http-equiv='refresh' content='0; URL=http://mirror.example/'>",
            "block",
        ),
        (
            "http://good.example/linked",
            make_canonical_link("http://bad.example/x"),
            "allow",
        ),
        (
            "http://friend.example/",
            make_canonical_link("http://good.example/other"),
            "allow",
        ),
        ("http://site.example/a/b/c", make_canonical_link("../spam"), "block"),
        ("http://site.example/z", make_canonical_link("/a/b/c"), "block"),
        (
            "http://quoted.example/",
            f"<!-- {make_canonical_link('http://bad.example/x')} -->",
            "allow",
        ),
        (
            "http://long.example/",
            "<p>text" * 100_000 + make_canonical_link("http://bad.example/y"),
            "block",
        ),
        ("http://tie.example/", make_canonical_link("#self"), "allow"),
        (None, make_canonical_link("http://bad.example/x"), "allow"),
    ]
    pages = [(page_id, *case[:2]) for page_id, case in enumerate(cases)]
    result = sorted(run_url_filter(spark, pages, rules, [*redirects, (None, None)]))
    assert [row.verdict for row in result] == [case[2] for case in cases]
    assert (result[3].rule, result[3].blocked_alias) == (None, "http://bad.example/x")


def test_edge_case_urls_and_empty_input(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://a.net",
        "HTTP://É.Example.NET/en/x?q=/#f",
        "http://planet/",
    ]
    urls += [
        "http://example.net/EN/",
        "http://a.net:80/x",
        "http://a.org?x=http://b.net/",
        "x://org/fr/",
    ]
    pages = [(page_id, url, "") for page_id, url in enumerate(urls)] + [
        (None, "http://example.com/de/", None)
    ] * 2
    assert to_sorted_tuples(
        row[:5] for row in run_url_filter(spark, pages)
    ) == to_sorted_tuples(
        (page_id, *reference_url_verdict(url)) for page_id, url, _ in pages
    )
    assert run_url_filter(spark, []) == []


def test_sample_page_verdicts_match_reference(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    actual = [row[:5] for row in queries.url_verdicts(spark, data_dir).collect()]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (page["page_id"], *reference_url_verdict(page["url"])) for page in pages
    )
