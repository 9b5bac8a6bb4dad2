"""Tests for URL rules and their propagation to aliases. All URLs and pages are synthetic."""

from __future__ import annotations

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from staylake.llm import queries
from staylake.llm.url_filter import filter_urls, resolve_url
from tests.builders import frame
from tests.compare import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string, host string, verdict string"


@pytest.fixture
def rules(spark):
    conflicting_rules = [("tie.test", "/", "block"), ("tie.test", "/", "allow")]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("test", "/", "maybe")]
    return frame(
        spark,
        "host string, path string, verdict string",
        queries.URL_RULES + conflicting_rules + invalid_rules,
    )


def _make_canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark, rules):
    cases = {
        "https://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://É.org/fr/?u=http://a.net/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = frame(
        spark, PAGES_SCHEMA, [(None, "http://net/"), *enumerate(cases), (10, None)]
    )
    expected = [
        (None, cases["http://net/"]),
        *enumerate(cases.values()),
        (10, cases[None]),
    ]
    result = filter_urls(pages_df, rules).drop("alias_rule")
    assert collect_sorted_rows(result) == [
        (page_id, *values) for page_id, values in expected
    ]


def test_block_verdict_propagates_to_aliases_unless_one_is_allowlisted(
    spark, rules, monkeypatch
):
    blocked_url = "https://spam.net/x"
    meta_refresh_html = (
        "<META content='0; URL=//one.test/a?utm_source=x' http-equiv=Refresh>"
    )
    ignored_links_html = f"<!-- {_make_canonical_link_html(blocked_url)} --><script>'{_make_canonical_link_html(blocked_url)}'</script>"
    cases = [
        (
            "https://one.test/a",
            "<p>" * 100_000 + _make_canonical_link_html(blocked_url),
            "block",
            "net/",
        ),
        ("http://www.one.test/a/#top", None, "block", "net/"),
        ("https://two.test/", meta_refresh_html, "block", "net/"),
        ("https://hop.test/0", "", "block", "net/"),
        (
            "https://one.test/a?page=2",
            f'{ignored_links_html}<link rel=icon href="{blocked_url}">',
            "allow",
            None,
        ),
        ("no address", _make_canonical_link_html(blocked_url), "allow", None),
        (
            "https://example.net/de/1",
            _make_canonical_link_html("../en/1"),
            "block",
            None,
        ),
        (
            "https://six.test/",
            _make_canonical_link_html("//example.net/de/1"),
            "allow",
            "example.net/en/",
        ),
    ]
    redirect_chain = [
        (f"https://hop.test/{n}", str(n + 1) if n < 20 else blocked_url)
        for n in range(21)
    ]
    pages_df = frame(
        spark, PAGES_SCHEMA, [(n, *case[:2]) for n, case in enumerate(cases)]
    )
    redirects_df = frame(
        spark,
        "url string, target string",
        [*redirect_chain, (None, blocked_url), (blocked_url, None)],
    )

    monkeypatch.setattr(
        type(pages_df), "mapInArrow", lambda *_: pytest.fail("Python in a task")
    )
    result = collect_sorted_rows(
        filter_urls(pages_df, rules, redirects_df), "page_id", "verdict", "alias_rule"
    )
    assert result == [(n, *case[2:]) for n, case in enumerate(cases)]


def test_resolve_url_matches_urljoin(spark):
    base_url = "https://a.test/b/c/d?q"
    targets = [
        "e",
        "./e/",
        "../e?x#y",
        "../../../e",
        "/e/../f",
        "//g.test/h",
        "?x",
        "ftp://i.test",
    ]
    targets_df = frame(spark, "target string", [(target,) for target in targets])
    resolved_df = targets_df.select(
        "target", resolve_url(F.lit(base_url), F.col("target"))
    )
    assert dict(resolved_df.collect()) == {
        target: urljoin(base_url, target) for target in targets
    }


def test_empty_input_returns_no_rows_and_empty_rules_allow_all(spark, rules):
    assert filter_urls(frame(spark, PAGES_SCHEMA, []), rules).isEmpty()
    pages_df = frame(spark, PAGES_SCHEMA, [(1, "http://a.net/")])
    assert collect_sorted_rows(filter_urls(pages_df, rules.limit(0)), "verdict") == [
        ("allow",)
    ]


def test_query_matches_brute_force(spark, sample_folder):
    result = queries.url_verdicts(spark, sample_folder).collect()
    assert (
        len(result) == queries.read_corpus_table(spark, sample_folder, "pages").count()
    )
    for page in result:
        matching_rules = [
            (len(host + path), host + path, verdict)
            for host, path, verdict in queries.URL_RULES
            if f".{page.host}".endswith(f".{host}") and page.path.startswith(path)
        ]
        assert (page.rule, page.verdict) == max(
            matching_rules, default=(0, None, "allow")
        )[1:]
