"""Tests for URL policy rules and alias extraction. All URLs are synthetic."""

import re

from claimcast.llm.jobs import URL_RULES, url_verdicts
from claimcast.llm.urls import (
    RULE_SCHEMA,
    normalize_url,
    extract_url_aliases,
    evaluate_url_policy,
)
from tests.llm.support import read_table_rows, create_dataframe

ALIASES_SCHEMA = "source string, target string"
PAGES_SCHEMA = "page_id bigint, url string, html string"


def verdict_by_brute_force(url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2])
        if parts
        else ("", "")
    )
    matching_rules = [
        (rule_host + rule_path, action)
        for action, rule_host, rule_path in URL_RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_longest_matching_rule_takes_precedence(spark, sample_dir, tmp_path):
    edge_cases = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://WWW.Example.COM/en/?a#b",
    ]
    edge_cases += [
        "http://notexample.com/en/",
        "a://É.net/es/?u=b://c",
        "http://a.net/fr/" + "x/" * 5000,
    ]
    urls = [row["url"] for row in read_table_rows(sample_dir, "pages")] + edge_cases
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)]
    create_dataframe(spark, rows, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = sorted(url_verdicts(spark, str(tmp_path)).collect())
    assert [row[1:5] for row in actual] == list(map(verdict_by_brute_force, urls))


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, either_plan):
    blocked_url = "http://bad.test/x"
    allowed_url = "http://good.test/x"
    rules = [
        ("block", "BAD.test", "/"),
        ("block", "good.test", "/"),
        ("allow", "good.test", "/"),
    ]
    rules += [
        ("block", None, "/"),
        ("block", "test", None),
        ("ban", "test", "/"),
        rules[0],
    ]
    hops = [
        blocked_url,
        *(f"http://hop.test/{n}" for n in (3, 1, 4, 2)),
        allowed_url,
        "http://beyond.test/",
    ]
    aliases = [
        *zip(hops, hops[1:]),
        (hops[2], hops[1]),
        (None, blocked_url),
        (blocked_url, "junk"),
    ]
    aliases += [("http://a.test/", "http://b.test/"), ("http://a.test/", "junk")]
    expected = {
        blocked_url: ("bad.test/", "block", None),
        allowed_url: ("good.test/", "allow", None),
        "https://HOP.test:443/a/../2?utm_source=x#top": (None, "block", blocked_url),
        "http://beyond.test": (None, "block", blocked_url),
        "http://hop.test/2?page=2": (None, "allow", None),
        "http://a.test/": (None, "allow", None),
        "junk": (None, "allow", None),
        None: (None, "allow", None),
    }
    rows = [(n or None, url, "own", "own") for n, url in enumerate(expected)] * 2
    pages = create_dataframe(
        spark, rows, "page_id bigint, url string, host string, verdict string"
    )
    actual = evaluate_url_policy(
        pages,
        create_dataframe(spark, rules, RULE_SCHEMA),
        create_dataframe(spark, aliases, ALIASES_SCHEMA),
    )
    actual = sorted((row.page_id or 0, row[3:]) for row in actual.collect())
    assert actual == sorted(
        list(enumerate(expected.values())) * 2, key=lambda pair: pair[0]
    )


def test_extracts_aliases_from_canonical_links_and_meta_refresh(spark):
    expected = {
        '<link rel="canonical" href="https://b.test/p?x=1&amp;y=2">': "b.test/p?x=1&y=2",
        "<LINK HREF='//c.test/q' REL=Canonical>": "c.test/q",
        "<link rel=canonical href=/root>": "a.test/root",
        '<link rel=canonical href="./../up/">': "a.test/one/up/",
        '<link rel=canonical href="?v=2">': "a.test/one/two/page?v=2",
        "x" * 10**6
        + "<meta http-equiv=Refresh content=\"0; URL='next'\">": "a.test/one/two/next",
    }
    no_alias_cases = [
        None,
        "",
        "<link rel=stylesheet href=a.css>",
        '<link rel=canonical href="">',
    ]
    no_alias_cases += [
        "<!-- <link rel=canonical href=/x> -->",
        "<script>'<link rel=canonical href=/x>'",
    ]
    html_docs = [*expected, *no_alias_cases]
    rows = [
        (n, f"http://a.test/one/two/page#{n}", html) for n, html in enumerate(html_docs)
    ]
    aliases = extract_url_aliases(
        create_dataframe(spark, [*rows, (99, None, html_docs[0])], PAGES_SCHEMA)
    )
    actual = sorted(aliases.select("source", normalize_url(aliases.target)).collect())
    assert [target_url for _, target_url in actual] == list(expected.values())


def test_empty_tables(spark):
    pages = create_dataframe(spark, [], PAGES_SCHEMA)
    rules = create_dataframe(spark, [], RULE_SCHEMA)
    assert evaluate_url_policy(pages, rules, extract_url_aliases(pages)).collect() == []
