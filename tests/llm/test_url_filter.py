"""Tests for URL filter rules and block propagation to aliases. All sites are fictional."""

from pyspark.sql import functions as F

from cardsift.llm.queries import page_url_verdicts
from cardsift.llm.url_filter import filter_urls
from cardsift.llm.urls import canonical_url
from tests.llm.corpus import table, with_conflicting_columns

PAGE_COLUMNS = "page_id long, url string, html string"
RULE_COLUMNS = "action string, host string, path string"


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://Example.ORG:80?b=2&utm_source=x&&a=1#top": "http://example.org/?a=1&b=2",
        "https://example.org:443/A?gclid=1": "https://example.org/A",
        "https://example.org:80/": "https://example.org:80/",
        "no scheme#kept": "no scheme#kept",
        None: None,
    }
    actual = (
        table(spark, zip(expected), "url string")
        .select(canonical_url(F.col("url")))
        .collect()
    )
    assert [url for (url,) in actual] == list(expected.values())


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    expected = {
        "https://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, "allow"),
        "x://NÉ.net/fr/://b": ("nÉ.net", "/fr/://b", "net/fr/", "block"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "block"),
        "http://"
        + "a." * 50_000
        + "net/es/": ("a." * 50_000 + "net", "/es/", "net/es/", "block"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    table(spark, enumerate(expected), PAGE_COLUMNS).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert [
        row[1:5] for row in sorted(page_url_verdicts(spark, str(tmp_path)).collect())
    ] == list(expected.values())


def test_block_propagates_to_aliases_unless_allowlisted(spark, without_broadcasts):
    blocked_url = "http://bad.test/x"
    rules = [
        ("block", "bad.test", None),
        ("allow", "good.test", "/"),
        ("block", "good.test", "/"),
        (None, None, None),
    ]
    rows = [
        (1, "http://a.test/d/1", "<LINK href='../2' REL=Canonical>"),
        (
            2,
            "http://a.test/2#part",
            '<meta http-equiv="Refresh" content="0; URL=\'http://short.test/?a=1&amp;b=2\'">',
        ),
        (3, "http://good.test/3", f'<link rel="canonical" href="{blocked_url}">'),
        (
            4,
            "http://a.test/4",
            f'<!-- <link rel="canonical" href="{blocked_url}"> --><link rel=canonical href="http://[">',
        ),
        *[(5, "http://a.test/2?utm_source=feed", None)] * 5,
        (None, None, f'<link rel="canonical" href="{blocked_url}">'),
    ]
    redirect_rows = [
        ("http://short.test?b=2&a=1", blocked_url),
        (None, blocked_url),
        (blocked_url, None),
    ]
    redirects_df = table(spark, redirect_rows, "url string, target string")
    pages_df = with_conflicting_columns(
        table(spark, rows, PAGE_COLUMNS), "rule", "host", "target"
    )
    actual = filter_urls(
        pages_df, table(spark, rules, RULE_COLUMNS), redirects_df
    ).collect()
    assert len(actual) == len(rows)
    assert {
        row.page_id: (row.rule, row.verdict, row.blocked_via) for row in actual
    } == {
        **dict.fromkeys([1, 2, 5], (None, "block", blocked_url)),
        3: ("good.test/", "allow", None),
        **dict.fromkeys([4, None], (None, "allow", None)),
    }


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        filter_urls(
            table(spark, [], PAGE_COLUMNS), table(spark, [], RULE_COLUMNS)
        ).collect()
        == []
    )
