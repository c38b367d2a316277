from electorate.llm.queries import URL_RULES
from electorate.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_pages
from tests.llm.support import NO_BROADCASTS, table
from tests.support.results import collect_sorted

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"


def canonical_link_html(target):
    return f"<head><LINK href='{target}' rel=Canonical></head>"


def test_longest_matching_rule_takes_precedence(spark):
    # The URLs in this file are synthetic test data.
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "x://É.example.com/de/a://b": (
            "É.example.com",
            "/de/a://b",
            "example.com/de/",
            BLOCK,
        ),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        "http://a.net:8080/": ("a.net:8080", "/", None, ALLOW),
        "http://planet/fr/": ("planet", "/fr/", None, ALLOW),
        "http://a.org/fr/\n": ("a.org", "/fr/\n", "org/fr/", ALLOW),
        "a.net/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = table(spark, [(n, url, None) for n, url in enumerate(cases)], PAGES_SCHEMA)
    assert [
        row[1:5] for row in collect_sorted(classify_pages(pages, URL_RULES))
    ] == list(cases.values())


def test_blocks_propagate_through_aliases_but_not_allowlisted_urls(spark, configure):
    configure(NO_BROADCASTS)
    meta_refresh = '<meta content="0; URL=../b?x=1&amp;y=2" http-equiv="Refresh">'
    ignored_html = f"<!-- {canonical_link_html('//spam.net/')} --><script>{canonical_link_html('//spam.net/')}</script>"
    spam_url = "http://spam.net/"
    cases = [
        ("http://one.test/dir/a", meta_refresh, BLOCK, spam_url),
        (
            "https://one.test:443/b?x=1&utm_source=z&y=2#top",
            canonical_link_html("//two.test"),
            BLOCK,
            spam_url,
        ),
        (
            "http://three.test/",
            "x" * 2_000_000 + canonical_link_html("http://two.test/"),
            BLOCK,
            spam_url,
        ),
        (
            "http://four.test/",
            f"<base href=http://one.test/dir/>{canonical_link_html('a')}",
            BLOCK,
            spam_url,
        ),
        ("http://example.net/en/", canonical_link_html(spam_url), ALLOW, None),
        (
            "http://mirror.test/",
            canonical_link_html("http://example.net/en/"),
            ALLOW,
            None,
        ),
        (
            "http://other.net/",
            canonical_link_html("http://example.net/en/"),
            BLOCK,
            None,
        ),
        (
            "http://five.test/",
            ignored_html + canonical_link_html("http://[broken"),
            ALLOW,
            None,
        ),
        (None, canonical_link_html(spam_url), ALLOW, None),
    ]
    pages = table(spark, [(n, *case[:2]) for n, case in enumerate(cases)], PAGES_SCHEMA)
    redirects = [
        ("http://two.test/", "http://hop.test/"),
        ("http://hop.test/", spam_url),
        (None, spam_url),
    ]

    classified = classify_pages(
        pages, URL_RULES, table(spark, redirects, "url STRING, location STRING")
    )

    assert [row[4:] for row in collect_sorted(classified)] == [
        case[2:] for case in cases
    ]


def test_handles_tied_rules_duplicate_rows_and_null_ids(spark):
    rules = [UrlRule(BLOCK, "a.test", "/"), UrlRule(ALLOW, "test", "/xy")]
    rows = [(None, "http://a.test/xyz", ""), *[(1, "http://a.test/z", "")] * 2]
    classified = classify_pages(table(spark, rows, PAGES_SCHEMA), rules).select(
        "page_id", "verdict"
    )
    assert collect_sorted(classified) == [(None, ALLOW), (1, BLOCK), (1, BLOCK)]


def test_empty_input_and_no_rules(spark):
    assert classify_pages(table(spark, [], PAGES_SCHEMA), []).isEmpty()
