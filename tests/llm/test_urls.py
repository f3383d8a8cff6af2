"""Tests for URL filtering rules and path templates. All hosts and pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from stipend.llm.queries import URL_RULES
from stipend.llm.urls import filter_urls
from tests.llm.support import with_conflicting_columns
from tests.support import rows


def apply_url_rules(spark, pages, *columns, rules=()):
    page_rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(page_rows, "page_id long, url string, spam boolean")
    )
    result_rows = rows(filter_urls(pages_df, rules, F.col("spam")), "page_id", *columns)
    return {url: row[1:] for (url, _), row in zip(pages, result_rows, strict=True)}


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.COM/en/1?x=/fr/#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://net/es/a\nb://c.com/": ("net", "/es/a\nb://c.com/", "net/es/", "block"),
        "://É.org#/fr/": ("É.org", "", None, "allow"),
        "example.net/fr/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(url, None) for url in expected] * 2
    assert (
        apply_url_rules(
            spark, pages, "host", "path", "rule", "verdict", rules=URL_RULES
        )
        == expected
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_templates_propagate_labels_to_unlabeled_pages(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("nothing_is_small")
    names = "ann bo cy dee eli flo gus hal ivy jo".split()
    pages = [(f"http://a.org/tag/{number}.html", True) for number in range(20)]
    pages += [(f"http://a.org/news/{number}", number == 0) for number in range(20)]
    pages += [(f"http://b.org/user/{name}/feed", True) for name in names]
    pages += [(f"http://b.org/user/{name}/essay", False) for name in names]
    pages += [
        (f"http://c.org/{shop}/{n}", n < 2 or None) for shop in "xyz" for n in range(3)
    ]
    pages += [("http://d.org/tag/1", True)] * 2
    expected = {
        "http://a.org/tag/9f3c-77aa/": ("/tag/*", 21 / 22, "block"),
        "http://a.org/news/99": ("/news/*", 2 / 22, "allow"),
        "http://a.org/about": ("/about", 1 / 2, "allow"),
        "http://b.org/user/newcomer/feed": ("/user/*/feed", 11 / 12, "block"),
        "http://b.org/user/newcomer/essay": ("/user/*/essay", 1 / 12, "allow"),
        "http://c.org/x/99": ("/~/*", 7 / 8, "block"),
        "http://c.org/help/99": ("/help/*", 1 / 2, "allow"),
        "http://d.org/tag/2": ("/tag/*", 3 / 4, "allow"),
        "http://e.org" + "/deep/7" * 9000: ("/deep/*" * 9000, 1 / 2, "allow"),
    }
    actual = apply_url_rules(
        spark,
        pages + [(url, None) for url in expected],
        "template",
        "purity",
        "verdict",
    )
    assert {url: actual[url] for url in expected} == expected


def test_rule_overrides_template(spark):
    pages = [(f"http://shop.com/ad/{number}", True) for number in range(9)]
    actual = apply_url_rules(spark, pages, "purity", "verdict", rules=URL_RULES)
    assert set(actual.values()) == {(10 / 11, "allow")}


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(spark, [], "verdict", rules=URL_RULES) == {}
