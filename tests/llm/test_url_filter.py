"""Tests for URL rules and path templates. All URLs and pages here are synthetic."""

from random import Random

from pyspark.sql.functions import col

from accesslens.llm.path_templates import normalise_path
from accesslens.llm.queries import URL_RULES, page_verdicts
from accesslens.llm.url_filter import apply_url_rules, filter_urls, label_pages
from accesslens.operators import joins
from tests.llm.corpus import (
    assert_extras_intact,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import make_df, rows

LABELLED_URL_SCHEMA = "url STRING, is_bad BOOLEAN"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None),
        "example.com/en/": ("", "", None),
        "http://Example.COM": ("example.com", "", None),
        "http://example.com?a=/en/": ("example.com", "", None),
        "http://example.com/en": ("example.com", "/en", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://É.example.com/en/a#b?c": ("É.example.com", "/en/a", "example.com/en/"),
        "://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "http://a.net/fr/\nx://b.com/": ("a.net", "/fr/\nx://b.com/", "net/fr/"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None),
    }
    result = apply_url_rules(
        make_df(spark, [(url,) for url in cases], "url STRING"), URL_RULES
    ).collect()
    assert {row.url: (row.host, row.path, row.rule) for row in result} == cases
    assert all(row.verdict == URL_RULES.get(row.rule) for row in result)


def test_variable_path_parts_are_replaced_with_placeholders(spark):
    cases = {
        "/2024/07/post12.html": "/{n}/{n}/post{n}.html",
        "/u/123e4567-e89b-12d3-a456-426614174000/": "/u/{id}/",
        "/caf%C3%A9/*/{n}": "/caf%C3%A9/%2A/%7Bn}",
    }
    paths = make_df(spark, [(path,) for path in cases], "path STRING")
    assert dict(paths.select("path", normalise_path(col("path"))).collect()) == cases


def test_similar_subtrees_merge_and_only_high_purity_templates_are_blocked(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SHARD", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    slugs = sorted(set(generate_text(Random(14), 200).split()))[:60]
    data = [(f"http://a.test/tag/{slug}/feed", True) for slug in slugs]
    data += [(f"http://a.test/news/{slug}", n < 3) for n, slug in enumerate(slugs)]
    data += [(f"http://b.test/{slug}/{n}", True) for n, slug in enumerate(slugs)]
    data += [(f"http://b.test/help/{n}", None) for n in range(5)]
    cases = {
        ("http://a.test/tag/unseen/feed", None): ("/tag/*/feed", "block"),
        ("http://a.test/tag/ruled/feed", True): ("/tag/*/feed", "allow"),
        ("http://a.test/news/unseen", None): ("/news/*", "allow"),
        ("http://b.test/unseen/7", None): ("/*/{n}", "block"),
        ("http://b.test/about/1", False): ("/about/{n}", "allow"),
        ("http://b.test/help/9", None): ("/help/{n}", "allow"),
        ("http://c.test/tag/unseen/feed", True): ("/tag/unseen/feed", "allow"),
    }
    pages = make_df(spark, [*data, *cases], LABELLED_URL_SCHEMA)
    actual = {
        row[:2]: row
        for row in filter_urls(pages, {"a.test/tag/ruled/": "allow"}).collect()
    }
    assert {
        case: (actual[case].template, actual[case].verdict) for case in cases
    } == cases
    assert actual["http://b.test/unseen/7", None].purity == (60 + 0.4) / (60 + 2)


def test_handles_null_long_and_duplicate_urls_and_column_name_collisions(spark):
    long_url = "http://a.test" + "/x" * 50_000
    data = [(None, None), ("", False), (long_url, None)] + [
        ("http://a.test//", True)
    ] * 6
    extra_columns = "_shape _learned shape bad segment"
    result = filter_urls(
        with_extra_columns(
            make_df(spark, data, LABELLED_URL_SCHEMA), f"{extra_columns} host verdict"
        ),
        {},
    )
    assert rows(result, "url", "verdict") == [
        (None, "allow"),
        ("", "allow"),
        *[("http://a.test//", "block")] * 6,
        (long_url, "allow"),
    ]
    assert_extras_intact(result, extra_columns)
    assert (
        filter_urls(make_df(spark, [], LABELLED_URL_SCHEMA), URL_RULES).collect() == []
    )


def test_pages_are_labelled_by_rule_with_fallback_to_visible_text(spark):
    good_html = "<script>#$%&|#$%&|</script><p>This is a page with more than ten words of plain text."
    data = [
        (0, "http://a.net/fr/", good_html),
        (1, "http://a.com/", "###"),
        (2, None, good_html),
    ]
    data += [(3, None, "<p>buy$$$ now$$$</p>" * 20), (4, None, None)]
    pages = label_pages(
        make_df(spark, data, "page_id INT, url STRING, html STRING"), URL_RULES
    )
    assert [row[1] for row in rows(pages, "page_id", "is_bad")] == [
        True,
        False,
        False,
        True,
        None,
    ]


def test_each_sample_page_gets_one_verdict(spark, sample_dir):
    result = page_verdicts(spark, sample_dir).collect()
    page_ids = [page["page_id"] for page in read_sample_rows(sample_dir, "pages")]
    assert sorted(row.page_id for row in result) == sorted(page_ids)
    for row in result:
        assert row.verdict == URL_RULES.get(
            row.rule, "block" if row.purity >= 0.8 else "allow"
        )
