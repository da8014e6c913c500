"""Site rules, canonical URLs and the Bloom filter. All URLs are made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hoopcast.llm.bloom import BlockedBloomFilter
from hoopcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    OUTPUT_COLUMNS,
    SiteRule,
    canonical_url,
    filter_urls,
)
from hoopcast.session import create_small_df
from tests.llm.corpora import assert_colliding_columns_preserved, with_colliding_columns


def make_urls_df(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def test_canonical_url_normalizes_equivalent_urls(spark):
    expected = {
        " HTTPS://me:pw@WWW.Example.test.:443//A//b/ ": "example.test/A/b",
        "http://example.test/A/b?z=1&utm_source=x&a=2#top": "example.test/A/b?a=2&z=1",
        "example.test/A/b?a=2&&z=1": "example.test/A/b?a=2&z=1",
        "http://example.test:8080/?ref=x": "example.test:8080",
        "http://example.test/a@b?reference=1": "example.test/a@b?reference=1",
        "http://": None,
        "": None,
        None: None,
    }
    canonical_df = make_urls_df(spark, expected).select(
        "url", canonical_url(F.col("url"))
    )
    assert dict(canonical_df.collect()) == expected


def test_longest_matching_rule_applies_with_blocklist_fallback(spark):
    rules = [SiteRule(ALLOW, "org"), SiteRule(BLOCK, "example.org", "/es/")]
    rules += [SiteRule(ALLOW, "a.test", "/"), SiteRule(BLOCK, "test", "/x/")]
    long_path = "/" + "x/" * 200_000
    expected = {
        "http://M.Example.ORG/es/1?q": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/ES/1": ("example.org", "/ES/1", "org/", ALLOW),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", ALLOW),
        "http://example.org/listed": ("example.org", "/listed", "org/", ALLOW),
        "http://example.org?next=/es/": ("example.org", "", None, ALLOW),
        "http://a.test/x/tie": ("a.test", "/x/tie", "test/x/", BLOCK),
        "https://www.example.net/listed/#a": (
            "www.example.net",
            "/listed/",
            None,
            BLOCK,
        ),
        "http://É.example.net/a\nb://c": ("É.example.net", "/a\nb://c", None, ALLOW),
        f"http://example.net{long_path}": ("example.net", long_path, None, ALLOW),
        "example.org/es/1": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = make_urls_df(
        spark, ["example.org/listed", *["http://example.net/listed"] * 2, None, ""]
    )
    pages_df = with_colliding_columns(
        make_urls_df(spark, [*expected] * 2), *OUTPUT_COLUMNS
    )
    rows = filter_urls(pages_df, blocklist_df, rules).collect()
    actual = Counter(
        (row.url, (row.host, row.path, row.rule, row.verdict)) for row in rows
    )
    assert actual == dict.fromkeys(expected.items(), 2)
    assert_colliding_columns_preserved(rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).select(
        "id", F.format_string("site.test/%d", "id").alias("key")
    )
    hits_df = (
        BlockedBloomFilter.build(keys_df.filter("id < 10000"))
        .probe(keys_df)
        .filter("possible")
    )
    hit_counts = dict(hits_df.groupBy(F.col("id") < 10_000).count().collect())
    assert hit_counts[True] == 10_000 and 0 < hit_counts[False] < 150


@pytest.mark.parametrize("broadcast_blocks", [0, 1000])
def test_exact_join_removes_false_positives_of_saturated_filter(
    spark, broadcast_blocks
):
    urls = [f"http://site.test/{n}" for n in range(3000)]
    pages_df = make_urls_df(spark, urls + urls[:1] * 1500)
    blocklist_df = make_urls_df(spark, urls[::3])
    bloom_options = {"bits_per_key": 0.5, "broadcast_blocks": broadcast_blocks}
    rows = filter_urls(pages_df, blocklist_df, **bloom_options).collect()
    assert len(rows) == 4500
    assert {row.url for row in rows if row.verdict == BLOCK} == set(urls[::3])


def test_empty_tables(spark):
    urls_df = make_urls_df(spark, ["http://site.test/"])
    empty_df = make_urls_df(spark, [])
    assert [row.verdict for row in filter_urls(urls_df, empty_df).collect()] == [ALLOW]
    assert filter_urls(empty_df, urls_df).collect() == []
