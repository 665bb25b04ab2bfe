"""Tests for URL rules, URL canonicalization and the Bloom filter. All URLs are fictitious."""

import pytest

from cardsift.llm.bloom import BlockedBloomFilter
from cardsift.llm.jobs import blocked_urls
from cardsift.llm.url_filter import UrlRule, classify_urls
from cardsift.llm.urls import canonicalize_url
from cardsift.operators.rows import create_small_df
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("jvm_only")


def create_urls_df(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def test_equivalent_urls_have_same_canonical_form(spark):
    expected = {
        "HTTPS://user:secret@WWW.Example.org.:443/a//b/index.html?z=1&utm_source=x&a=2#top": "example.org/a/b?a=2&z=1",
        " example.org/a/b/?a=2&&z=1 ": "example.org/a/b?a=2&z=1",
        "http://example.org:8080/A?ref=x": "example.org:8080/A",
        "example.org/go?to=http://other.test": "example.org/go?to=http://other.test",
        "file:///etc": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            create_urls_df(spark, expected)
            .select("url", canonicalize_url("url"))
            .collect()
        )
        == expected
    )


def test_longest_matching_rule_overrides_shorter_rules_and_blocklist(spark):
    rules = [
        UrlRule("allow", "test"),
        UrlRule("block", "a.test", "/en/"),
        UrlRule("allow", "www.a.test", "/en/"),
    ]
    expected = {
        "http://M.A.test/en/1?x#y": ("m.a.test", "/en/1", "a.test/en/", "block", False),
        "http://x.www.a.test/en/": (
            "x.www.a.test",
            "/en/",
            "www.a.test/en/",
            "allow",
            False,
        ),
        "http://na.test/en/": ("na.test", "/en/", "test/", "allow", True),
        "http://É.test?/en/": ("É.test", "", None, "allow", False),
        "https://b.example/bad/": ("b.example", "/bad/", None, "block", True),
        "no scheme": ("", "", None, "allow", False),
        "http://c.example/"
        + "x/" * 20_000: ("c.example", "/" + "x/" * 20_000, None, "allow", False),
        None: ("", "", None, "allow", False),
    }
    pages_df = create_urls_df(spark, [*expected] * 2).selectExpr(
        "url", "1 AS block", "2 AS canonical", "3 AS Host"
    )
    classified_rows = classify_urls(
        pages_df,
        create_urls_df(
            spark, ["na.test/en", "b.example/bad", "b.example/bad", "", None]
        ),
        rules,
    ).collect()
    assert len(classified_rows) == 2 * len(expected) and all(
        row[1:] == (1, 2, *expected[row.url]) for row in classified_rows
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).selectExpr("id", "string(id) AS key")
    bloom = BlockedBloomFilter.build(
        keys_df.filter("id < 20000"), "key", bits_per_key=16
    )
    hit_counts = dict(
        bloom.probe(keys_df, "key")
        .filter("maybe")
        .groupBy(keys_df.id < 20_000)
        .count()
        .collect()
    )
    assert hit_counts[True] == 20_000 and hit_counts[False] < 80_000 / 500


def test_bloom_filter_respects_max_blocks_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("cardsift.llm.bloom.MAX_BLOCKS", 10)
    keys_df = spark.range(5_000)
    bloom = BlockedBloomFilter.build(keys_df, "id")
    assert (
        bloom.blocks.count() == 10
        and bloom.probe(keys_df, "id").filter("NOT maybe").isEmpty()
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages_df = spark.range(3_000).selectExpr(
        "id", "'http://a.example/' || if(id % 3 = 0, 0, id) AS url"
    )
    blocked_df = classify_urls(
        pages_df, pages_df.filter("id < 1000"), bits_per_url=1
    ).filter("verdict = 'block'")
    assert collect_sorted_rows(blocked_df.select("id", "url")) == collect_sorted_rows(
        pages_df.filter("id < 1000 OR id % 3 = 0")
    )


def test_handles_empty_pages_or_empty_blocklist(spark, tmp_path):
    pages_df = spark.sql("SELECT 1L AS page_id, 'http://a.example/' AS url")
    assert classify_urls(pages_df.limit(0), pages_df).collect() == []
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    pages_df.limit(0).write.parquet(f"{tmp_path}/blocklist.parquet")
    assert (
        blocked_urls(spark, str(tmp_path), rules=[["block", "example", "/en/"]])
        .first()
        .verdict
        == "allow"
    )
