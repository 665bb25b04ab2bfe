"""URL filtering with host and path rules and a blocklist of any size.

A blocked Bloom filter built from the blocklist rules out nearly all pages without a shuffle. Only candidate matches are
joined with the blocklist, which eliminates false positives. Implemented entirely with DataFrame expressions.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cardsift.llm.bloom import BITS_PER_KEY, bloom_left_join
from cardsift.llm.frames import unwrap_rows, wrap_rows
from cardsift.llm.urls import canonicalize_url, extract_host, extract_path
from cardsift.operators.rows import with_columns_evaluated_once
from cardsift.sources.scratch import materialize


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = BITS_PER_KEY,
) -> DataFrame:
    """Add or overwrite ``host``, ``path``, ``rule``, ``verdict`` and ``listed``. Both inputs need a ``url`` column.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its
    canonical URL is in the blocklist. URLs are compared in full regardless of length. A page with a null or empty URL
    has an empty host and path and is allowed. Null, empty and duplicate blocklist entries are ignored. Rows are
    classified independently, so duplicates are preserved and empty input gives empty output. An empty blocklist blocks
    nothing. ``bits_per_url`` trades Bloom filter size against the number of rows joined and never affects a verdict.
    """
    blocked_urls_df = with_columns_evaluated_once(
        blocklist.select("url"), canonical=canonicalize_url("url")
    ).select("canonical")
    blocked_urls_df = materialize(blocked_urls_df.dropna().distinct()).withColumn(
        "listed", lit(True)
    )
    df = with_columns_evaluated_once(
        wrap_rows(pages, "url"), canonical=canonicalize_url("url")
    )
    df = bloom_left_join(df, blocked_urls_df, "canonical", "url", bits_per_url).fillna(
        False, ["listed"]
    )

    df = df.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    ).withColumn("fit", _longest_matching_rule(rules))
    verdict = coalesce("fit.verdict", when(col("listed"), "block").otherwise("allow"))
    df = df.withColumns({"rule": col("fit.rule"), "verdict": verdict})
    return unwrap_rows(df, "host", "path", "rule", "verdict", "listed")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matched_rule = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        is_match = ((col("host") == host) | col("host").endswith(f".{host}")) & col(
            "path"
        ).startswith(path)
        matched_rule = matched_rule.when(
            is_match,
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
    return matched_rule
