"""Test the term index against naive counts and the source audit against a dense group-by-term SQL reference."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from cardsift.llm import jobs, jobs_sql, source_divergence
from cardsift.llm.source_divergence import audit_sources
from cardsift.llm.term_index import (
    IndexMemoryLimits,
    heap_merge,
    compute_term_frequencies,
)
from cardsift.operators.rows import create_small_df
from tests.llm.corpus import edge_case_rows, prose, query_duckdb
from tests.support import assert_matches_sql, assert_same_rows

# Force a block spill per batch, only a few terms per page, and three merge passes over the runs of five tasks.
LOW_INDEX_MEMORY = IndexMemoryLimits(block_bytes=1, page_bytes=200, fan_in=2, shards=2)


def create_corpus_df(spark, rows):
    return create_small_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    ).repartition(5)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with source skew, null and empty names, a source with no terms, a language with no retained terms, and edge-case texts."""
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["é", "z", "\U0001f600", "～", "", None]
    rows = [
        (i, prose(i, 40, lang), lang, rng.choice(sources))
        for i, lang in enumerate(["en", "en", "de"] * 40)
    ]
    rows += [
        (*row, rng.choice(["en", None, ""]), rng.choice(sources))
        for row in edge_case_rows()
    ]
    rows += [(1, "Ünï ÜNÏ a1b_c\x7fd", "a\x00b", "hot")] * 10 + [
        (2, "42 ...", "en", "mute")
    ]
    return rows + [(3, "rare words", "xx", source) for source in "abc"]


@given(st.lists(st.sets(st.binary(max_size=2), min_size=1)), st.integers(1, 4))
def test_heap_merge_returns_all_page_entries_in_key_order(runs, page_size):
    entries = [
        [(key, bytes([run_index])) for key in sorted(run)]
        for run_index, run in enumerate(runs)
    ]
    pages = sorted(
        run[start : start + page_size]
        for run in entries
        for start in range(0, len(run), page_size)
    )
    merged = list(heap_merge(map(iter, pages)))
    assert sorted(merged) == sorted(sum(entries, [])) and [
        key for key, _ in merged
    ] == sorted(key for key, _ in merged)


@pytest.mark.usefixtures("without_broadcasts")
def test_frequencies_are_exact_with_spills_and_multi_pass_merges(spark):
    rows = make_edge_case_rows()
    term_counts = Counter()
    doc_frequencies = Counter()
    for _, text, lang, source in rows:
        terms = [
            term.encode().lower().decode()
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        ]
        term_counts.update((lang or "", term, len(source or "")) for term in terms)
        doc_frequencies.update((lang or "", term) for term in set(terms))
    actual = compute_term_frequencies(
        create_corpus_df(spark, rows),
        expr("bigint(length(ifnull(source, '')))"),
        1,
        LOW_INDEX_MEMORY,
    ).collect()
    assert_same_rows(
        [(row.lang, row.term, row.documents) for row in actual],
        [(*key, count) for key, count in doc_frequencies.items()],
    )
    assert {
        (*row[:2], group): count
        for row in actual
        for group, count in zip(row.groups, row.counts, strict=True)
    } == term_counts
    assert all(row.total == sum(row.counts) for row in actual)


@pytest.mark.parametrize("memory", [IndexMemoryLimits(), LOW_INDEX_MEMORY])
def test_audit_matches_dense_sql_on_edge_case_rows(spark, request, memory):
    if memory is LOW_INDEX_MEMORY:
        request.getfixturevalue("without_broadcasts")
    corpus_df = create_corpus_df(spark, make_edge_case_rows())
    audit_rows = audit_sources(
        corpus_df.selectExpr("*", "1 AS group", "2 AS `a``b`", "3 AS rank"),
        memory=memory,
    ).collect()
    assert_same_rows(audit_rows, query_duckdb(corpus_df, jobs_sql.SOURCE_DIVERGENCES))
    assert sorted(row[3:] for row in audit_rows if row[:2] == ("xx", "b")) == [
        ("a", 0, 1),
        ("c", 0, 2),
    ]
    assert {row.part for row in audit_rows if row.source == "mute"} == {"pair"}


def test_injected_term_ranks_first_and_its_source_is_most_divergent(spark):
    rows = [
        (i, prose(i) + " casino" * 30 * (i % 4 == 0), "en", f"site{i % 4}")
        for i in range(80)
    ]
    top_items = {
        (row.source, row.part): row.item
        for row in audit_sources(create_corpus_df(spark, rows))
        .filter("rank = 1")
        .collect()
    }
    assert top_items["site0", "term"] == "casino" and {
        top_items[f"site{i}", "pair"] for i in (1, 2, 3)
    } == {"site0"}


@pytest.mark.parametrize("rows", [[], [(None, None, None, None), (1, "", "", "a")]])
def test_audit_handles_corpus_without_terms(spark, rows):
    corpus_df = create_corpus_df(spark, rows)
    assert_same_rows(
        audit_sources(corpus_df).collect(),
        query_duckdb(corpus_df, jobs_sql.SOURCE_DIVERGENCES),
    )


def test_scaled_shares_are_exact_for_counts_in_the_trillions(spark):
    total = 20_000_000_000_003
    counts = [0, 9_223_372_033, 9_223_372_034, 9_223_372_035, 19_999_999_999_999]
    counts_df = create_small_df(
        spark, [(count, total) for count in counts], "count bigint, size bigint"
    )
    shares = counts_df.selectExpr(
        "count", source_divergence._scaled_share_sql("count", "size")
    ).collect()
    assert dict(shares) == {count: 1 + 10**9 * (count + 2) // total for count in counts}


def test_job_matches_sql_on_sample_documents(spark, sample_dir):
    assert_matches_sql(
        jobs.source_divergences(spark, sample_dir),
        jobs_sql.SOURCE_DIVERGENCES,
        sample_dir,
    )
