"""Tests for benchmark decontamination, using synthetic benchmark items and contaminated documents."""

import random
import re
from itertools import combinations

import pytest

from cardsift.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from cardsift.operators.rows import create_small_df
from tests.llm.corpus import documents, replace_words, edge_case_rows, prose
from tests.support import collect_sorted_rows

RULE = OverlapRule()
BENCHMARK_ITEMS = [
    (item_id, prose(500 + item_id, n_words))
    for item_id, n_words in enumerate([5, 8, 11, 16, 30, 45])
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_df(spark, items, "item_id bigint, text string")


def brute_force_overlaps(text: str, item: str) -> bool:
    """Check for an overlap by comparing every window of the item with every offset in the text."""
    text_words, item_words = (
        re.findall(r"\w+", value.lower()) for value in (text, item)
    )
    size = min(len(item_words), RULE.window)
    padded = [None] * size + text_words + [None] * size
    max_mismatches = size * 3 // 16 if size >= RULE.whole_below else 0
    return any(
        sum(
            a != b
            for a, b in zip(
                item_words[start : start + size], padded[offset : offset + size]
            )
        )
        <= max_mismatches
        for start in range(len(item_words) - size + 1)
        for offset in range(len(text_words) + size)
    )


@pytest.mark.parametrize("size", range(RULE.whole_below, RULE.window + 1))
def test_seed_masks_cover_all_allowed_substitutions(size):
    mask_pattern = re.compile("|".join(mask.replace("-", ".") for mask in RULE.masks))
    for substituted in combinations(
        range(size), size * RULE.substitutions // RULE.window
    ):
        assert mask_pattern.search(
            "".join("x" if index in substituted else "#" for index in range(size))
        )


@pytest.mark.usefixtures("jvm_only")
@pytest.mark.parametrize(
    "limits",
    [{}, {"broadcast_words": 50, "seeds_per_pass": 100}],
    ids=["broadcast", "sifted"],
)
def test_overlaps_match_brute_force_search(spark, limits):
    rng, rows = random.Random(1), []
    for doc_id in range(150):
        leaked_words = rng.choice(BENCHMARK_ITEMS)[1].split()[rng.randrange(3) :][
            : rng.randint(10, 24)
        ]
        passage = replace_words(
            " ".join(leaked_words), rng.randrange(len(leaked_words) // 3 + 1), doc_id
        ).upper()
        rows.append(
            (
                doc_id,
                f"{prose(doc_id, doc_id % 15)} {passage} {prose(1_000 + doc_id, doc_id % 4)}",
            )
        )
    overlaps_df = find_overlaps(
        documents(spark, rows), benchmark(spark), **limits
    ).select("document.doc_id", "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id, item in BENCHMARK_ITEMS
        if brute_force_overlaps(text, item)
    }
    assert (
        set(collect_sorted_rows(overlaps_df)) == expected and 30 < len(expected) < 120
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    contaminated_rows = [
        (9_100, BENCHMARK_ITEMS[4][1]),
        *[
            (
                None,
                f"{prose(7, 20_000)} {BENCHMARK_ITEMS[5][1]}\n{BENCHMARK_ITEMS[3][1]}",
            )
        ]
        * 2,
    ]
    df = documents(
        spark,
        [*edge_case_rows(), *contaminated_rows],
        ["document", "seed", "lane", "n_items"],
    )
    items_df = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS,
            *BENCHMARK_ITEMS,
            (None, BENCHMARK_ITEMS[4][1]),
            (7, None),
            (8, ""),
        ],
    )
    flagged_df = (
        flag_contamination(df, items_df)
        .filter("contaminated")
        .select("doc_id", "n_items", "longest_overlap")
    )

    assert collect_sorted_rows(flagged_df) == [
        (9_100, 2, 30),
        (None, 2, 45),
        (None, 2, 45),
    ]
    assert collect_sorted_rows(drop_contaminated(df, items_df)) == collect_sorted_rows(
        documents(spark, edge_case_rows(), df.columns[3:])
    )


@pytest.mark.usefixtures("without_broadcasts", "jvm_only")
def test_large_benchmark_path_matches_broadcast_path_on_skewed_corpus(spark):
    rows = [
        (
            doc_id,
            f"{prose(doc_id, doc_id % 9)} {BENCHMARK_ITEMS[4][1] if doc_id % 3 == 0 else ''}",
        )
        for doc_id in range(150)
    ]
    df = documents(spark, [*rows, *edge_case_rows()])
    actual = find_overlaps(df, benchmark(spark), broadcast_words=0).collect()
    assert (
        sorted(actual) == sorted(find_overlaps(df, benchmark(spark)).collect())
        and len(actual) == 50
    )


@pytest.mark.parametrize("broadcast_words", [1_000, 0])
def test_short_items_require_exact_match_and_cjk_is_tokenized_by_character(
    spark, broadcast_words
):
    items = [
        "What is the capital of Burkina Faso?",
        "Define zymurgy",
        "Name three noble gases",
        "布基纳法索的首都是哪里，它有多少人口？",
    ]
    cases = {
        "Quiz: what is the capital of Burkina Faso, then?": [0],
        "What is the capital of Burkina now?": [],
        "define zymurgy": [1],
        "Define the word zymurgy, and name three noble gases.": [2],
        "Name three noble families.": [],
        "今天的问题是布基纳法索的首都是哪里它有多少人口呢": [3],
        "问：布基纳法索的首都在哪里，那有多少人口？": [3],
        "法国的首都是巴黎，它有很多人口。": [],
    }
    df = documents(spark, list(enumerate(cases)))
    items_df = benchmark(spark, list(enumerate(items)))
    overlaps_df = find_overlaps(df, items_df, broadcast_words=broadcast_words).select(
        "document.doc_id", "item_id"
    )
    assert collect_sorted_rows(overlaps_df) == [
        (doc_id, item_id)
        for doc_id, item_ids in enumerate(cases.values())
        for item_id in item_ids
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_overlaps(
            documents(spark, []), benchmark(spark), broadcast_words=0
        ).collect()
        == []
    )
    assert flag_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
