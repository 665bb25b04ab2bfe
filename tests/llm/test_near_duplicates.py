"""Tests for HyperMinHash sketches and near-duplicate grouping."""

from itertools import combinations

import numpy as np
import pytest

from cardsift.llm import hyperminhash
from cardsift.llm.crowds import prune_bucket_members
from cardsift.llm.jobs_sql import NEAR_DUPLICATE_GROUPS
from cardsift.llm.near_duplicates import (
    ESTIMATE_MARGIN,
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from cardsift.operators.rows import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    edge_case_rows,
    prose,
    query_duckdb,
)
from tests.support import assert_same_rows, collect_sorted_rows


def numbered_words(name: object, count: int) -> str:
    return " ".join(f"{name}w{i}" for i in range(count))


def build_sketch(text: str) -> np.ndarray:
    return hyperminhash.sketch(hyperminhash.shingle_set(text.encode(), 5))


@pytest.mark.parametrize("union", [4, 40, 400, 4_000])
def test_pairs_at_threshold_share_lsh_band_and_have_unbiased_estimates(union):
    width = SimilarityConfig().band_registers
    estimates = []
    for pair_id in range(150):
        superset, subset = (
            build_sketch(numbered_words(pair_id, shingles + 4))
            for shingles in (union, union * 3 // 4)
        )
        assert (
            (superset == subset)[: hyperminhash.BUCKETS // width * width]
            .reshape(-1, width)
            .all(axis=1)
            .any()
        )
        estimates += hyperminhash.estimate_jaccard(
            superset, union, subset[None], np.array([union * 3 // 4])
        ).tolist()
    assert (
        np.mean(estimates) == pytest.approx(0.75, abs=0.01)
        and min(estimates) > 0.75 - ESTIMATE_MARGIN
    )


def test_collision_correction_removes_bias_for_disjoint_sets():
    sketches = np.array(
        [build_sketch(numbered_words(name, 2_004)) for name in range(200)]
    )
    sizes = np.full(len(sketches), 2_000)
    estimates = [
        hyperminhash.estimate_jaccard(sketch, 2_000, sketches[:n], sizes[:n])
        for n, sketch in enumerate(sketches)
    ]
    assert abs(np.concatenate(estimates).mean()) < 3e-5


def test_groups_match_all_pairs_comparison_with_small_blocks(spark):
    base, passage = prose(0, 150), prose(1, 60)
    texts = [replace_words(base, 1 + seed % 8, seed) for seed in range(120)]
    texts += [f"{passage} {prose(seed, 4 + seed % 30)}" for seed in range(200, 260)]
    texts += [
        " ".join(numbered_words("chain", 400).split()[start : start + 74])
        for start in range(0, 300, 10)
    ]
    texts += [numbered_words("limit", n_words) for n_words in (104, 79, 60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "",
        "ONE",
        "one two",
        "Éa b",
        "éa b",
        *[prose(300)] * 40,
        *map(prose, range(400, 430)),
    ]
    df = documents(spark, [(i * 7_919 % 1_000, text) for i, text in enumerate(texts)])
    groups = group_near_duplicates(df, SimilarityConfig(block_nodes=8)).collect()
    assert_same_rows(groups, query_duckdb(df, NEAR_DUPLICATE_GROUPS))


def test_pruning_hot_bucket_keeps_only_viable_candidates(spark):
    suffix_lengths = [0, 12, 16, 17, 32, 33, *range(20, 80)]
    texts = [
        f"{numbered_words('passage', 100)} {numbered_words(node, n)}"
        for node, n in enumerate(suffix_lengths)
    ]
    sets = [hyperminhash.shingle_set(text.encode(), 5) for text in texts]
    shingles_df = create_small_df(
        spark,
        [(node, shingles.tobytes()) for node, shingles in enumerate(sets)],
        "node long, shingles binary",
    )
    members_df = shingles_df.selectExpr(
        "0L AS bucket", "node", "node AS component", "true AS visits"
    )
    is_probe = dict(
        prune_bucket_members(members_df, members_df, shingles_df, percent=75)
        .select("node", "visits")
        .collect()
    )

    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 96 >= 0.75 * len(np.union1d(sets[a], sets[b]))
    ]
    assert (0, 4) in edges and all(
        {a, b} <= set(is_probe) and (is_probe[a] or is_probe[b]) for a, b in edges
    )
    assert sorted(node for node in is_probe if is_probe[node]) == [0, 1, 2]
    assert max(suffix_lengths[node] for node in is_probe) == 32


@pytest.mark.usefixtures("without_broadcasts")
def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = edge_case_rows()[8][1]
    duplicates = [
        (9_200, replace_words(long_text, 300, 1)),
        (None, prose(9_101).upper().replace("É", "é")),
        *[(9_300, "one")] * 30,
    ]
    df = documents(
        spark, [*edge_case_rows(), *duplicates], ["document", "stays", "node", "lane"]
    )
    assert collect_sorted_rows(drop_near_duplicates(df)) == collect_sorted_rows(
        documents(spark, edge_case_rows(), df.columns[3:]).distinct()
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(None, "a"), (None, "b"), (4, "B")],
            [(4, 1, 4, True), (None, 1, 4, False), (None, 1, None, True)],
        ),
    ],
)
def test_handles_input_without_candidate_pairs(spark, rows, expected):
    assert (
        collect_sorted_rows(group_near_duplicates(documents(spark, rows))) == expected
    )
