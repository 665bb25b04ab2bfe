"""Tests comparing the nearest-neighbour join and precedent retrieval with a brute-force search."""

import math
import re
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.operators import neighbours
from cardsift.operators.kd_tree import KdTree
from cardsift.operators.neighbours import SearchConfig, nearest
from cardsift.operators.rows import create_small_df
from cardsift.plans.casework import retrieve_precedents
from cardsift.plans.casework_sql import PRECEDENT_CANDIDATES
from tests.support import (
    connect_duckdb,
    payment,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

DISTANCE_CAPS = [math.inf, math.inf, 1]
POINTS_STRATEGY = st.lists(
    st.tuples(st.floats(0, 9), st.integers(0, 3), st.sampled_from([-70, 4, 5])),
    max_size=60,
)


def compute_pairwise_distances(queries, points):
    return np.minimum(np.abs(queries[:, None] - points), DISTANCE_CAPS).sum(axis=2)


@settings(deadline=None)
@given(POINTS_STRATEGY, POINTS_STRATEGY, st.integers(1, 5), st.integers(1, 8))
def test_kd_tree_matches_brute_force(queries, points, k, max_leaf_size):
    queries, points = (
        np.array(rows, float).reshape(-1, 3) for rows in (queries, points)
    )
    distances, indices = KdTree(points, DISTANCE_CAPS, max_leaf_size, least=1).nearest(
        queries, k
    )
    expected = compute_pairwise_distances(queries, points)
    num_found = min(k, len(points))
    assert (
        np.array_equal(distances[:, :num_found], np.sort(expected)[:, :num_found])
        and np.isinf(distances[:, num_found:]).all()
    )
    assert np.array_equal(
        np.take_along_axis(expected, indices[:, :num_found], 1),
        distances[:, :num_found],
    )
    assert all(len(set(row)) == num_found for row in indices[:, :num_found])


@pytest.mark.usefixtures("as_if_huge")
def test_search_prunes_cells_and_stays_exact_with_many_duplicate_points(
    spark, monkeypatch
):
    rng, routed_dfs = np.random.default_rng(0), []
    points, queries = (
        np.column_stack([rng.normal(0, 5, (n, 2)), rng.integers(0, 3, n)])
        for n in (6_000, 300)
    )
    points[::3], queries[::3] = points[0], points[0]
    route = neighbours._to_cells_in_reach
    monkeypatch.setattr(
        neighbours,
        "_to_cells_in_reach",
        lambda *args: routed_dfs.append(route(*args)) or routed_dfs[0],
    )
    queries_df, points_df = (
        create_small_df(
            spark, list(enumerate(rows.tolist())), f"{name} int, point array<double>"
        )
        for name, rows in (("query", queries), ("found", points))
    )
    result_df = nearest(
        queries_df,
        points_df,
        DISTANCE_CAPS,
        3,
        SearchConfig(cell_points=100, task_queries=40),
    )
    rows = result_df.orderBy("query", "rank").collect()
    expected = compute_pairwise_distances(queries, points)
    assert [row.distance for row in rows] == pytest.approx(
        np.sort(expected)[:, :3].ravel().tolist()
    )
    assert [row.distance for row in rows] == pytest.approx(
        [expected[row.query, row.found] for row in rows]
    )
    assert len({row[:2] for row in rows}) == len(rows) and not re.search(
        "Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    cells = [row.cell for row in routed_dfs[0].collect()]
    assert len(set(cells)) >= 30 and len(cells) <= 4 * len(queries)


def test_search_on_small_input_keeps_full_parallelism(spark):
    queries_df, points_df = (
        spark.range(2_000).selectExpr(f"id AS {name}", "array(double(id)) AS point")
        for name in "ab"
    )
    plan = get_physical_plan(nearest(queries_df, points_df, [math.inf], 1))
    shuffles = re.findall(r"hashpartitioning\(cell#\d+, lane#\d+, (\d+)\), (\w+)", plan)
    assert [origin for _, origin in shuffles] == ["REPARTITION_BY_NUM"] * 2
    assert all(
        int(num_partitions) >= spark.sparkContext.defaultParallelism
        for num_partitions, _ in shuffles
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_retrieves_exact_nearest_precedents_for_every_alert(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    candidates = defaultdict(dict)
    retrieved = defaultdict(list)
    for alert_id, precedent_id, label, distance in (
        connect_duckdb(input_dir).sql(PRECEDENT_CANDIDATES).fetchall()
    ):
        candidates[alert_id][precedent_id, label] = distance
    for row in sorted(retrieve_precedents(spark, input_dir).collect()):
        retrieved[row.transaction_id].append(row)

    assert retrieved.keys() == candidates.keys() and bool(retrieved) == (
        tables != "empty_dir"
    )
    for alert_id, rows in retrieved.items():
        assert [row.distance for row in rows] == pytest.approx(
            sorted(candidates[alert_id].values())[:5]
        )
        assert [row.distance for row in rows] == pytest.approx(
            [candidates[alert_id].pop(row[2:4]) for row in rows]
        )
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1))


def test_precedents_require_valid_label_assigned_before_alert(spark, tmp_path):
    alert_ts = datetime(2025, 3, 1)
    earlier_ts = payment(0)["ts"]
    labels = {
        1: ("fraud", earlier_ts),
        2: ("FRAUD", alert_ts),
        3: (" FRAUD", earlier_ts),
        4: (None, earlier_ts),
        9: ("LEGIT", earlier_ts),
    }
    label_rows = [
        {"transaction_id": n, "true_label": label, "labeled_at": ts}
        for n, (label, ts) in labels.items()
    ]
    alert = payment(9, ts=alert_ts, velocity_24h=9, amount=math.nan, ip_country=None)
    transactions = [
        *(payment(n, amount=-5.0) for n in (1, 1, 2, 3, 4)),
        alert,
        alert,
        payment(10, ts=alert_ts),
    ]
    result_df = retrieve_precedents(
        spark,
        write_tables(tmp_path, card_transactions=transactions, ground_truth=label_rows),
    )
    assert collect_sorted_rows(result_df) == [
        (9, 1, 1, "FRAUD", pytest.approx(math.log(10 / 2) + 1))
    ]
