"""Tests for classification within a token budget."""

import json
import math
import random

import pytest

from cardsift.inference import stand_ins
from cardsift.operators.budget import within_budget
from cardsift.operators.rows import create_small_df
from cardsift.plans.classification import classify_within_budget
from tests.support import CallLog, actions, payment, collect_sorted_rows, write_tables

INT64_BOUNDARY_VALUES = [-(2**63), -1, 0, 1, 2**63 - 1]


def select_expected_within_budget(rows, budget):
    return [
        row
        for row in rows
        if sum(cost for *sort_key, cost in rows if sort_key <= list(row[:2])) <= budget
    ]


@pytest.mark.parametrize("share", [0, 0.13, 0.5, 0.97, 1])
def test_budget_filter_matches_running_total(spark, share):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(INT64_BOUNDARY_VALUES),
            rng.randrange(-(10**5), 10**5),
            rng.randrange(9),
        )
        for _ in range(300)
    ]
    rows += [rows[0]] * 150
    budget = int(share * sum(row[2] for row in rows))
    df = create_small_df(spark, rows, "a long, b int, cost long")
    selected_df = df.filter(within_budget(df, ["a", "b"], "cost", budget, buckets=8))
    assert sorted(collect_sorted_rows(selected_df)) == sorted(
        select_expected_within_budget(rows, budget)
    )


def test_budget_cutoff_is_found_in_few_passes_without_sorting(spark):
    df = spark.range(1_000_000).selectExpr("id % 3 AS a", "id AS b", "2 AS cost")
    with actions(spark) as plans:
        is_within_budget = within_budget(df, ["a", "b"], "cost", 1_000_001)
    assert len(plans) <= 4 and not any(
        "Sort " in plan or "Window" in plan for plan in plans
    )
    assert df.filter(is_within_budget).count() == 500_000


def test_prioritizes_borderline_high_value_payments_and_reuses_responses_when_budget_increases(
    spark, tmp_path
):
    borderline_amounts = {11: 50.0, 12: 900.0, 13: math.nan, 14: 900.5}
    payments = [
        payment(txn_id, velocity_24h=9, amount=amount)
        for txn_id, amount in borderline_amounts.items()
    ]
    data_dir = write_tables(
        tmp_path,
        card_transactions=[*payments, payments[1], payment(15, amount=2_000.0)],
    )
    call_log = CallLog(tmp_path)

    first_run = classify_within_budget(
        spark, data_dir, data_dir, model=call_log.watch(stand_ins.TIER_STUB), percent=50
    ).collect()
    assert {row.transaction_id: row[2:4] for row in first_run} == {
        11: ("SUSPICIOUS", "rules"),
        12: ("LEGIT", "model"),
        13: ("SUSPICIOUS", "rules"),
        14: ("LEGIT", "model"),
        15: ("LEGIT", "rules"),
    }
    report = json.loads((tmp_path / "budget.json").read_text())
    assert (
        sum(row.total_tokens for row in first_run)
        == report["tokens_used"]
        <= report["tokens_allowed"]
    )
    assert (report["by_model"], report["by_rules"]) == (2, 3)

    classify_within_budget(
        spark,
        data_dir,
        data_dir,
        model=call_log.watch(stand_ins.TIER_STUB),
        percent=100,
    )
    assert call_log.times_sent() == dict.fromkeys(range(11, 16), 1)


@pytest.mark.parametrize(
    ("max_tokens", "decided_by"), [(10, "rules"), (1_000, "rules_after_failure")]
)
def test_falls_back_to_rules_without_model_response_and_records_reason(
    spark, tmp_path, max_tokens, decided_by
):
    data_dir = write_tables(tmp_path, card_transactions=[payment(100, velocity_24h=9)])
    result_df = classify_within_budget(
        spark, data_dir, model=stand_ins.FLAKY_STUB, percent=100, max_tokens=max_tokens
    )
    assert collect_sorted_rows(result_df) == [(100, 30, "SUSPICIOUS", decided_by, 0)]
