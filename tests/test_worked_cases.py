"""Tests for reports using small datasets with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from cardsift.plans import (
    agreement,
    casework,
    experiment,
    labels,
    metrics,
    monitoring,
    profiles,
)
from cardsift.sources.synthetic import generate_profiles
from tests.support import assert_same_rows, payment, collect_sorted_rows, write_tables

PAYMENT_TS = payment(0)["ts"]
PROFILE = {
    "profile_id": 1,
    "customer_id": 1,
    "avg_amount": 100.0,
    "common_country": "BR",
    "preferred_category": "FOOD",
    "avg_velocity": 1.0,
    "updated_at": PAYMENT_TS,
}


def truth(*true_labels: str) -> list[dict]:
    """Build ground-truth rows with transaction IDs from 1, labeling transaction N at PAYMENT_TS plus N days."""
    return [
        {
            "transaction_id": txn_id,
            "true_label": label,
            "labeled_at": PAYMENT_TS + timedelta(days=txn_id),
        }
        for txn_id, label in enumerate(true_labels, 1)
    ]


def make_predictions(version: str, column: str, *values: object) -> list[dict]:
    """Build prediction rows for a model version, with transaction IDs starting at 1."""
    common_fields = {"model_version": version, "predicted_at": PAYMENT_TS}
    return [
        {
            "prediction_id": int(f"{version[1]}{txn_id}"),
            "transaction_id": txn_id,
            column: value,
            **common_fields,
        }
        for txn_id, value in enumerate(values, 1)
    ]


def test_cost_optimal_threshold_catches_high_value_fraud_with_fewest_reviews(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        card_transactions=[
            payment(1, amount=500.0),
            payment(2),
            payment(3, amount=20.0),
        ],
        ground_truth=truth("FRAUD", "LEGIT", "FRAUD"),
        recorded_predictions=make_predictions("v2", "score", 25, 40, 10),
    )
    # Threshold 25: two reviews at 50 each plus a fraud loss of 20. Threshold 30: one review plus a loss of 520.
    assert collect_sorted_rows(metrics.cost_optimal_threshold(spark, data_dir)) == [
        ("v2", "BR", 25, 2, 12_000, 57_000)
    ]


def test_model_versions_are_compared_on_paired_transactions(spark, tmp_path):
    v1_predictions = make_predictions(
        "v1", "classification", "FRAUD", "FRAUD", "LEGIT", "LEGIT"
    )
    v2_predictions = make_predictions(
        "v2", "classification", "FRAUD", "LEGIT", "LEGIT", "LEGIT"
    )
    ground_truth = truth("FRAUD", "FRAUD", "FRAUD", "LEGIT")
    data_dir = write_tables(
        tmp_path,
        ground_truth=ground_truth,
        recorded_predictions=v1_predictions + v2_predictions,
    )
    # Cohen's kappa: observed agreement is 3/4 and chance agreement is 1/2 * 1/4 + 1/2 * 3/4.
    assert collect_sorted_rows(agreement.version_pair_tests(spark, data_dir)) == [
        ("v1", "v2", 4, 2, 1, 0, 1, 1.0, 0.5)
    ]


def test_feature_drift_measures_complete_distribution_shift(spark, tmp_path):
    transactions = [
        payment(1),
        payment(2, ts=datetime(2025, 2, 1), merchant_risk="HIGH"),
    ]
    drift = collect_sorted_rows(
        monitoring.feature_drift(
            spark, write_tables(tmp_path, card_transactions=transactions)
        )
    )
    # The proportions of the two bins shift from (3/4, 1/4) to (1/4, 3/4).
    assert_same_rows(
        [row for row in drift if row[-1]],
        [(date(2025, 2, 1), "merchant_risk", 2, math.log(3))],
    )


def test_label_reviews_restate_outcomes(spark, tmp_path):
    later_ts = PAYMENT_TS + timedelta(days=30)
    reviews = [
        {
            "review_id": 1,
            "transaction_id": 1,
            "new_label": "LEGIT",
            "withdrawn": False,
            "reviewed_at": later_ts,
        },
        {
            "review_id": 2,
            "transaction_id": 2,
            "withdrawn": True,
            "reviewed_at": later_ts,
        },
        {
            "review_id": 3,
            "transaction_id": 3,
            "new_label": "LEGIT",
            "withdrawn": False,
            "reviewed_at": PAYMENT_TS,
        },
        {
            "review_id": 4,
            "transaction_id": 4,
            "new_label": "FRAUD",
            "withdrawn": False,
            "reviewed_at": later_ts,
        },
    ]
    predictions = make_predictions("v1", "classification", *["FRAUD"] * 4)
    ground_truth = truth(*["FRAUD"] * 3)
    data_dir = write_tables(
        tmp_path,
        ground_truth=ground_truth,
        label_reviews=reviews,
        recorded_predictions=predictions,
    )
    transitions = [("NONE", "TP"), ("TP", "FP"), ("TP", "NONE"), ("TP", "TP")]
    assert collect_sorted_rows(labels.restate_outcomes(spark, data_dir)) == [
        ("v1", *transition, 1) for transition in transitions
    ]


def test_label_delay_report_computes_cumulative_distribution_per_class(spark, tmp_path):
    transactions = [payment(txn_id) for txn_id in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path,
        card_transactions=transactions,
        ground_truth=truth("FRAUD", "LEGIT", "fraud"),
    )
    expected = [("FRAUD", 1, 1, 0.5), ("FRAUD", 3, 1, 1.0), ("LEGIT", 2, 1, 1.0)]
    assert collect_sorted_rows(labels.label_delay_report(spark, data_dir)) == expected


def test_fraud_history_is_point_in_time_correct(spark, tmp_path):
    day_offsets = {1: 5, 2: 1, 3: 2, 4: 9}
    transactions = [
        payment(txn_id, ts=PAYMENT_TS + timedelta(days=offset))
        for txn_id, offset in day_offsets.items()
    ]
    transactions.append(payment(5, ts=PAYMENT_TS + timedelta(days=3), customer_id=None))
    withdrawal = {
        "review_id": 1,
        "transaction_id": 1,
        "withdrawn": True,
        "reviewed_at": PAYMENT_TS + timedelta(days=8),
    }
    tables = {
        "card_transactions": transactions,
        "ground_truth": truth("fraud", None),
        "label_reviews": [withdrawal],
    }
    assert collect_sorted_rows(
        labels.derive_fraud_history(spark, write_tables(tmp_path, **tables))
    ) == [
        (1, 1, 0, 1, 0),
        (2, 0, 0, 0, 0),
        (3, 1, 1, 1, 1),
        (4, 1, 0, 1, 0),
        (5, None, None, 2, 1),
    ]


def test_profile_is_stale_when_customer_country_changes(spark, tmp_path):
    us_transactions = [payment(txn_id, merchant_country="US") for txn_id in range(5)]
    data_dir = write_tables(
        tmp_path, card_transactions=us_transactions, customer_profiles=[PROFILE]
    )
    report_df = profiles.stale_profile_report(spark, data_dir)
    assert collect_sorted_rows(report_df) == [
        (1, 5, 25, "Country differs from customer pattern")
    ]


def test_placebo_profile_does_not_flag_matching_payment(spark, tmp_path):
    placebo = generate_profiles(spark.sql("SELECT 1L AS customer_id")).first()
    matching_fields = {
        "merchant_country": placebo.common_country,
        "merchant_category": placebo.preferred_category,
    }
    transactions = [payment(1, **matching_fields), payment(2, customer_id=9)]
    tables = {
        "card_transactions": transactions,
        "ground_truth": truth("FRAUD", "LEGIT"),
    }
    data_dir = write_tables(
        tmp_path, customer_profiles=[PROFILE | {"avg_amount": 1.0}], **tables
    )
    expected = [("placebo", 0, 1, 0, 1, 1), ("stored", 1, 1, 0, 0, 1)]
    assert (
        collect_sorted_rows(profiles.placebo_profile_backtest(spark, data_dir))
        == expected
    )


def test_profile_rules_against_baseline_counts_each_outcome(spark, tmp_path):
    transactions = [
        payment(1, amount=4_000.0, card_present=False),
        payment(2),
        payment(3, amount=400.0),
        payment(4, velocity_24h=9),
        payment(5, customer_id=9),
    ]
    data_dir = write_tables(
        tmp_path, card_transactions=transactions, customer_profiles=[PROFILE]
    )
    assert collect_sorted_rows(
        experiment.profile_rules_against_baseline(spark, data_dir)
    ) == [(1, 1, 1, 1, 1)]


def test_extreme_amounts_are_averaged_and_overflowing_totals_are_null(spark, tmp_path):
    amounts_by_customer = {
        1: (1e17, 100.0),
        2: (5e16, 5e16),
        3: (1e300, 0.0),
        4: (-0.01, -0.02),
    }
    transactions = [
        payment(
            10 * customer_id + i, customer_id=customer_id, amount=amount, velocity_24h=9
        )
        for customer_id, amounts in amounts_by_customer.items()
        for i, amount in enumerate(amounts)
    ]
    data_dir = write_tables(tmp_path, card_transactions=transactions)
    means = dict(
        profiles.build_customer_profiles(spark, data_dir)
        .select("customer_id", "avg_amount")
        .collect()
    )
    assert means == pytest.approx({1: 5e16, 2: 5e16, 3: 5e299, 4: -0.02}, rel=1e-12)
    totals_df = casework.group_alerts_into_cases(spark, data_dir).select(
        "customer_id", "amount_cents"
    )
    assert collect_sorted_rows(totals_df) == [(1, None), (2, None), (3, None), (4, -3)]
