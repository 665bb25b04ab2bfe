"""Jobs that prioritise alerts and customers for fraud analysts. Duplicate transactions are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.functions.clock import timestamp_literal
from cardsift.operators import casework, networks, precedents
from cardsift.operators.profiles import attach_profiles
from cardsift.operators.scoring import (
    get_rule_alerts,
    with_behavioral_score,
    with_risk_score,
)
from cardsift.operators.timeline import compute_time_slices
from cardsift.session import run_concurrently
from cardsift.sources.inputs import read_input, read_inputs
from cardsift.sources.scratch import materialize


def daily_review_queue(
    spark: SparkSession, data_dir: str, *, per_day: int = 20
) -> DataFrame:
    """Return each day's highest-risk operational alerts for review, with at most one per customer."""
    return casework.build_review_queue(
        get_rule_alerts(read_input(spark, data_dir, "card_transactions")), per_day
    )


def group_alerts_into_cases(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 60
) -> DataFrame:
    """Sessionize each customer's alerts into cases, starting a new case after a gap longer than ``gap_minutes``."""
    return casework.sessionize_alerts(
        get_rule_alerts(read_input(spark, data_dir, "card_transactions")), gap_minutes
    )


def retrieve_precedents(
    spark: SparkSession,
    data_dir: str,
    *,
    alerts_from: str = "2025-03-01",
    per_alert: int = 5
) -> DataFrame:
    """Find each new alert's nearest neighbours among labelled past transactions, for use by an analyst or in a prompt.

    Alerts are transactions at or after ``alerts_from`` that the operational rules flag. Precedents occurred and were
    labelled before that cutoff, which prevents data leakage. The search is exact, and ``rank`` 1 is the nearest.
    """
    transactions, truth = read_inputs(
        spark, data_dir, "card_transactions", "ground_truth"
    )
    is_new = col("ts") >= timestamp_literal(alerts_from)
    was_labelled = col("labeled_at") < timestamp_literal(alerts_from)
    labelled_history = precedents.with_precedent_labels(
        transactions.filter(~is_new), truth.filter(was_labelled)
    )
    return precedents.find_nearest_precedents(
        get_rule_alerts(transactions.filter(is_new)), labelled_history, per_alert
    )


def customer_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often and how persistently each customer deviates from their profile.

    A long streak of flagged transactions suggests an account takeover or a stale profile.
    """
    transactions, profiles = read_inputs(
        spark, data_dir, "card_transactions", "customer_profiles"
    )
    scored = with_behavioral_score(attach_profiles(transactions, profiles, "keep"))
    return casework.summarize_customers(scored, compute_time_slices(transactions, "ts"))


def stratified_evaluation_sample(
    spark: SparkSession, data_dir: str, *, per_band: int = 100, seed: int = 42
) -> DataFrame:
    """Draw a deterministic, weighted sample stratified by risk band, for a paid model trial or an audit on a budget."""
    return casework.stratified_sample(
        with_risk_score(read_input(spark, data_dir, "card_transactions")),
        per_band,
        seed,
    )


def device_sharing_rings(
    spark: SparkSession, data_dir: str, *, max_device_customers: int = 10
) -> DataFrame:
    """Group customers into rings (connected components of the shared-device graph) and count confirmed fraud per ring.

    Devices with more than ``max_device_customers`` customers are treated as public terminals and excluded.
    """
    return networks.find_fraud_rings(
        *_shared_devices_and_risk(spark, data_dir, max_device_customers)
    )


def spread_fraud_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    max_device_customers: int = 10,
    steps: int = 10
) -> DataFrame:
    """Propagate confirmed fraud over the shared-device graph to give each linked customer a network risk in [0, 1]."""
    return networks.propagate_risk(
        *_shared_devices_and_risk(spark, data_dir, max_device_customers), steps
    )


def _shared_devices_and_risk(
    spark: SparkSession, data_dir: str, max_device_customers: int
) -> list[DataFrame]:
    events, transactions, truth = read_inputs(
        spark, data_dir, "auth_events", "card_transactions", "ground_truth"
    )
    return run_concurrently(
        spark,
        lambda: materialize(networks.find_shared_devices(events, max_device_customers)),
        lambda: materialize(networks.compute_confirmed_risk(transactions, truth)),
    )
