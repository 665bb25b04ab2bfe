"""Jobs that derive features from the raw authorization log. Duplicate events are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import features
from cardsift.operators.activity import compute_recent_activity, detect_velocity_spikes
from cardsift.operators.scoring import with_risk_score
from cardsift.sources.inputs import read_input, read_inputs
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import INPUT_SCHEMAS


def derive_velocity(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int | Sequence[int] = features.VELOCITY_HOURS,
) -> DataFrame:
    """Count the customer's events in the trailing ``hours`` of each authorization, including it and timestamp ties."""
    events = read_input(spark, data_dir, "auth_events").select(
        "auth_id", "customer_id", "ts"
    )
    return features.with_velocity(events, hours)


def build_activity_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours: int | Sequence[int] = (1, 24, 168),
) -> DataFrame:
    """Compute rolling attempts, spend and distinct devices per customer, and distinct customers per device.

    Returns one row per authorization and trailing window in ``hours``, and overwrites the ``activity_features`` table.
    Many small attempts within an hour suggest card testing, and many customers on one device suggest a device farm.
    """
    activity = compute_recent_activity(
        read_input(spark, data_dir, "auth_events"), hours
    )
    return Outputs(spark, output_dir).store("activity_features", activity)


def flag_velocity_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    burst_hours: int = 1,
    usual_hours: int = 168,
    factor: float = 20,
    min_attempts: int = 4,
) -> DataFrame:
    """Return authorizations in bursts that far exceed the customer's baseline rate, by default over the past week.

    A fixed daily velocity threshold would always flag corporate customers, yet flag card testers only after many
    attempts.
    """
    events = read_input(spark, data_dir, "auth_events").select(
        "auth_id", "customer_id", "ts"
    )
    return detect_velocity_spikes(
        events, burst_hours, usual_hours, factor, min_attempts
    )


def derive_device_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's last known device for each authorization, and whether the device changed."""
    events = read_input(spark, data_dir, "auth_events").select(
        "auth_id", "customer_id", "ts", "device_id"
    )
    return features.with_device_change(events).select(
        "auth_id", "customer_id", "previous_device", "device_changed"
    )


def derive_account_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account age in days at each authorization, from the opening date or else the customer's first event."""
    events, accounts = read_inputs(spark, data_dir, "auth_events", "customer_accounts")
    events_with_age = features.with_account_age(
        events.select("auth_id", "customer_id", "ts"), accounts
    )
    return events_with_age.select(
        "auth_id", "customer_id", "customer_age_days", "age_source"
    )


def score_raw_authorizations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the nine features from the raw log and score each authorization with the operational rules.

    The features are written to a ``card_transactions`` table, so the output directory can be used as the data
    directory of the scoring and classification jobs.
    """
    enriched_events = features.with_all_features(
        *read_inputs(spark, data_dir, "auth_events", "customer_accounts", "merchants")
    )
    transactions = enriched_events.withColumnRenamed(
        "auth_id", "transaction_id"
    ).select(*INPUT_SCHEMAS["card_transactions"])
    return with_risk_score(
        Outputs(spark, output_dir).store("card_transactions", transactions)
    ).selectExpr(
        "transaction_id AS auth_id",
        "velocity_24h",
        "device_changed",
        "customer_age_days",
        "risk_score",
        "rule_label",
    )
