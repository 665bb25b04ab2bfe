"""Derive velocity, device change and account age features from a raw authorization log.

Each transform returns the deduplicated events with their input columns and the derived ones.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cardsift.operators.skew import lookup_join
from cardsift.operators.spans import normalize_window_hours, rolling_sum, with_expiries
from cardsift.operators.timeline import (
    RunningAggregate,
    compute_time_slices,
    with_running_aggregates,
    with_deduplicated_running_aggregates,
)

VELOCITY_HOURS = 24


def last_known_device(time_col: str) -> RunningAggregate:
    """Build the ``last_device`` aggregate for ``device_change_columns``: the latest preceding event with a device."""
    return RunningAggregate(
        F.max,
        f"if(device_id != '', struct({time_col}, auth_id, device_id), NULL)",
        before_row=True,
    )


def device_change_columns() -> dict[str, Column]:
    """Return ``previous_device`` and the non-null ``device_changed``. A null or empty device is treated as unknown."""
    return {
        "previous_device": col("last_device.device_id"),
        "device_changed": expr(
            "coalesce(nullif(device_id, '') != last_device.device_id, false)"
        ),
    }


def _with_velocity_and_aggregates(
    events: DataFrame, hours: Sequence[int], **extra_aggregates: RunningAggregate
) -> DataFrame:
    add_expiries = partial(
        with_expiries, hours=hours, keys=("auth_id", "customer_id", "slice")
    )
    velocities = {f"velocity_{window}h": rolling_sum(window, "1L") for window in hours}
    slices = compute_time_slices(add_expiries(events), "ts")
    aggregated = with_deduplicated_running_aggregates(
        events, add_expiries, "ts", "auth_id", slices, **velocities, **extra_aggregates
    )
    return aggregated.filter("leaves = 0").drop("leaves")


def with_velocity(
    events: DataFrame, hours: int | Sequence[int] = VELOCITY_HOURS
) -> DataFrame:
    """Add ``velocity_<hours>h``: the customer's event count in the trailing window ending at ``ts``, bounds inclusive.

    All window sizes share one shuffle and one sort.
    """
    window_hours = normalize_window_hours(hours)
    velocity_cols = [f"velocity_{window}h" for window in window_hours]
    base_events = events.drop(*velocity_cols)
    return _with_velocity_and_aggregates(base_events, window_hours).select(
        *base_events.columns, *velocity_cols
    )


def with_device_change(events: DataFrame) -> DataFrame:
    """Add ``previous_device`` (the customer's last known device by ``ts`` and ``auth_id``) and ``device_changed``."""
    slices = compute_time_slices(events, "ts")
    aggregated = with_running_aggregates(
        events.distinct(), "ts", "auth_id", slices, last_device=last_known_device("ts")
    )
    return aggregated.withColumns(device_change_columns()).select(
        *events.columns, "previous_device", "device_changed"
    )


def with_account_age(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``customer_age_days`` and ``age_source`` from ``accounts``, falling back to the customer's first event."""
    return _attach_account_age(events.distinct(), events, accounts)


def with_all_features(
    events: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Add the rest of the nine features used by the rules and prompts. Velocity and device change share one sort."""
    aggregated = _with_velocity_and_aggregates(
        events, [VELOCITY_HOURS], last_device=last_known_device("ts")
    )
    enriched = aggregated.withColumns(device_change_columns()).drop("last_device")
    merchant_features = merchants.select(
        "merchant_id", "merchant_risk", "merchant_category", "merchant_country"
    )
    return lookup_join(
        _attach_account_age(enriched, events, accounts),
        merchant_features,
        ["merchant_id"],
        "auth_id",
        events,
    )


def _attach_account_age(
    df: DataFrame, events: DataFrame, accounts: DataFrame
) -> DataFrame:
    event_dates = events.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id", "to_date(ts) AS seen_on"
    )
    start_dates = (
        accounts.unionByName(event_dates, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            expr("coalesce(min(opened_on), min(seen_on)) AS started_on"),
            expr("if(min(opened_on) IS NULL, 'first_seen', 'register') AS age_source"),
        )
    )
    joined = lookup_join(df, start_dates, ["customer_id"], "auth_id", events)
    return joined.withColumn(
        "customer_age_days", expr("bigint(datediff(to_date(ts), started_on))")
    ).drop("started_on")
