"""Rolling-window features of customer and device activity leading up to each authorization."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from cardsift.functions.money import cents, try_cast_cents
from cardsift.operators.features import with_velocity
from cardsift.operators.spans import (
    normalize_window_hours,
    presence_deltas,
    rolling_sum,
    with_expiries,
)
from cardsift.operators.timeline import (
    RunningAggregate,
    compute_time_slices,
    with_running_aggregates,
)
from cardsift.session import run_concurrently
from cardsift.sources.scratch import materialize

_METRIC_COLUMNS = ("attempts", "amount_cents", "customer_devices", "device_customers")


def compute_recent_activity(events: DataFrame, hours: int | Sequence[int]) -> DataFrame:
    """Return one row per distinct event and ``span_hours``, with metrics for the trailing window ending at its ``ts``.

    ``attempts``, ``amount_cents`` (finite amounts only) and ``customer_devices`` (distinct devices) aggregate the
    customer's events and are null without a customer. ``device_customers`` counts distinct customers on the event's
    device and is null if the device is null or empty. All metrics are exact. Any number of windows takes one sort by
    customer and one by device, with hot keys such as corporate customers or public terminals split into time slices.
    """
    spark = events.sparkSession
    window_hours = normalize_window_hours(hours)
    cleaned = events.selectExpr(
        "auth_id", "customer_id", "nullif(device_id, '') AS device_id", "ts", "amount"
    )
    pair_keys = ["customer_id", "device_id"]
    deduplicated, deltas = run_concurrently(
        spark,
        lambda: materialize(cleaned.distinct()),
        lambda: materialize(
            presence_deltas(cleaned.dropna(subset=pair_keys), pair_keys, window_hours)
        ),
    )

    def aggregate_by_key(
        key: str,
        df: DataFrame,
        distinct_metric: str,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        distinct_counts = {
            f"{distinct_metric}_{span}": RunningAggregate(
                F.sum, f"coalesce(present_{span}, 0)"
            )
            for span in window_hours
        }
        key_deltas = deltas.select(
            key, "ts", *(f"present_{span}" for span in window_hours)
        )
        timeline = df.unionByName(key_deltas, allowMissingColumns=True)
        aggregated = with_running_aggregates(
            timeline,
            "ts",
            "auth_id",
            compute_time_slices(timeline, "ts", key),
            **aggregates,
            **distinct_counts,
        )
        return aggregated.filter("auth_id IS NOT NULL").select(
            "auth_id", *aggregates, *distinct_counts
        )

    payments = deduplicated.select(
        "auth_id", "customer_id", "ts", zeroifnull(cents()).alias("cents")
    )
    payments = with_expiries(payments, window_hours, ["customer_id", "cents"])
    metric_exprs = {"attempts": "1L", "amount_cents": "cents"}
    rolling_sums = {
        f"{name}_{span}": rolling_sum(span, expr)
        for name, expr in metric_exprs.items()
        for span in window_hours
    }
    by_customer, by_device = run_concurrently(
        spark,
        partial(
            aggregate_by_key, "customer_id", payments, "customer_devices", rolling_sums
        ),
        partial(
            aggregate_by_key,
            "device_id",
            deduplicated.select("auth_id", "device_id", "ts"),
            "device_customers",
            {},
        ),
    )
    stack_args = ", ".join(
        ", ".join([str(span), *(f"{name}_{span}" for name in _METRIC_COLUMNS)])
        for span in window_hours
    )
    stack_expr = f"stack({len(window_hours)}, {stack_args}) AS (span_hours, {', '.join(_METRIC_COLUMNS)})"
    features = by_customer.join(by_device, "auth_id").selectExpr("auth_id", stack_expr)
    return features.withColumn("amount_cents", try_cast_cents("amount_cents"))


def detect_velocity_spikes(
    events: DataFrame,
    burst_hours: int,
    baseline_hours: int,
    factor: float,
    min_events: int,
) -> DataFrame:
    """Return distinct events where customer velocity is at least ``factor`` times the baseline, with both velocities.

    At least ``min_events`` must fall within ``burst_hours``. That count is compared with the count ``expected`` from
    the rest of ``baseline_hours``, using add-one smoothing so that dormant customers have a nonzero rate.
    """
    if burst_hours >= baseline_hours:
        raise ValueError("burst_hours must be fewer than usual_hours")
    velocities = with_velocity(events, [burst_hours, baseline_hours])
    burst_count = col(f"velocity_{burst_hours}h")
    baseline_count = col(f"velocity_{baseline_hours}h")
    expected = (
        (baseline_count - burst_count + 1)
        * burst_hours
        / (baseline_hours - burst_hours)
    )
    return velocities.withColumn("expected", expected).filter(
        (burst_count >= min_events) & (burst_count >= factor * col("expected"))
    )
