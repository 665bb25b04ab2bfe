"""Live features for the stream of raw authorizations.

A keyed state store would route all of a customer's events through one task and hold a full day of them in one value.
State is kept in two tables instead, and each batch is processed with skew-aware operators that split hot keys.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, isnotnull, lit

from cardsift.functions.clock import MICROS_PER_HOUR, epoch_micros
from cardsift.operators.arrivals import compute_partial_velocities
from cardsift.operators.features import (
    VELOCITY_HOURS,
    device_change_columns,
    last_known_device,
)
from cardsift.operators.rows import build_range_filter, get_latest_records
from cardsift.operators.skew import lookup_join
from cardsift.operators.timeline import compute_time_slices, with_running_aggregates
from cardsift.session import run_concurrently
from cardsift.sources.inputs import read_feed, stream_input
from cardsift.sources.outputs import Outputs
from cardsift.sources.scratch import materialize
from cardsift.streaming.memory import RecentRowsState
from cardsift.streaming.runner import AVAILABLE_NOW, Pace, run_stream, store_batch

log = logging.getLogger(__name__)

LATE_AFTER_HOURS = 24

# State retention period, measured back from the latest arrival. Older events cannot affect any future event.
_HORIZON_MICROS = (LATE_AFTER_HOURS + VELOCITY_HOURS) * MICROS_PER_HOUR
_EXCLUSION_REASON = f"""CASE WHEN customer_id IS NULL THEN 'no_customer'
                          WHEN received_at > ts + INTERVAL {LATE_AFTER_HOURS} HOURS THEN 'late' END"""
_EVENT_COLUMNS = ["customer_id", "auth_id", "received_at", "ts"]
_DEVICE_STATE_COLUMNS = ["customer_id", "auth_id", "received_at", "device_id"]


def stream_live_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write each authorization's velocity and device change flag, as of its arrival time, to ``live_features``.

    Events that have no customer or are over a day late are quarantined in ``set_aside_events`` and affect no features.
    Arrival order is defined by ``received_at``. If a file arrives out of order, the affected customers are recomputed
    from the source feed, which is slow but gives the same result as in-order delivery.
    """
    outputs = Outputs(spark, output_dir)
    tables = _LiveTables(outputs, partial(read_feed, spark, data_dir, "auth_events"))
    stream_df = stream_input(spark, data_dir, "auth_events", pace.files_per_batch)
    run_stream(
        stream_df, outputs.path("_checkpoints/live_features"), tables.add_batch, pace
    )
    return tables.features.read()


def compute_arrival_features(
    arrivals_df: DataFrame, recent_df: DataFrame | None, devices_df: DataFrame | None
) -> DataFrame:
    """Compute features for new, deduplicated events from recent events and each customer's last known device."""
    new_df = arrivals_df.withColumn("is_new", lit(True))
    customers_df = arrivals_df.select("customer_id").distinct()

    def union_with_state(columns: list[str], state_df: DataFrame | None) -> DataFrame:
        rows = new_df.select(*columns, "is_new")
        if state_df is None:
            return rows
        return rows.unionByName(
            _filter_by_customers(customers_df, state_df, True).withColumn(
                "is_new", lit(False)
            )
        )

    events_df = union_with_state(_EVENT_COLUMNS, recent_df)
    device_events_df = union_with_state(_DEVICE_STATE_COLUMNS, devices_df)
    time_slices = compute_time_slices(events_df, "received_at")
    last_device_df = with_running_aggregates(
        device_events_df,
        "received_at",
        "auth_id",
        time_slices,
        last_device=last_known_device("received_at"),
    )
    device_changes_df = last_device_df.filter("is_new").withColumns(
        device_change_columns()
    )
    return (
        compute_partial_velocities(events_df, time_slices)
        .unionByName(
            device_changes_df.select("auth_id", "customer_id", "device_changed"),
            allowMissingColumns=True,
        )
        .groupBy("auth_id", "customer_id")
        .agg(
            expr("sum(found) AS velocity_24h"),
            expr("max(device_changed) AS device_changed"),
        )
    )


class _LiveTables:
    """Output and state tables for the live features job."""

    def __init__(self, outputs: Outputs, read_events: Callable[[], DataFrame]):
        self.features = outputs.keyed_table("live_features", "auth_id")
        self.set_aside = outputs.keyed_table("set_aside_events", "auth_id")
        self.recent = RecentRowsState(
            outputs.table("recent_events", sort_by="customer_id"), _HORIZON_MICROS
        )
        self.devices = outputs.keyed_table(
            "last_devices", "customer_id", sort_by="customer_id"
        )
        self._read_feed = read_events

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch. Features commit before state and recent events last, so a replay sees the same new events."""
        arrivals_df, recent_df, devices_df = (
            _filter_accepted_events(batch_df).distinct(),
            None,
            None,
        )
        if self.recent.table.exists:
            customer_filter = build_range_filter(batch_df, "customer_id")
            recent_df, devices_df = self.recent.read(customer_filter).drop(
                "micros"
            ), self.devices.read(customer_filter)
            arrivals_df = arrivals_df.join(recent_df, "auth_id", "left_anti")
        arrivals_df = materialize(arrivals_df)

        min_arrival, max_arrival = arrivals_df.select(
            F.min(_arrival_order()), F.max(_arrival_order())
        ).first()
        prev_high_water_mark = self.recent.table.notes.get("reached")
        high_water_mark = max(
            filter(None, (prev_high_water_mark, max_arrival)), default=None
        )
        if min_arrival and prev_high_water_mark and min_arrival <= prev_high_water_mark:
            log.warning(
                "Events came out of order: their customers are worked out again from the feed"
            )
            affected_customers_df = materialize(
                arrivals_df.filter(
                    _arrival_order() <= _arrival_literal(prev_high_water_mark)
                )
                .select("customer_id")
                .distinct()
            )
            filter_affected = partial(_filter_by_customers, affected_customers_df)
            feed_df = self._read_feed().filter(
                build_range_filter(affected_customers_df, "customer_id")
            )
            history_df = filter_affected(
                _filter_accepted_events(feed_df).filter(
                    _arrival_order() <= _arrival_literal(high_water_mark)
                ),
                True,
            ).distinct()
            arrivals_df = materialize(
                filter_affected(arrivals_df, False).unionByName(history_df)
            )
            state_inserts_df = arrivals_df.join(recent_df, "auth_id", "left_anti")
            recent_df, devices_df = filter_affected(recent_df, False), filter_affected(
                devices_df, False
            )
        else:
            state_inserts_df = arrivals_df

        quarantined_df = (
            batch_df.withColumn("reason", expr(_EXCLUSION_REASON))
            .filter("reason IS NOT NULL")
            .distinct()
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: store_batch(
                self.features,
                compute_arrival_features(arrivals_df, recent_df, devices_df),
                batch_id,
            ),
            partial(store_batch, self.set_aside, quarantined_df, batch_id),
        )
        device_events_df = arrivals_df.filter("device_id != ''").select(
            _DEVICE_STATE_COLUMNS
        )
        store_batch(
            self.devices,
            get_latest_records(
                device_events_df, ["customer_id"], "received_at", "auth_id"
            ),
            batch_id,
        )
        events_df = state_inserts_df.select(
            *_EVENT_COLUMNS, epoch_micros("ts").alias("micros")
        )
        self.recent.add(
            events_df,
            batch_id,
            high_water_mark and high_water_mark[0] - _HORIZON_MICROS,
            reached=high_water_mark,
        )


def _filter_accepted_events(events_df: DataFrame) -> DataFrame:
    return events_df.filter(f"{_EXCLUSION_REASON} IS NULL").select(
        *_EVENT_COLUMNS, "device_id"
    )


def _arrival_order() -> Column:
    """Return the sort key for arrival order: ``received_at``, with ``auth_id`` as the tiebreaker."""
    return array(epoch_micros("received_at"), "auth_id")


def _arrival_literal(arrival_key: list[int]) -> Column:
    return lit(arrival_key).cast("array<bigint>")


def _filter_by_customers(
    customers: DataFrame, rows: DataFrame, listed: bool
) -> DataFrame:
    """Keep rows whose customer is in ``customers``, or is not if ``listed`` is false. Customers must be distinct."""
    flagged_df = lookup_join(
        rows, customers.withColumn("listed", lit(True)), ["customer_id"], "auth_id"
    )
    return flagged_df.filter(isnotnull("listed") == listed).drop("listed")
