"""Point-in-time velocity: the count of events in an event's trailing 24 hours that had been received when it arrived.

The count depends on both arrival order and event time, which no window frame can express. For most customers a single
vectorised pass over their events is enough. A hot customer's events are split into small periods along both time axes,
and the count is the sum of three parts, each of which needs only one period or only the counts per pair of periods:

* the two event-time periods at the boundaries of the 24-hour window, counted event by event;
* the fully covered periods in between, for events in the same arrival period;
* the fully covered periods in between, for all earlier arrival periods.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnotnull, lit

from cardsift.functions.clock import MICROS_PER_HOUR, epoch_micros
from cardsift.operators.features import VELOCITY_HOURS
from cardsift.operators.rows import with_columns_evaluated_once
from cardsift.operators.timeline import TimeSlices, compute_time_slices

_VELOCITY_WINDOW_MICROS = VELOCITY_HOURS * MICROS_PER_HOUR


def compute_partial_velocities(
    events: DataFrame, arrival_slices: TimeSlices
) -> DataFrame:
    """Return ``customer_id``, ``auth_id`` and partial counts ``found``, which sum to each event's velocity on arrival.

    ``events`` must be deduplicated and have a customer. All events are counted, but only those marked ``is_new``
    produce output rows. ``arrival_slices`` partitions them by ``received_at``.
    """
    event_time_slices = compute_time_slices(events, "ts", hot=arrival_slices.hot)
    bucketed = with_columns_evaluated_once(
        events,
        micros=epoch_micros("ts"),
        period=event_time_slices.number("ts"),
        far_period=event_time_slices.number(f"(ts - INTERVAL {VELOCITY_HOURS} HOURS)"),
        arrival_period=arrival_slices.number("received_at"),
    )
    hot_events = bucketed.filter(isnotnull("period") & lit(bool(arrival_slices.hot)))
    new_hot_events = hot_events.filter("is_new")

    event_columns = ["customer_id", "auth_id", "received_at", "is_new AS asks"]
    time_range_exprs = [
        "0 AS part",
        "micros AS value",
        f"micros - {_VELOCITY_WINDOW_MICROS} AS low",
        "micros AS high",
    ]
    period_range_exprs = [
        "1 AS part",
        "period AS value",
        "least(far_period + 1, period) AS low",
        "period - 1 AS high",
    ]
    end_period_rows = bucketed.selectExpr(
        *event_columns, *time_range_exprs, "period AS piece", "1L AS weight"
    )
    start_period_rows = new_hot_events.filter("far_period < period").selectExpr(
        *event_columns, *time_range_exprs, "far_period AS piece", "0L AS weight"
    )
    inner_period_rows = hot_events.selectExpr(
        *event_columns, *period_range_exprs, "arrival_period AS piece", "1L AS weight"
    )
    event_level_counts = _sum_weights_in_range(
        end_period_rows.unionByName(start_period_rows).unionByName(inner_period_rows),
        group=["customer_id", "part", "piece"],
        order=["received_at", "auth_id"],
        keep=["customer_id", "auth_id"],
    )

    # Sort periods descending within an arrival period, so a bucket never counts buckets from its own arrival period.
    bucket_keys = ["customer_id", "period", "far_period", "arrival_period"]
    bucket_counts = hot_events.groupBy(bucket_keys).agg(
        expr("count(1) AS weight"), expr("max(is_new) AS asks")
    )
    prior_arrival_counts = _sum_weights_in_range(
        bucket_counts.selectExpr("*", *period_range_exprs),
        bucket_keys[:1],
        ["arrival_period", desc("period")],
        bucket_keys,
    )
    return event_level_counts.unionByName(
        new_hot_events.join(prior_arrival_counts, bucket_keys).select(
            event_level_counts.columns
        )
    )


def _sum_weights_in_range(
    df: DataFrame, group: Sequence[str], order: Sequence, keep: Sequence[str]
) -> DataFrame:
    """For each ``asks`` row, sum ``weight`` over its group's rows so far whose ``value`` is in its ``[low, high]``."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    numbered = df.withColumn("position", row_number).sortWithinPartitions(
        *group, *order
    )
    projected = numbered.select(
        *keep, "position", "asks", "weight", "value", "low", "high"
    )

    def compute_range_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches):
            position, _, weight, value, low, high = (
                column.to_numpy() for column in table.columns[len(keep) :]
            )
            end = np.arange(1, len(value) + 1)
            unique_values, ranks = np.unique(value, return_inverse=True)
            bounds = np.stack(
                [
                    np.searchsorted(unique_values, low, "left"),
                    np.searchsorted(unique_values, high, "right"),
                ]
            )
            below_low, up_to_high = _sum_weights_below(
                ranks, weight, end - position, end, bounds
            )
            result = table.select(list(keep)).append_column(
                "found", pa.array(up_to_high - below_low)
            )
            yield from result.filter(table["asks"]).to_batches()

    return projected.mapInArrow(
        compute_range_sums, projected.selectExpr(*keep, "weight AS found").schema
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch the input so that no group is split across tables."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = len(batch) - batch["position"][-1].as_py()
        if last_group_start > 0 or last_group_start == 0 and pending:
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending, batch = [], batch[last_group_start:]
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _sum_weights_below(
    ranks: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """For each query, sum the weights of rows ``start`` to ``end - 1`` whose rank is below the query's bound.

    Uses a wavelet matrix (Claude and Navarro, 2012), vectorised over all queries. From the most significant bit down,
    rows are stably partitioned by that bit and each query descends into the side that contains its bound.
    """
    total = np.zeros(bounds.shape, dtype=np.int64)
    for bit in reversed(range(int(ranks.max() + 1).bit_length())):
        is_zero_bit = (ranks >> bit) & 1 == 0
        zero_counts = np.concatenate([[0], np.cumsum(is_zero_bit)])
        zero_weights = np.concatenate([[0], np.cumsum(weights * is_zero_bit)])
        bound_bit_set = (bounds >> bit) & 1 == 1
        total += bound_bit_set * (zero_weights[end] - zero_weights[start])
        start, end = (
            np.where(
                bound_bit_set,
                zero_counts[-1] + index - zero_counts[index],
                zero_counts[index],
            )
            for index in (start, end)
        )
        permutation = np.argsort(~is_zero_bit, kind="stable")
        ranks = ranks[permutation]
        weights = weights[permutation]
    return total
