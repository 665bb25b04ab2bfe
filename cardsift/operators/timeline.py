"""Skew-resistant running aggregates over the timeline of each customer or other key.

A window partitioned by customer sorts all of that customer's rows in one task. Instead, a hot customer's timeline is
split into slices with roughly equal row counts, so a one-minute burst is split as evenly as a year of steady traffic.
Each slice is pre-aggregated, and the cumulative aggregate of all earlier slices is prepended to it as a carry-in row.
The window function then runs per slice. Other customers have a single slice and need no pre-aggregation.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import IntegralType

from cardsift.functions.clock import epoch_micros
from cardsift.functions.literals import bisect_right_column
from cardsift.operators.rows import with_columns_evaluated_once
from cardsift.operators.skew import estimate_hot_keys, in_small_tasks

MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that applies the function ``fold`` to the SQL expression ``value``.

    ``fold`` must be able to merge its own partial results, as sum, min and max can. By default the frame covers all
    rows up to the current row's time, including ties. With ``before_row`` it covers only the strictly preceding rows,
    ordered by time and then ID.
    """

    fold: Callable[[str], Column]
    value: str
    before_row: bool = False


@dataclass(frozen=True)
class TimeSlices:
    """Slice boundaries for the ``hot`` values of ``key``. ``cuts`` holds sorted (value, epoch microseconds) pairs.

    The boundaries only affect partitioning, never results. Rows with the same key and timestamp always share a slice.
    The values come from the SQL expression ``code``: the key itself if it is an integer, otherwise its hash.
    """

    key: str
    code: str
    hot: Mapping[int, int]
    cuts: Sequence[tuple[int, int]]

    def number(self, time_column: str) -> Column:
        """Return the slice index, which increases with time for hot keys and is null for all other keys."""
        search_key = struct(
            expr(self.code).cast("bigint").alias("key"),
            epoch_micros(time_column).alias("micros"),
        )
        return when(
            _is_in(self.code, self.hot),
            bisect_right_column(search_key, self.cuts, "key bigint, micros bigint"),
        )


def compute_time_slices(
    events: DataFrame,
    time_column: str,
    key: str = "customer_id",
    hot: Mapping[int, int] | None = None,
) -> TimeSlices:
    """Compute slice boundaries from sample quantiles.

    Using about 2 * sqrt(n) slices for n rows keeps both the slices and the per-slice aggregates small.
    """
    key_sql = (
        key
        if isinstance(events.schema[key].dataType, IntegralType)
        else f"xxhash64({key})"
    )
    if hot is None:
        hot = estimate_hot_keys(events.dropna(subset=key), expr(key_sql))
    if not hot:
        return TimeSlices(key, key_sql, hot, [])
    hot_row_count = sum(hot.values())
    fraction = min(
        _SAMPLES_PER_SLICE
        * min(2 * math.sqrt(hot_row_count), MAX_SLICES)
        / hot_row_count,
        1.0,
    )
    sample_df = (
        events.filter(_is_in(key_sql, hot))
        .select(expr(key_sql), epoch_micros(time_column))
        .dropna()
        .sample(fraction, seed=1)
    )
    sorted_sample = sorted(zip(*sample_df.toArrow().to_pydict().values(), strict=True))
    step = min(_SAMPLES_PER_SLICE, math.isqrt(hot_row_count) // 2 + 1)
    return TimeSlices(key, key_sql, hot, sorted(set(sorted_sample[step::step])))


def with_slice_index(
    events: DataFrame, time_column: str, slices: TimeSlices
) -> DataFrame:
    """Add a ``slice`` column with each event's slice index."""
    if not slices.hot:
        return events.withColumn("slice", lit(None).cast("int"))
    return with_columns_evaluated_once(events, slice=slices.number(time_column))


def with_running_aggregates(
    events: DataFrame,
    time_column: str,
    id_column: str,
    slices: TimeSlices,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate. ``time_column`` must be non-null. Rows with a null key get nulls and skip the sort."""
    key = slices.key
    value_columns = {
        name: expr(aggregate.value) for name, aggregate in aggregates.items()
    }
    # The optimizer would infer the time filter only on the pre-aggregation branch; stating it lets both share one scan.
    non_null_df = events.filter(f"{key} IS NOT NULL AND {time_column} IS NOT NULL")
    sliced_df = with_slice_index(non_null_df, time_column, slices).withColumns(
        value_columns
    )

    agg_columns = {name: aggregate.fold(name) for name, aggregate in aggregates.items()}
    prior_slices_window = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        sliced_df.filter("slice IS NOT NULL")
        .groupBy(key, "slice")
        .agg(*(column.alias(name) for name, column in agg_columns.items()))
        .withColumns(
            {
                name: column.over(prior_slices_window)
                for name, column in agg_columns.items()
            }
        )
    )

    # Carry-in rows have a null timestamp, so they sort first.
    timeline = sliced_df.unionByName(carry_in_df, allowMissingColumns=True)
    aggregated_df = timeline.withColumns(
        _build_window_columns(key, time_column, id_column, aggregates)
    )
    null_key_df = events.filter(f"{key} IS NULL").drop(*aggregates)
    return (
        aggregated_df.filter(f"{time_column} IS NOT NULL")
        .drop("slice")
        .unionByName(null_key_df, allowMissingColumns=True)
    )


def with_deduplicated_running_aggregates(
    events: DataFrame,
    expand_rows: Callable[[DataFrame], DataFrame],
    time_column: str,
    id_column: str,
    slices: TimeSlices,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Deduplicate the events, apply ``expand_rows`` and add aggregates as ``with_running_aggregates`` does.

    ``expand_rows`` must preserve the ``slice`` column if present. Events with non-hot keys are shuffled only once:
    deduplication, expansion and sorting all run in the same stage.
    """
    key = slices.key
    is_hot = _is_in(slices.code, slices.hot)
    non_hot_df = events.filter(isnull(key) | ~is_hot).selectExpr(
        "*", f"if({key} IS NULL, hash({id_column}), 0) AS slice"
    )
    expanded_df = expand_rows(
        in_small_tasks(non_hot_df, [key, "slice"], events.count()).distinct()
    )
    values_df = expanded_df.withColumns(
        {name: expr(aggregate.value) for name, aggregate in aggregates.items()}
    )
    window_columns = {
        name: when(isnotnull(key), column)
        for name, column in _build_window_columns(
            key, time_column, id_column, aggregates
        ).items()
    }
    aggregated_df = values_df.withColumns(window_columns).drop("slice")
    if not slices.hot:
        return aggregated_df
    hot_df = expand_rows(events.filter(is_hot).distinct())
    return aggregated_df.unionByName(
        with_running_aggregates(hot_df, time_column, id_column, slices, **aggregates)
    )


def _build_window_columns(
    key: str,
    time_column: str,
    id_column: str,
    aggregates: Mapping[str, RunningAggregate],
) -> dict[str, Column]:
    slice_window = Window.partitionBy(key, "slice")
    inclusive_window = slice_window.orderBy(time_column).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = slice_window.orderBy(time_column, id_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return {
        name: aggregate.fold(name).over(
            preceding_window if aggregate.before_row else inclusive_window
        )
        for name, aggregate in aggregates.items()
    }


def _is_in(key_sql: str, values: Mapping[int, int]) -> Column:
    return (
        expr(f"{key_sql} IN ({', '.join(map(str, values))})") if values else lit(False)
    )
