"""Rolling sums and distinct counts over several trailing time windows, computed as running totals on one timeline.

A sliding window frame would rescan the whole window for every event. Instead, each event adds its value when it occurs,
and one expiry row per window subtracts it when the event leaves that window. The ``leaves`` column holds the window
length in hours on expiry rows, and 0 on the event itself. Both window bounds are inclusive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lag, lead, lit

from cardsift.functions.clock import period_index
from cardsift.operators.timeline import RunningAggregate

_EXPIRY_INTERVAL = "make_dt_interval(0, leaves) + INTERVAL 1 MICROSECOND"


def normalize_window_hours(hours: int | Sequence[int]) -> list[int]:
    """Validate one or more window lengths and return them as a sorted, deduplicated list."""
    lengths = sorted({hours} if isinstance(hours, int) else set(hours))
    if not lengths or not all(
        isinstance(length, int) and length > 0 for length in lengths
    ):
        raise ValueError(
            f"Expected one or more positive whole numbers of hours, not {hours!r}"
        )
    return lengths


def with_expiries(
    events: DataFrame, hours: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Add an expiry row per event and window, with the expiry time as ``ts``. Expiry rows retain only the ``keys``."""
    select_exprs = (
        f"`{name}`" if name in keys else f"if(leaves = 0, `{name}`, NULL) AS `{name}`"
        for name in events.columns
        if name != "ts"
    )
    exploded_df = events.withColumn("leaves", explode(lit([0, *hours])))
    return exploded_df.selectExpr(
        *select_exprs, f"if(leaves = 0, ts, ts + {_EXPIRY_INTERVAL}) AS ts", "leaves"
    )


def rolling_sum(window_hours: int, value_sql: str) -> RunningAggregate:
    """Build an aggregate that sums ``value_sql`` over a trailing window, for use on the output of ``with_expiries``."""
    return RunningAggregate(
        F.sum,
        f"CASE leaves WHEN 0 THEN {value_sql} WHEN {window_hours} THEN -{value_sql} END",
    )


def presence_deltas(
    events: DataFrame, pair_columns: Sequence[str], hours: Sequence[int]
) -> DataFrame:
    """Return the times at which each pair of values, such as a customer and a device, enters and leaves each window.

    Each row has the ``pair_columns``, a ``ts`` and a ``present_<hours>`` delta of 1, -1 or 0 per window. A running sum
    of the deltas, partitioned by one column of the pair, gives an exact distinct count of the other.

    Events are bucketed into periods as long as the shortest window, so a pair stays present between its first and last
    event in a period. Only those two timestamps are kept, before any shuffle, which limits even the hottest pair to one
    row per period.
    """
    per_period = events.groupBy(*pair_columns, period_index("ts", 3_600 * min(hours)))
    intervals = per_period.agg(
        F.expr("min(ts) AS arrived"), F.expr("max(ts) AS departed")
    )
    pair_window = Window.partitionBy(*pair_columns).orderBy("arrived")
    adjacent_times = {
        "previous": lag("departed").over(pair_window),
        "following": lead("arrived").over(pair_window),
    }
    delta_exprs = {
        f"present_{window_hours}": f"""CASE leaves
            WHEN 0 THEN if(arrived <= previous + INTERVAL {window_hours} HOURS, 0, 1)
            WHEN {window_hours} THEN if(following <= departed + INTERVAL {window_hours} HOURS, 0, -1) ELSE 0 END"""
        for window_hours in hours
    }
    exploded_df = intervals.withColumns(adjacent_times).withColumn(
        "leaves", explode(lit([0, *hours]))
    )
    timestamp_sql = f"if(leaves = 0, arrived, departed + {_EXPIRY_INTERVAL}) AS ts"
    deltas = exploded_df.selectExpr(
        *pair_columns,
        timestamp_sql,
        *(f"{expr} AS {name}" for name, expr in delta_exprs.items()),
    )
    return deltas.filter(" OR ".join(f"{name} != 0" for name in delta_exprs))
