"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc`` and the ``unix_*`` functions use the session time zone, which shifts or merges hours around
daylight-saving transitions. These functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_literal(value: object) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal from a date, a datetime or an ISO string."""
    return lit(str(value)).cast("timestamp_ntz")


def hour_start(timestamp: str) -> Column:
    """Truncate the timestamp to the hour."""
    return expr(
        f"CAST(to_date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )


def month_start(timestamp: str) -> Column:
    """Return the first day of the calendar month as a date."""
    return expr(f"trunc(to_date({timestamp}), 'month')")


def epoch_micros(timestamp: str) -> Column:
    """Convert the timestamp to microseconds since the Unix epoch."""
    return expr(
        f"CAST(CAST({timestamp} - {EPOCH} AS DECIMAL(18, 6)) * {MICROS_PER_SECOND} AS BIGINT)"
    )


def period_index(timestamp: str, seconds: int) -> Column:
    """Return the index of the tumbling window of length ``seconds`` that contains the timestamp."""
    return expr(
        f"CAST({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT) DIV {seconds}"
    )


def timestamp_sql_from_micros(micros: int) -> str:
    """Build a constant SQL timestamp expression from microseconds since the Unix epoch."""
    return f"{EPOCH} + {micros}L * INTERVAL 1 MICROSECOND"
