"""Build customer profiles from transaction history and join them to transactions.

Profiles are derived from partial aggregates: counts and sums per customer, habit and value. These are mergeable, so
the same code supports full rebuilds, rolling windows and streaming, and a high-volume customer is reduced to a few
rows before the shuffle.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, isnotnull, lit, struct, when

from cardsift.functions.clock import timestamp_literal
from cardsift.functions.hashing import row_hash
from cardsift.functions.money import overflow_amount, cents, mean_amount
from cardsift.operators.skew import lookup_join
from cardsift.operators.timeline import (
    RunningAggregate,
    compute_time_slices,
    with_running_aggregates,
)
from cardsift.sources.schemas import PROFILE_FIELDS, TRANSACTION_SCHEMA

# Profile field -> the transaction column it is the mode of. The ``habit`` column holds an index into this mapping.
_HABIT_SOURCE_COLUMNS = {
    "common_country": "merchant_country",
    "preferred_category": "merchant_category",
    "usual_card_present": "card_present",
}
HISTORY_COLUMNS = (
    "transaction_id",
    "customer_id",
    "amount",
    "velocity_24h",
    *_HABIT_SOURCE_COLUMNS.values(),
)
_SUM_COLUMNS = (
    "n",
    "amounts",
    "amount_cents",
    "amount_beyond",
    "velocities",
    "velocity_total",
)


class MissingProfileError(LookupError):
    """Raised when a transaction's customer has no usable profile and the job is configured to require one."""


def get_profile_order_columns(
    profiles: DataFrame, order_by: Sequence[str] | None = None
) -> list[str]:
    """Return the ordering columns that determine the current profile, defaulting to ``profile_id`` if it exists."""
    if order_by is None:
        return ["profile_id"] if "profile_id" in profiles.columns else []
    return [order_by] if isinstance(order_by, str) else list(order_by)


def last_by(order_cols: Sequence[str], value: Column) -> Column:
    """Return the maximum ``value`` among the rows that sort last. Map-side aggregation keeps hot keys cheap."""
    return F.max(struct(struct(*order_cols, lit(0)), value.alias("value")))["value"]


def resolve_profiles(
    profiles: DataFrame, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return each customer's latest profile by ``order_by``, with an ``ambiguous`` flag.

    A profile is ambiguous if rows with different profile fields tie for latest; null equals null and NaN equals NaN.
    If ``get_profile_order_columns`` returns no columns, all of a customer's rows tie.
    """
    order_cols = get_profile_order_columns(profiles, order_by)
    content_hash = row_hash(*PROFILE_FIELDS)
    value_cols = [name for name in profiles.columns if name != "customer_id"]
    # Find the maximum and minimum content hash among the latest rows. Bitwise NOT reverses the sort order.
    latest = last_by(
        order_cols,
        struct(content_hash.alias("content"), struct(*value_cols).alias("fields")),
    )
    inverted_min_hash = last_by(order_cols, bitwise_not(content_hash))
    by_customer = profiles.filter("customer_id IS NOT NULL").groupBy("customer_id")
    return by_customer.agg(
        latest.alias("last"), inverted_min_hash.alias("rival")
    ).selectExpr("customer_id", "last.fields.*", "last.content != ~rival AS ambiguous")


def current_profiles(
    profiles: DataFrame, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return each customer's latest profile from ``resolve_profiles``, failing at execution time on ambiguous ones."""
    error_sql = "'Customer ' || customer_id || ' has different profiles and no order says which is current'"
    validated = resolve_profiles(profiles, order_by).filter(
        f"if(ambiguous, raise_error({error_sql}), true)"
    )
    return validated.drop("ambiguous")


def attach_profiles(
    transactions: DataFrame,
    profiles: DataFrame,
    on_missing: Literal["error", "keep", "drop"] = "error",
    order_by: Sequence[str] | None = None,
    traffic: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add the customer's current profile fields and ``has_profile`` to a batch or streaming DataFrame.

    ``on_missing`` controls transactions whose customer is null or has no profile: fail the job, keep them with null
    fields, or drop them. The join never fans out; see ``current_profiles`` for ``order_by``. The checks for missing and
    ambiguous profiles are part of the query plan, so they run lazily and need no extra pass. See ``lookup_join`` for
    ``traffic`` and ``distinct``.
    """
    if on_missing not in ("error", "keep", "drop"):
        raise ValueError(
            f"on_missing must be 'error', 'keep' or 'drop', not {on_missing!r}"
        )
    current = current_profiles(profiles, order_by).selectExpr(
        "customer_id", *PROFILE_FIELDS, "true AS has_profile"
    )
    base = transactions.drop(*PROFILE_FIELDS, "has_profile")
    enriched = lookup_join(
        base, current, ["customer_id"], "transaction_id", traffic, distinct
    )
    if on_missing == "keep":
        return enriched.withColumn("has_profile", isnotnull("has_profile"))
    if on_missing == "drop":
        return enriched.filter("has_profile")
    error_sql = "format_string('Customer %s of transaction %s has no profile', customer_id, transaction_id)"
    profile_check = expr(f"coalesce(has_profile, raise_error({error_sql}))")
    # Guard the fields too, or a downstream filter on them would turn this into an inner join and hide unmatched rows.
    guarded_fields = {name: when(profile_check, col(name)) for name in PROFILE_FIELDS}
    return enriched.filter(profile_check).withColumns(
        guarded_fields | {"has_profile": lit(True)}
    )


def deduplicate_and_attach_profiles(
    transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Deduplicate transactions and join current profiles. This is the input to all three classifier versions."""
    return attach_profiles(
        transactions.select(*TRANSACTION_SCHEMA), profiles, "keep", distinct=True
    )


def attach_profiles_as_of(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """As-of join each distinct transaction to the ``profile_id`` and profile fields in effect at its ``ts``.

    Profile updates are unioned into the customer's timeline and forward-filled, which avoids joining each transaction
    to every version of its customer's profile.
    """
    profile_sql = (
        f"struct(updated_at, profile_id, {', '.join(PROFILE_FIELDS)}) AS profile"
    )
    updates = profiles.selectExpr("customer_id", "updated_at AS ts", profile_sql)
    timeline = transactions.distinct().unionByName(updates, allowMissingColumns=True)
    slices = compute_time_slices(
        transactions.unionByName(updates, allowMissingColumns=True), "ts"
    )
    filled = with_running_aggregates(
        timeline,
        "ts",
        "transaction_id",
        slices,
        profile=RunningAggregate(F.max, "profile"),
    )
    return (
        filled.filter("transaction_id IS NOT NULL")
        .select(*transactions.columns, "profile.*")
        .drop("updated_at")
    )


def attach_trailing_profiles(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Add ``history_size`` and a profile of the customer's previous ``days`` days to each distinct transaction.

    Daily aggregates are range-joined to the customer's active days in blocks of ``days`` days. Each aggregate matches
    at most two blocks and ``days`` days, regardless of the length or volume of the history.
    """
    dated = transactions.withColumn("day", expr("unix_date(to_date(ts))"))
    deduplicated = dated.distinct()
    valid = deduplicated.filter("customer_id IS NOT NULL AND day IS NOT NULL")
    active_days = valid.selectExpr(
        "customer_id", "day", f"floor(day / {days}) AS block"
    ).distinct()
    blocks_sql = f"explode(sequence(floor((past_day + 1) / {days}), floor((past_day + {days}) / {days})))"
    daily = aggregate_habits(
        valid.withColumnRenamed("day", "past_day"), ["customer_id", "past_day"]
    )
    in_window = (
        daily.withColumn("block", expr(blocks_sql))
        .join(active_days, ["customer_id", "block"])
        .filter(f"day - past_day BETWEEN 1 AND {days}")
    )
    keys = ["customer_id", "block", "day"]
    rolling = build_profiles_from_aggregates(
        merge_habit_aggregates(in_window, keys), keys
    ).drop("block", "last_seen_at")
    enriched = lookup_join(
        valid, rolling, ["customer_id", "day"], "transaction_id", dated
    )
    return enriched.unionByName(
        deduplicated.filter("customer_id IS NULL"), allowMissingColumns=True
    ).fillna({"history_size": 0})


def learn_profiles(transactions: DataFrame, before: object = None) -> DataFrame:
    """Build one profile per customer from their distinct transactions, optionally limited to ``ts < before``."""
    history = transactions.filter("customer_id IS NOT NULL")
    if before is not None:
        history = history.filter(col("ts") < timestamp_literal(before))
    return build_profiles_from_aggregates(
        aggregate_habits(history.select(*HISTORY_COLUMNS).distinct())
    ).drop("last_seen_at")


def aggregate_habits(
    transactions: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Compute partial aggregates per key, ``habit`` and ``value``, for habits whose source column is present.

    Every row is counted, so the input must already be deduplicated.
    """
    columns = transactions.columns
    habits = [
        f"{index}, string({name})"
        for index, name in enumerate(_HABIT_SOURCE_COLUMNS.values())
        if name in columns
    ]
    observations = transactions.withColumns(
        {"amount_cents": cents(), "amount_beyond": overflow_amount()}
    ).selectExpr(
        *keys,
        f"stack({len(habits)}, {', '.join(habits)}) AS (habit, value)",
        "1L AS n",
        "bigint(amount_cents IS NOT NULL) AS amounts",
        "amount_cents",
        "amount_beyond",
        "bigint(velocity_24h IS NOT NULL) AS velocities",
        "double(velocity_24h) AS velocity_total",
        f"{'ts' if 'ts' in columns else 'CAST(NULL AS TIMESTAMP_NTZ)'} AS last_seen_at",
    )
    return merge_habit_aggregates(observations, keys)


def merge_habit_aggregates(
    aggregates: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Merge partial aggregates with the same key, habit and value."""
    sums = [expr(f"sum({name}) AS {name}") for name in _SUM_COLUMNS]
    return aggregates.groupBy(*keys, "habit", "value").agg(
        *sums, expr("max(last_seen_at) AS last_seen_at")
    )


def build_profiles_from_aggregates(
    aggregates: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Compute the profile fields, ``history_size`` and ``last_seen_at`` per key. Tied modes use the smallest value."""
    # Each habit's aggregates count every transaction exactly once, so take the totals from the first habit only.
    totals = [
        expr(f"sum({name}) FILTER (WHERE habit = 0) AS {name}") for name in _SUM_COLUMNS
    ]
    modes = [
        expr(
            f"min(struct(-n, value)) FILTER (WHERE habit = {index} AND value IS NOT NULL).value AS {field}"
        )
        for index, field in enumerate(_HABIT_SOURCE_COLUMNS)
    ]
    summary = aggregates.groupBy(*keys).agg(
        *totals, *modes, expr("max(last_seen_at) AS last_seen_at")
    )
    return summary.withColumn(
        "avg_amount", mean_amount("amount_cents", "amounts", "amount_beyond")
    ).selectExpr(
        *keys,
        "avg_amount",
        "common_country",
        "preferred_category",
        "try_divide(velocity_total, velocities) AS avg_velocity",
        "boolean(usual_card_present) AS usual_card_present",
        "n AS history_size",
        "last_seen_at",
    )
