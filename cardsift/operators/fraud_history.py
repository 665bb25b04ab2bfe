"""Compute point-in-time fraud history: the confirmed fraud that was known when each payment was made.

Each label and review becomes a delta that increments or decrements the labelled and fraudulent transaction counts of a
customer and a merchant. Deltas and payments are unioned into one timeline, and a running sum gives the history. This
avoids a self-join of the payments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cardsift.operators.skew import lookup_join
from cardsift.operators.timeline import (
    RunningAggregate,
    compute_time_slices,
    with_running_aggregates,
)
from cardsift.sources.scratch import materialize

_COUNT_COLUMNS = ("labelled", "frauds")
_ENTITY_TYPES = ("customer", "merchant")


def compute_point_in_time_history(
    transactions: DataFrame, truth: DataFrame, reviews: DataFrame
) -> DataFrame:
    """For each distinct transaction, count the other labelled and FRAUD transactions of its customer and merchant.

    Only labels and reviews dated strictly before its ``ts`` are used. Counts are null for a null customer or merchant.
    """
    payments = materialize(
        transactions.select(
            "transaction_id", "customer_id", "merchant_id", "ts"
        ).distinct()
    )
    joined = lookup_join(
        _compute_label_deltas(truth, reviews),
        payments,
        ["transaction_id"],
        "known_from",
        reviews,
    )
    deltas = materialize(joined.filter("ts IS NOT NULL"))

    timeline = payments.withColumn("is_payment", lit(True)).unionByName(
        deltas.drop("ts").withColumnRenamed("known_from", "ts"),
        allowMissingColumns=True,
    )
    for entity in _ENTITY_TYPES:
        running_sums = {
            f"{entity}_{name}": RunningAggregate(F.sum, f"coalesce({name}, 0)")
            for name in _COUNT_COLUMNS
        }
        slices = compute_time_slices(timeline, "ts", f"{entity}_id")
        timeline = with_running_aggregates(
            timeline, "ts", "transaction_id", slices, **running_sums
        )
        if entity != _ENTITY_TYPES[-1]:
            timeline = materialize(timeline)

    # A label dated before its own payment is included in that payment's running sums, so subtract it.
    early_deltas = deltas.filter("known_from <= ts").groupBy("transaction_id")
    own_counts = early_deltas.agg(
        *(F.sum(name).alias(f"own_{name}") for name in _COUNT_COLUMNS)
    )
    adjusted_exprs = (
        f"{entity}_{name} - nvl(own_{name}, 0) AS {entity}_{name}"
        for entity in _ENTITY_TYPES
        for name in _COUNT_COLUMNS
    )
    return (
        timeline.filter("is_payment")
        .join(own_counts, "transaction_id", "left")
        .selectExpr("transaction_id", *adjusted_exprs)
    )


def _compute_label_deltas(truth: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute how each label or review changes its transaction's counts. The latest applies, and reviews win ties."""

    def to_label_events(
        df: DataFrame,
        time_col: str,
        review_id_sql: str,
        is_active_sql: str,
        label_col: str,
    ) -> DataFrame:
        return df.selectExpr(
            "transaction_id",
            f"{time_col} + INTERVAL 1 MICROSECOND AS known_from",
            f"{review_id_sql} AS review_id",
            f"bigint({is_active_sql}) AS labelled",
            f"bigint({is_active_sql} AND upper({label_col}) <=> 'FRAUD') AS frauds",
        )

    label_events = to_label_events(
        truth, "labeled_at", "bigint(NULL)", "true", "true_label"
    ).union(
        to_label_events(
            reviews, "reviewed_at", "review_id", "NOT withdrawn", "new_label"
        ).distinct()
    )
    previous = RunningAggregate(
        F.max, "struct(known_from, review_id, labelled, frauds)", before_row=True
    )
    slices = compute_time_slices(reviews, "reviewed_at", "transaction_id")
    with_previous = with_running_aggregates(
        label_events, "known_from", "review_id", slices, previous=previous
    )
    delta_exprs = (
        f"{name} - nvl(previous.{name}, 0) AS {name}" for name in _COUNT_COLUMNS
    )
    return with_previous.selectExpr(
        "transaction_id", "known_from", *delta_exprs
    ).filter("labelled != 0 OR frauds != 0")
