"""Build review queues, cases, customer summaries and audit samples for analysts from scored transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    desc_nulls_last,
    expr,
    lit,
    substring,
)

from cardsift.functions.clock import period_index
from cardsift.functions.hashing import seeded_md5
from cardsift.functions.labels import SUSPICIOUS_THRESHOLD
from cardsift.functions.money import cents, try_cast_cents
from cardsift.operators.rows import top_n_per_group
from cardsift.operators.timeline import TimeSlices, with_slice_index

# Four hex digits give at most 65,536 buckets per stratum.
_DIGEST_PREFIX_LENGTH = 4


def build_review_queue(alerts: DataFrame, alerts_per_day: int) -> DataFrame:
    """Return each day's top alerts by score, then amount, at most one per customer. Guest alerts rank individually."""
    order_by = [desc("risk_score"), desc_nulls_last("amount"), "transaction_id"]
    candidates = alerts.selectExpr(
        "to_date(ts) AS payment_date",
        "transaction_id",
        "customer_id",
        "if(customer_id IS NULL, transaction_id, NULL) AS guest",
        "risk_score",
        "nanvl(amount, NULL) AS amount",
    )
    top_per_customer = top_n_per_group(
        candidates,
        ["payment_date", "customer_id", "guest"],
        order_by,
        1,
        "own_position",
    )
    queue = top_n_per_group(
        top_per_customer, ["payment_date"], order_by, alerts_per_day, "queue_position"
    )
    return queue.select(
        "payment_date", "queue_position", "transaction_id", "customer_id", "risk_score"
    )


def sessionize_alerts(alerts: DataFrame, gap_minutes: int) -> DataFrame:
    """Group each customer's distinct alerts into cases in which consecutive alerts are at most ``gap_minutes`` apart.

    Alerts in the same gap-length period always belong to the same case. They are pre-aggregated before the shuffle, so
    the window processes at most one row per customer and period, regardless of the customer's alert volume.
    """
    deduplicated = (
        alerts.filter("customer_id IS NOT NULL")
        .select(
            "transaction_id", "customer_id", "ts", "risk_score", cents().alias("cents")
        )
        .distinct()
    )
    period_stats = deduplicated.groupBy(
        "customer_id", period_index("ts", gap_minutes * 60).alias("period")
    ).agg(
        expr("min(ts) AS opened_at"),
        expr("max(ts) AS last_alert_at"),
        expr("count(1) AS alerts"),
        expr("max(risk_score) AS max_score"),
        expr("coalesce(sum(cents), 0) AS amount_cents"),
    )
    over_clause = "OVER (PARTITION BY customer_id ORDER BY period)"
    is_new_session = (
        f"opened_at > lag(last_alert_at) {over_clause} + INTERVAL {gap_minutes} MINUTES"
    )
    numbered = period_stats.selectExpr("*", f"{is_new_session} AS opens").selectExpr(
        "*", f"count_if(opens) {over_clause} AS number"
    )
    sessions = numbered.groupBy("customer_id", "number").agg(
        expr("min(opened_at) AS opened_at"),
        expr("max(last_alert_at) AS last_alert_at"),
        expr("sum(alerts) AS alerts"),
        expr("max(max_score) AS max_score"),
        try_cast_cents("sum(amount_cents)").alias("amount_cents"),
    )
    return sessions.drop("number")


def summarize_customers(scored: DataFrame, time_slices: TimeSlices) -> DataFrame:
    """Return per-customer counts, ``behavioral_score`` statistics and the longest streak of flagged transactions.

    Streaks are found with gaps-and-islands, keyed by the number of preceding unflagged transactions. That count is
    computed within each of the ``time_slices``; only each slice's first, last and longest streak are needed to merge.
    """
    deduplicated = (
        scored.filter("customer_id IS NOT NULL")
        .selectExpr("transaction_id", "customer_id", "ts", "behavioral_score AS score")
        .distinct()
        .selectExpr("*", f"score >= {SUSPICIOUS_THRESHOLD} AS is_flagged")
    )
    slice_window = Window.partitionBy("customer_id", "slice")
    streaks = (
        with_slice_index(deduplicated, "ts", time_slices)
        .withColumn(
            "breaks",
            expr("count_if(NOT is_flagged)").over(
                slice_window.orderBy("ts", "transaction_id")
            ),
        )
        .groupBy("customer_id", "slice", "breaks")
        .agg(
            expr("count(1) AS n"),
            expr("count_if(is_flagged) AS flagged"),
            expr("sum(score) AS total_score"),
            expr("max(score) AS max_score"),
            expr("max(if(is_flagged, ts, NULL)) AS last_flagged_at"),
        )
    )
    agg_exprs = [
        expr(f"sum({name}) AS {name}") for name in ("n", "flagged", "total_score")
    ]
    agg_exprs += [
        expr(f"max({name}) AS {name}") for name in ("max_score", "last_flagged_at")
    ]
    slice_stats = streaks.groupBy("customer_id", "slice").agg(
        *agg_exprs,
        expr("sum(if(breaks = 0, flagged, 0)) AS opening"),
        expr("max_by(flagged, breaks) AS closing"),
        expr("max(flagged) AS longest"),
    )
    # Positions index a customer's transactions. A slice's first streak extends back to the previous unflagged one.
    customer_window = Window.partitionBy("customer_id").orderBy("slice")
    last_break = expr("max(if(flagged < n, end_position - closing, 0))")
    slice_positions = slice_stats.withColumn(
        "end_position", F.sum("n").over(customer_window)
    ).withColumn(
        "earlier_break",
        coalesce(
            last_break.over(customer_window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        ),
    )
    longest_streak = expr(
        "max(greatest(longest, end_position - n + opening - earlier_break)) AS longest_streak"
    )
    summary = slice_positions.groupBy("customer_id").agg(*agg_exprs, longest_streak)
    return summary.selectExpr(
        "customer_id",
        "n",
        "flagged",
        "total_score / n AS mean_score",
        "max_score",
        "last_flagged_at",
        "longest_streak",
    )


def stratified_sample(scored: DataFrame, samples_per_band: int, seed: int) -> DataFrame:
    """Sample up to ``samples_per_band`` distinct transactions per ``rule_label``, weighted to represent the stratum.

    Selects the rows with the smallest hashes. Counting rows by hash prefix identifies the few buckets that contain the
    sample and each bucket's offset. Only those buckets are ranked, each independently, regardless of the sample size.
    """
    deduplicated = scored.select("transaction_id", "rule_label").distinct()
    hashed = deduplicated.withColumn(
        "draw", seeded_md5(seed, "sample", "transaction_id")
    )
    bucketed = hashed.withColumn("cell", substring("draw", 1, _DIGEST_PREFIX_LENGTH))
    bucket_counts = bucketed.groupBy("rule_label", "cell").count()
    sampled_buckets = bucket_counts.selectExpr(
        "rule_label",
        "cell",
        "sum(count) OVER (PARTITION BY rule_label ORDER BY cell) - count AS before",
        "sum(count) OVER (PARTITION BY rule_label) AS stratum_size",
    ).filter(f"before < {samples_per_band}")
    position_expr = "before + row_number() OVER (PARTITION BY rule_label, cell ORDER BY draw, transaction_id) AS position"
    weight_expr = (
        f"stratum_size / least(stratum_size, {samples_per_band}) AS sample_weight"
    )
    ranked = bucketed.join(
        broadcast(sampled_buckets), ["rule_label", "cell"]
    ).selectExpr("*", position_expr)
    return ranked.filter(f"position <= {samples_per_band}").selectExpr(
        "transaction_id", "rule_label", "stratum_size", weight_expr
    )
