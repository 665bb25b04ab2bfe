"""Monitor input data: feature drift, and sketches for amount quantiles, flagged customers and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
    when,
)

from cardsift.functions.clock import month_start
from cardsift.functions.money import is_finite
from cardsift.operators.rows import collect_summary, value_counts
from cardsift.sources.schemas import FEATURES

# Inclusive upper bin edges for the numeric features.
DRIFT_BIN_EDGES = {
    "amount": (100, 300, 1000, 3000),
    "velocity_24h": (2, 4, 8),
    "customer_age_days": (9, 90, 365),
}

# Rank error 1/10,000.
QUANTILE_ACCURACY = 10_000
# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# Bounds the count error at about 0.02% of all rows.
MAX_TRACKED_KEYS = 10_000
# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
SKETCH_MERGE_GROUPS = 256


def _drift_bin_sql(feature: str) -> str:
    if feature not in DRIFT_BIN_EDGES:
        return feature
    bin_index_sql = " + ".join(
        f"int({feature} > {edge})" for edge in DRIFT_BIN_EDGES[feature]
    )
    return f"if(isnan({feature}), NULL, {bin_index_sql})"


def compute_population_stability(transactions: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (``psi``) for every later month against the first month.

    Additive smoothing of 0.5 per bin keeps the index finite when a bin is empty in one of the two periods.
    """
    months = collect_summary(
        transactions.select(month_start("ts")).distinct(), "months"
    )
    later_months = lit(sorted(month for (month,) in months)[1:]).cast("array<date>")

    binned_cols = [expr(_drift_bin_sql(name)).alias(name) for name in FEATURES]
    deduplicated = transactions.select(
        "transaction_id", month_start("ts").alias("month"), *binned_cols
    ).distinct()
    counts = value_counts(deduplicated, ["month"], list(FEATURES))

    is_later_month = array_contains(later_months, col("month"))
    comparison_month = explode(
        when(is_later_month, array("month")).otherwise(later_months)
    )
    paired_counts = (
        counts.withColumn("month_start", comparison_month)
        .groupBy("month_start", "feature", "value")
        .agg(
            expr("sum(if(month = month_start, 0, count)) AS first_count"),
            expr("sum(if(month = month_start, count, 0)) AS later_count"),
        )
    )
    # Bins with equal counts contribute equal terms, so grouping them leaves few rows even for high-cardinality features.
    bin_groups = paired_counts.groupBy(
        "month_start", "feature", "first_count", "later_count"
    ).agg(expr("count(1) AS bins"))
    feature_window = "OVER (PARTITION BY month_start, feature)"
    shares = bin_groups.selectExpr(
        "*",
        f"(first_count + 0.5D) / sum(bins * (first_count + 0.5D)) {feature_window} AS first_share",
        f"(later_count + 0.5D) / sum(bins * (later_count + 0.5D)) {feature_window} AS later_share",
    )
    return shares.groupBy("month_start", "feature").agg(
        expr("int(sum(bins)) AS bins"),
        expr(
            "sum(bins * (later_share - first_share) * ln(later_share / first_share)) AS psi"
        ),
    )


def compute_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Summarize finite amounts per country and category: exact count and share above 3000, and approximate quantiles."""
    group_cols = ["merchant_country", "merchant_category"]
    deduplicated = (
        transactions.filter(is_finite("amount"))
        .select("transaction_id", *group_cols, "amount")
        .distinct()
    )
    summary = deduplicated.groupBy(*group_cols).agg(
        expr("count(1) AS n"),
        expr("count_if(amount > 3000) / count(1) AS share_over_3000"),
        percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return summary.selectExpr(
        *group_cols, "n", "share_over_3000", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def build_daily_customer_sketches(alerts: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of customer IDs per ``payment_date``. Duplicate rows don't affect it."""
    by_date = alerts.filter("customer_id IS NOT NULL").groupBy(
        to_date("ts").alias("payment_date")
    )
    return by_date.agg(hll_sketch_agg("customer_id", HLL_LOG_REGISTERS).alias("sketch"))


def estimate_daily_and_weekly_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct customers for each date that has a sketch."""
    exploded = sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
    estimates = exploded.groupBy(
        date_add("payment_date", "age").alias("payment_date")
    ).agg(
        expr("max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS customers_1d"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS customers_7d"),
    )
    return estimates.filter("customers_1d IS NOT NULL")


def estimate_customers_between(
    sketches: DataFrame, start_date: object, end_date: object
) -> DataFrame:
    """Return one row with the estimated distinct ``customers`` in an inclusive date range."""
    sketches_in_range = sketches.filter(
        col("payment_date").between(start_date, end_date)
    )
    return sketches_in_range.selectExpr(
        "hll_sketch_estimate(hll_union_agg(sketch)) AS customers"
    )


def find_heavy_hitters(events: DataFrame, min_share: float) -> DataFrame:
    """Find the customers, merchants and devices estimated to have at least ``min_share`` of their key type's rows.

    Uses frequent-item sketches in a single pass; the keys themselves are never shuffled.
    """
    stack_args = "'customer', string(customer_id), 'merchant', string(merchant_id), 'device', device_id"
    keys = events.selectExpr(f"stack(3, {stack_args}) AS (key_kind, key_value)").filter(
        "key_value != ''"
    )
    partial_sketches = (
        keys.withColumn("merge_group", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("key_kind", "merge_group")
        .agg(
            expr("count(1) AS total"),
            expr(f"approx_top_k_accumulate(key_value, {MAX_TRACKED_KEYS}) AS sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("key_kind").agg(
        expr("sum(total) AS total"),
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS}) AS sketch"),
    )
    estimates_sql = f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_KEYS})) AS (key_value, estimated_rows)"
    heavy_hitters = merged_sketches.selectExpr(
        "key_kind", "total", estimates_sql
    ).filter(f"estimated_rows >= {min_share} * total")
    return heavy_hitters.drop("total")
