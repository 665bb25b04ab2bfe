"""Evaluate a 0 to 100 score at every threshold. ``labelled_df`` is the output of ``get_labelled_predictions``.

Predictions are first aggregated into a score histogram, and window functions run only on that histogram.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, nullifzero

from cardsift.functions.labels import (
    LABELS,
    MAX_SCORE,
    SUSPICIOUS_THRESHOLD,
    confusion_counts,
)
from cardsift.functions.money import cents_at_risk, try_cast_cents
from cardsift.operators.metrics import with_transaction_columns

_NO_ALERTS_THRESHOLD = MAX_SCORE + 1


def score_histogram(labelled_df: DataFrame) -> DataFrame:
    """Count ``positives`` and ``negatives`` per ``model_version`` and non-null ``score``."""
    per_score = labelled_df.filter("score IS NOT NULL").groupBy(
        "model_version", "score"
    )
    return per_score.agg(
        expr("count_if(actual) AS positives"), expr("count_if(NOT actual) AS negatives")
    )


def sweep_thresholds(labelled_df: DataFrame) -> DataFrame:
    """Compute confusion counts and rates per version and integer threshold, treating ``score >= threshold`` as positive."""
    histogram = (
        labelled_df.filter("score IS NOT NULL")
        .groupBy("model_version", "score", "actual")
        .count()
    )
    return (
        histogram.selectExpr("*", f"explode(sequence(0, {MAX_SCORE})) AS threshold")
        .groupBy("model_version", "threshold")
        .agg(*confusion_counts(predicted="score >= threshold", weight="count"))
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS precision_rate",
            "try_divide(tp, tp + fn) AS recall_rate",
            "try_divide(fp, fp + tn) AS false_positive_rate",
        )
    )


def ranking_metrics(labelled_df: DataFrame, band: Column | None = None) -> DataFrame:
    """Compute ROC AUC, average precision and the Kolmogorov-Smirnov statistic per version; null unless both classes occur.

    For a high-cardinality score, pass ``band``, a coarser, monotonically non-decreasing function of the score. Each
    band is then ranked in its own window partition, which does not change the results.
    """

    def with_cumulative_counts(counts: DataFrame, order_column: str) -> DataFrame:
        version_window = Window.partitionBy("model_version")
        return counts.withColumns(
            {
                "tp": F.sum("positives").over(
                    version_window.orderBy(desc(order_column))
                ),
                "fp": F.sum("negatives").over(
                    version_window.orderBy(desc(order_column))
                ),
                "all_positives": nullifzero(F.sum("positives").over(version_window)),
                "all_negatives": nullifzero(F.sum("negatives").over(version_window)),
            }
        )

    if band is None:
        curve = with_cumulative_counts(score_histogram(labelled_df), "score")
    else:
        histogram = score_histogram(labelled_df).withColumn("band", band)
        keys = ["model_version", "band"]
        band_counts = histogram.groupBy(keys).agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives"))
        )
        band_offsets = with_cumulative_counts(band_counts, "band").selectExpr(
            *keys,
            "tp - positives AS tp",
            "fp - negatives AS fp",
            "all_positives",
            "all_negatives",
        )
        band_window = Window.partitionBy(keys).orderBy(desc("score"))
        curve = histogram.join(band_offsets, keys).withColumns(
            {
                "tp": col("tp") + F.sum("positives").over(band_window),
                "fp": col("fp") + F.sum("negatives").over(band_window),
            }
        )
    curve_segments = curve.selectExpr(
        "*",
        "negatives / all_negatives * (tp - positives / 2) / all_positives AS roc_area",
        "if(all_negatives IS NULL, NULL, positives / all_positives * tp / (tp + fp)) AS precision_area",
        "abs(tp / all_positives - fp / all_negatives) AS gap",
    )
    return curve_segments.groupBy("model_version").agg(
        expr("sum(positives) AS positives"),
        expr("sum(negatives) AS negatives"),
        expr("sum(roc_area) AS roc_auc"),
        expr("sum(precision_area) AS average_precision"),
        expr("max(gap) AS ks"),
    )


def min_cost_thresholds(
    labelled_df: DataFrame, transactions: DataFrame, review_cents: int
) -> DataFrame:
    """Find the highest threshold that minimises review cost plus missed FRAUD amounts, per version and country.

    The cost changes only at observed scores, so those and "flag nothing" are the only candidates.
    """
    keys = ["model_version", "merchant_country"]
    scored_df = labelled_df.filter("score IS NOT NULL")
    histogram = (
        with_transaction_columns(
            scored_df, transactions, "merchant_country", cents_at_risk().alias("cents")
        )
        .groupBy(
            *keys,
            expr(f"least(greatest(score, -1), {_NO_ALERTS_THRESHOLD}) AS threshold"),
        )
        .agg(
            expr("count(1) AS n"),
            expr(
                f"sum(if(actual_severity = {LABELS.index('FRAUD')}, cents, 0)) AS loss"
            ),
        )
    )
    ascending_window = Window.partitionBy(*keys).orderBy("threshold")
    flagged_count = F.sum("n").over(
        Window.partitionBy(*keys).orderBy(desc("threshold"))
    )
    missed_cents = F.sum("loss").over(ascending_window) - col("loss")
    costs = histogram.withColumns(
        {
            "flagged": flagged_count,
            "cost_cents": flagged_count * review_cents + missed_cents,
        }
    )

    def build_cost_sql(threshold: int) -> str:
        return f"sum(if(threshold >= {threshold}, n * {review_cents}, loss))"

    best_observed_sql = "min(struct(cost_cents, -threshold AS lowness, flagged)) FILTER (WHERE threshold >= 0)"
    no_alerts_sql = f"""struct({build_cost_sql(_NO_ALERTS_THRESHOLD)} AS cost_cents, -{_NO_ALERTS_THRESHOLD} AS lowness,
                              sum(if(threshold = {_NO_ALERTS_THRESHOLD}, n, 0)) AS flagged)"""
    best_thresholds = costs.groupBy(*keys).agg(
        expr(f"least({best_observed_sql}, {no_alerts_sql}) AS best"),
        expr(f"{build_cost_sql(SUSPICIOUS_THRESHOLD)} AS default_cost_cents"),
    )
    return best_thresholds.select(
        *keys,
        expr("-best.lowness AS threshold"),
        "best.flagged",
        try_cast_cents("best.cost_cents").alias("cost_cents"),
        try_cast_cents("default_cost_cents").alias("default_cost_cents"),
    )


def simulate_cascade(labelled_df: DataFrame, margins: Sequence[int]) -> DataFrame:
    """Compute token usage and confusion counts per version and margin for a rules-then-model cascade.

    A transaction is sent to the model only if its score is strictly within the margin of ``SUSPICIOUS_THRESHOLD``.
    """
    histogram = (
        labelled_df.filter("score IS NOT NULL")
        .groupBy("model_version", "score", "actual", "predicted")
        .agg(expr("count(1) AS n"), expr("sum(coalesce(total_tokens, 0)) AS tokens"))
    )
    return (
        histogram.withColumn("margin", explode(lit(list(margins))))
        .withColumn("is_sent", expr(f"abs(score - {SUSPICIOUS_THRESHOLD}L) < margin"))
        .groupBy("model_version", "margin")
        .agg(
            expr("sum(if(is_sent, n, 0)) AS sent"),
            expr("sum(if(is_sent, tokens, 0)) AS tokens_spent"),
            expr("sum(if(is_sent, 0, tokens)) AS tokens_saved"),
            *confusion_counts(
                predicted=f"if(is_sent, predicted, score >= {SUSPICIOUS_THRESHOLD})",
                weight="n",
            ),
        )
    )
