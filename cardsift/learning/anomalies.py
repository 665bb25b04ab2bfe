"""Anomaly detection with histogram-based outlier scores (HBOS; Goldstein and Dengel, 2012).

A transaction's score is the sum of the surprisal (negative log relative frequency) of each binned feature value.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, ln

from cardsift.operators.rows import value_counts
from cardsift.operators.skew import lookup_join
from cardsift.sources.scratch import materialize


def _log_bin(feature: str, base: float) -> str:
    """Return SQL that assigns ``feature`` to logarithmic bins of the given base, mirrored for negative values."""
    return f"if({feature} < 0, -1, 1) * floor(ln(1 + abs(nanvl({feature}, NULL))) / ln({base}))"


_BINS = {
    "amount": _log_bin("amount", 2),
    "velocity": _log_bin("velocity_24h", 1.5),
    "account_age": _log_bin("customer_age_days", 10),
    "merchant_tier": "merchant_risk",
    "category": "merchant_category",
    "countries": "merchant_country || '/' || ip_country",
    "device": "device_changed",
    "card": "card_present",
}


def anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Return ``transaction_id`` and ``anomaly_score`` for each distinct transaction.

    Missing values are not evidence of fraud, so they are imputed with the feature's mean surprisal.
    """
    bin_exprs = (f"string({sql}) AS {name}" for name, sql in _BINS.items())
    binned_df = materialize(
        transactions.selectExpr("transaction_id", *bin_exprs).distinct()
    )
    counts = value_counts(binned_df, [], list(_BINS)).filter("value IS NOT NULL")
    histograms = materialize(
        counts.withColumn("surprise", ln(binned_df.count() / col("count")))
    )
    mean_surprisal = dict(
        histograms.groupBy("feature")
        .agg(expr("round(sum(count * surprise) / sum(count), 9)"))
        .collect()
    )

    scored_df, score = binned_df, lit(0.0)
    for name in _BINS:
        histogram = histograms.filter(col("feature") == name).selectExpr(
            f"value AS {name}", f"surprise AS of_{name}"
        )
        scored_df = lookup_join(
            scored_df, histogram, [name], "transaction_id", binned_df
        )
        score += coalesce(f"of_{name}", lit(mean_surprisal.get(name, 0.0)))
    return materialize(scored_df.select("transaction_id", score.alias("anomaly_score")))
