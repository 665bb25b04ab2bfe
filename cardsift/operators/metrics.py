"""Classification metrics per model version. ``labelled_predictions`` is the result of ``get_labelled_predictions``."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date, try_divide

from cardsift.functions.labels import LABELS, severity_to_label, confusion_counts
from cardsift.functions.money import cents_at_risk, try_cast_cents

_CLASSES = (*LABELS, "OTHER")


def with_transaction_columns(
    labelled_predictions: DataFrame, transactions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join transaction columns onto each prediction, dropping predictions with no matching transaction."""
    payments = transactions.select("transaction_id", *columns).dropDuplicates(
        ["transaction_id"]
    )
    return labelled_predictions.join(payments, "transaction_id")


def build_scorecard(labelled_predictions: DataFrame) -> DataFrame:
    """Compute each version's classification metrics and token cost; a rate with a zero denominator is null."""
    counts = labelled_predictions.groupBy("model_version").agg(
        expr("count(1) AS n"),
        *confusion_counts(),
        expr("count_if(upper(classification) = upper(true_label)) AS exact_matches"),
        expr("sum(coalesce(total_tokens, 0)) AS tokens"),
    )
    return counts.selectExpr(
        "model_version",
        "n",
        "(tp + tn) / n AS accuracy",
        "try_divide(tp, tp + fp) AS precision_rate",
        "try_divide(tp, tp + fn) AS recall_rate",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
        "try_divide(fp, fp + tn) AS false_positive_rate",
        "(tp + fn) / n AS flag_all_accuracy",
        "exact_matches / n AS exact_match_rate",
        "try_divide(tokens, tp) AS tokens_per_catch",
    )


def build_multiclass_confusion_matrix(labelled_predictions: DataFrame) -> DataFrame:
    """Build each version's 4x4 confusion matrix (three labels and OTHER), with each cell's row and column share."""
    classes = labelled_predictions.select(
        "model_version",
        severity_to_label("actual_severity", "OTHER").alias("actual"),
        severity_to_label("predicted_severity", "OTHER").alias("predicted"),
    )
    cells_sql = ", ".join(
        f"struct('{actual}', '{predicted}', count_if(actual = '{actual}' AND predicted = '{predicted}'))"
        for actual, predicted in product(_CLASSES, repeat=2)
    )
    counts = classes.groupBy("model_version").agg(expr(f"array({cells_sql}) AS cells"))
    share_cols = {
        f"share_of_{axis}": try_divide(
            "n", F.sum("n").over(Window.partitionBy("model_version", axis))
        )
        for axis in ("actual", "predicted")
    }
    return counts.selectExpr(
        "model_version", "inline(cells) AS (actual, predicted, n)"
    ).withColumns(share_cols)


def outcomes_by_segment(
    labelled_predictions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate each version's outcomes and misclassified amounts by country, by category, by both and overall."""
    version = "model_version"
    country = "merchant_country"
    category = "merchant_category"
    joined = with_transaction_columns(
        labelled_predictions,
        transactions,
        country,
        category,
        cents_at_risk().alias("cents"),
    )
    grouping_sets = [
        [version, country, category],
        [version, country],
        [version, category],
        [version],
    ]
    totals = joined.groupingSets(grouping_sets, version, country, category).agg(
        expr(
            "get(array('both', 'country', 'category', 'all'), int(grouping_id())) AS level"
        ),
        *confusion_counts(),
        try_cast_cents("sum(if(actual AND NOT predicted, cents, 0))").alias(
            "missed_cents"
        ),
        try_cast_cents("sum(if(predicted AND NOT actual, cents, 0))").alias(
            "false_alarm_cents"
        ),
    )
    metric_cols = ["tp", "tn", "fp", "fn", "missed_cents", "false_alarm_cents"]
    return totals.select(version, "level", country, category, *metric_cols)


def outcomes_by_day(
    labelled_predictions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count outcomes per version and payment date, with trailing 7-day precision and recall."""
    joined = with_transaction_columns(
        labelled_predictions, transactions, to_date("ts").alias("payment_date")
    )
    daily_counts = joined.groupBy("model_version", "payment_date").agg(
        *confusion_counts()
    )
    window_7d = "OVER (PARTITION BY model_version ORDER BY payment_date RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return daily_counts.selectExpr(
        "*",
        f"try_divide(sum(tp) {window_7d}, sum(tp + fp) {window_7d}) AS precision_7d",
        f"try_divide(sum(tp) {window_7d}, sum(tp + fn) {window_7d}) AS recall_7d",
    )
