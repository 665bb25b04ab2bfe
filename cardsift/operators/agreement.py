"""Prediction agreement across model versions, across reruns, and with the rule score in the prompt."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsift.functions.labels import (
    LABELS,
    band,
    is_positive,
    severity_to_label,
    label_to_severity,
)
from cardsift.operators.evaluation import get_latest_predictions, with_actuals


def find_band_overrides(ground_truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the latest scored predictions whose label differs from the score band, with ``direction`` and ``effect``."""
    overrides = (
        get_latest_predictions(predictions)
        .filter("score IS NOT NULL")
        .withColumn("rule_label", band("score"))
        .withColumn("rule_severity", label_to_severity("rule_label"))
        .filter("NOT (predicted_severity <=> rule_severity)")
    )
    return overrides.join(
        with_actuals(ground_truth), "transaction_id", "left"
    ).selectExpr(
        "model_version",
        "transaction_id",
        "score",
        "rule_label",
        "classification",
        """CASE WHEN predicted_severity > rule_severity THEN 'raised'
                WHEN predicted_severity < rule_severity THEN 'lowered'
                ELSE 'invalid'
           END AS direction""",
        """CASE WHEN actual IS NULL THEN 'unknown'
                WHEN predicted = (rule_label != 'LEGIT') THEN 'neutral'
                WHEN predicted = actual THEN 'helped'
                ELSE 'hurt'
           END AS effect""",
    )


def compute_rerun_stability(predictions: DataFrame) -> DataFrame:
    """Count, per version, the transactions that were rerun and how many of those changed label or decision."""
    runs = predictions.withColumn("positive", is_positive("classification"))
    # min and max are unaffected by duplicate rows, so there is no need to deduplicate first.
    per_transaction = runs.groupBy("transaction_id", "model_version").agg(
        expr("min(prediction_id) != max(prediction_id) AS rerun"),
        expr("min(classification) != max(classification) AS two_labels"),
        expr("count(classification) NOT IN (0, count(1)) AS label_and_null"),
        expr("min(positive) != max(positive) AS decision_changed"),
    )
    counts = per_transaction.groupBy("model_version").agg(
        expr("count(1) AS predicted"),
        expr("count_if(rerun) AS rerun"),
        expr("count_if(two_labels OR label_and_null) AS label_changed"),
        expr("count_if(decision_changed) AS decision_changed"),
    )
    return counts.selectExpr("*", "1 - try_divide(label_changed, rerun) AS stability")


def majority_vote(predictions: DataFrame) -> DataFrame:
    """Pick one label per transaction by vote over the versions' latest valid labels. Ties go to the higher severity."""
    vote_exprs = [
        f"struct(int(count_if(predicted_severity = {severity})) AS votes, {severity} AS severity)"
        for severity in range(len(LABELS))
    ]
    vote_counts = (
        get_latest_predictions(predictions)
        .groupBy("transaction_id")
        .agg(
            expr("int(count(predicted_severity)) AS votes"),
            expr(f"greatest({', '.join(vote_exprs)}) AS winner"),
        )
    )
    return vote_counts.select(
        "transaction_id",
        severity_to_label("if(votes > 0, winner.severity, NULL)").alias("vote_label"),
        "votes",
        expr("winner.votes AS winning_votes"),
        expr("winner.votes < votes AS disputed"),
    )


def compute_pairwise_agreement(
    ground_truth: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute McNemar's statistic and Cohen's kappa for each pair of versions on their shared labelled transactions.

    Transactions are pre-aggregated by prediction pattern, so only those few patterns are exploded into version pairs.
    """
    pattern_counts = (
        get_latest_predictions(predictions)
        .join(with_actuals(ground_truth), "transaction_id")
        .groupBy("transaction_id", "actual")
        .agg(
            expr(
                "sort_array(collect_list(struct(model_version, predicted))) AS answers"
            )
        )
        .groupBy("actual", "answers")
        .count()
    )
    exploded = pattern_counts.selectExpr("*", "posexplode(answers) AS (position, a)")
    pairs = exploded.selectExpr(
        "*", "explode(slice(answers, position + 2, size(answers))) AS b"
    )
    counts = pairs.groupBy(
        expr("a.model_version AS version_a"), expr("b.model_version AS version_b")
    ).agg(
        expr("sum(count) AS n"),
        expr(
            "sum(if(a.predicted = actual AND b.predicted = actual, count, 0)) AS both_right"
        ),
        expr(
            "sum(if(a.predicted = actual AND b.predicted != actual, count, 0)) AS only_a_right"
        ),
        expr(
            "sum(if(a.predicted != actual AND b.predicted = actual, count, 0)) AS only_b_right"
        ),
        expr(
            "sum(if(a.predicted != actual AND b.predicted != actual, count, 0)) AS both_wrong"
        ),
        expr("sum(if(a.predicted, count, 0)) / sum(count) AS share_a"),
        expr("sum(if(b.predicted, count, 0)) / sum(count) AS share_b"),
    )
    chance_agreement = "(share_a * share_b + (1 - share_a) * (1 - share_b))"
    return counts.selectExpr(
        "* EXCEPT (share_a, share_b)",
        "try_divide(pow(only_a_right - only_b_right, 2), only_a_right + only_b_right) AS mcnemar",
        f"try_divide((both_right + both_wrong) / n - {chance_agreement}, 1 - {chance_agreement}) AS kappa",
    )
