"""Held-out evaluation metrics for learned scores and rules. The boolean ``actual`` column holds the true label."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, floor

from cardsift.functions.literals import sql_text
from cardsift.functions.rules import RuleSet
from cardsift.operators.thresholds import ranking_metrics
from cardsift.sources.scratch import materialize

# Scores that are equal to this many decimal places are ranked in the same task.
_BAND_DECIMALS = 4


def evaluate_rankings(df: DataFrame, **scores: str) -> dict[str, dict]:
    """Compute ``ranking_metrics`` for each named score expression."""
    stack_args = ", ".join(
        f"'{name}', double({score})" for name, score in scores.items()
    )
    stacked_df = df.selectExpr(
        "actual", f"stack({len(scores)}, {stack_args}) AS (model_version, score)"
    )
    score_band = floor(col("score") * 10**_BAND_DECIMALS)
    metrics = [
        row.asDict() for row in ranking_metrics(stacked_df, score_band).collect()
    ]
    return {row.pop("model_version"): row for row in metrics}


def compare_with_rules(df: DataFrame) -> dict:
    """Return ranking metrics for ``probability`` and ``risk_score``, plus the mean squared error of ``probability``."""
    observation = Observation()
    mse = expr("avg(pow(probability - int(actual), 2)) AS mean_squared_error")
    scores_df = materialize(
        df.select("actual", "probability", "risk_score").observe(observation, mse)
    )
    return (
        evaluate_rankings(
            scores_df, classifier="probability", operational_rules="risk_score"
        )
        | observation.get
    )


def rule_report(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Report each rule's match count, true positives and precision on the training and ``held_out`` rows."""
    rule_structs = [
        f"struct({sql_text(rule.name)}, {sql_text(rule.condition)}, {rule.weight}, {sql_text(rule.reason)}, "
        + ", ".join(
            f"count_if({row_filter} AND {rule.condition})"
            for row_filter in (
                "NOT held_out",
                "NOT held_out AND actual",
                "held_out",
                "held_out AND actual",
            )
        )
        + ")"
        for rule in rules.rules
    ]
    schema = """array<struct<rule_name: string, condition: string, weight: int, reason: string,
                             fired: bigint, caught: bigint, held_out_fired: bigint, held_out_caught: bigint>>"""
    totals_df = df.agg(
        expr("avg(int(actual)) FILTER (WHERE held_out) AS base_rate"),
        expr(f"CAST(array({', '.join(rule_structs)}) AS {schema}) AS rules"),
    )
    return totals_df.selectExpr("base_rate", "inline(rules)").selectExpr(
        "* EXCEPT (base_rate)",
        "try_divide(caught, fired) AS precision_rate",
        "try_divide(held_out_caught, held_out_fired) AS held_out_precision",
        "try_divide(try_divide(held_out_caught, held_out_fired), base_rate) AS held_out_lift",
    )
