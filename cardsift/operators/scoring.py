"""Score transactions with a rule set."""

from pyspark.sql import DataFrame

from cardsift.functions.labels import SUSPICIOUS_THRESHOLD, band
from cardsift.functions.rules import BEHAVIORAL_RULES, OPERATIONAL_RULES, RuleSet


def with_score(
    df: DataFrame, rules: RuleSet, score_column: str, label_column: str = "rule_label"
) -> DataFrame:
    """Add the rule score as ``score_column``, its band as ``label_column`` and the reasons as ``risk_factors``."""
    return df.withColumns(
        {score_column: rules.score(), "risk_factors": rules.reasons()}
    ).withColumn(label_column, band(score_column))


def with_risk_score(
    transactions: DataFrame, rules: RuleSet = OPERATIONAL_RULES
) -> DataFrame:
    """Add ``risk_score``, ``risk_factors`` and ``rule_label`` from each transaction's own fields."""
    return with_score(transactions, rules, "risk_score")


def with_behavioral_score(
    profiled_df: DataFrame, rules: RuleSet = BEHAVIORAL_RULES
) -> DataFrame:
    """Add ``behavioral_score``, ``risk_factors`` and ``rule_label`` to transactions enriched with profile fields."""
    return with_score(profiled_df, rules, "behavioral_score")


def with_both_scores(profiled_df: DataFrame) -> DataFrame:
    """Add ``risk_score``, ``operational_band``, ``behavioral_score`` and ``behavioral_band``."""
    operational_df = with_score(
        profiled_df, OPERATIONAL_RULES, "risk_score", "operational_band"
    )
    return with_score(
        operational_df, BEHAVIORAL_RULES, "behavioral_score", "behavioral_band"
    ).drop("risk_factors")


def get_rule_alerts(
    transactions: DataFrame, rules: RuleSet = OPERATIONAL_RULES
) -> DataFrame:
    """Return the transactions flagged by the rules, with their ``risk_score``."""
    return transactions.withColumn("risk_score", rules.score()).filter(
        f"risk_score >= {SUSPICIOUS_THRESHOLD}"
    )


def baseline_labels(
    transactions: DataFrame, rules: RuleSet = OPERATIONAL_RULES
) -> DataFrame:
    """Return each row's rule band as ``true_label``, dropping the features and score to avoid label leakage."""
    return with_score(transactions, rules, "score", "true_label").select(
        "transaction_id", "true_label"
    )
