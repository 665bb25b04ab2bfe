"""Jobs that evaluate the rules against the investigators' labels. Duplicate transactions count once."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.rules import BEHAVIORAL_RULES, OPERATIONAL_RULES
from cardsift.operators import rule_analysis
from cardsift.operators.evaluation import get_labelled_predictions, labelled
from cardsift.operators.profiles import attach_profiles
from cardsift.operators.reason_sets import find_frequent_reason_sets
from cardsift.operators.rule_sets import load_rule_sets
from cardsift.sources.inputs import read_inputs

_INPUTS_WITH_PROFILES = ("card_transactions", "ground_truth", "customer_profiles")


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the firing frequency and precision of each operational and behavioural rule."""
    transactions, truth, profiles = read_inputs(spark, data_dir, *_INPUTS_WITH_PROFILES)
    enriched = attach_profiles(
        labelled(transactions, truth), profiles, "keep", traffic=transactions
    )
    return rule_analysis.compute_rule_effectiveness(
        enriched, [OPERATIONAL_RULES, BEHAVIORAL_RULES]
    )


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the true positives lost and false positives avoided by disabling each operational rule."""
    return rule_analysis.run_rule_ablation(
        *read_inputs(spark, data_dir, "card_transactions", "ground_truth")
    )


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate both rule sets' bands with the ground truth, to detect label leakage and see what profiles add."""
    transactions, truth, profiles = read_inputs(spark, data_dir, *_INPUTS_WITH_PROFILES)
    return rule_analysis.compare_bands_to_truth(
        attach_profiles(transactions, profiles, "keep"), truth
    )


def challenger_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each set in ``risk_rules`` against the live rules, counting true and false positives added or lost."""
    transactions, truth, risk_rules = read_inputs(
        spark, data_dir, "card_transactions", "ground_truth", "risk_rules"
    )
    challengers, _ = load_rule_sets(risk_rules)
    return rule_analysis.compare_challenger_rules(transactions, truth, challengers)


def frequent_reason_sets(
    spark: SparkSession, data_dir: str, *, min_percent: float = 2
) -> DataFrame:
    """Find frequent combinations of reasons in each version's labelled alerts, along with their false positives."""
    labelled_predictions = get_labelled_predictions(
        *read_inputs(spark, data_dir, "ground_truth", "recorded_predictions")
    )
    return find_frequent_reason_sets(
        labelled_predictions.filter("predicted"), min_percent
    )


def merchant_tier_review(
    spark: SparkSession,
    data_dir: str,
    *,
    prior_weight: float = 20,
    underrated_from: float = 1.5
) -> DataFrame:
    """Validate the merchant risk tiers, which both rule sets rely on, against confirmed outcomes.

    Each merchant's rate is smoothed with a prior of ``prior_weight`` transactions at the overall rate. A merchant is
    underrated if its smoothed rate exceeds ``underrated_from`` times the overall rate and its tier is not HIGH.
    """
    inputs = read_inputs(
        spark, data_dir, "card_transactions", "ground_truth", "merchants"
    )
    return rule_analysis.audit_merchant_tiers(*inputs, prior_weight, underrated_from)
