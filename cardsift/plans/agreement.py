"""Jobs that measure agreement between model versions, across reruns and with the rules."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.learning.consensus import estimate_error_rates
from cardsift.operators import agreement
from cardsift.sources.inputs import read_input, read_inputs


def model_band_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the predictions where the model overrode the thresholds in its prompt, and whether each override helped."""
    return agreement.find_band_overrides(
        *read_inputs(spark, data_dir, "ground_truth", "recorded_predictions")
    )


def rerun_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each version's label for a transaction changes across reruns."""
    return agreement.compute_rerun_stability(
        read_input(spark, data_dir, "recorded_predictions")
    )


def majority_vote_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each transaction by majority vote across versions, and flag disagreements for manual review."""
    return agreement.majority_vote(read_input(spark, data_dir, "recorded_predictions"))


def version_pair_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute McNemar's statistic and Cohen's kappa for each pair of versions on their common transactions.

    A McNemar statistic above 3.84 is significant at the 5% level.
    """
    return agreement.compute_pairwise_agreement(
        *read_inputs(spark, data_dir, "ground_truth", "recorded_predictions")
    )


def consensus_without_truth(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Estimate each version's sensitivity and specificity from agreement between versions, without ground truth."""
    return estimate_error_rates(
        read_input(spark, data_dir, "recorded_predictions"), iterations
    )
