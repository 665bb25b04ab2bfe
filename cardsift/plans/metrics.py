"""Evaluation metrics per model version, using its latest prediction for each labelled transaction."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.learning.bootstrap import metric_intervals
from cardsift.learning.calibration import calibrate
from cardsift.operators import metrics, thresholds
from cardsift.operators.evaluation import get_labelled_predictions
from cardsift.sources.inputs import read_input, read_inputs


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, tokens per true positive and the flag-all baseline accuracy per version."""
    return metrics.build_scorecard(_load_labelled_predictions(spark, data_dir))


def bootstrap_metric_intervals(
    spark: SparkSession, data_dir: str, *, resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Bootstrap 95% confidence intervals for accuracy, precision and recall, to tell real differences from noise."""
    return metric_intervals(
        _load_labelled_predictions(spark, data_dir), resamples, seed
    )


def three_class_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for LEGIT, SUSPICIOUS and FRAUD, exposing errors that binary metrics hide.

    On the diagonal, the two shares are the class's recall and precision.
    """
    return metrics.build_multiclass_confusion_matrix(
        _load_labelled_predictions(spark, data_dir)
    )


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confusion counts and false negative/positive amounts by country and category, with subtotals."""
    return metrics.outcomes_by_segment(
        _load_labelled_predictions(spark, data_dir),
        read_input(spark, data_dir, "card_transactions"),
    )


def daily_performance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track confusion counts by payment date, with rolling 7-day precision and recall, to detect model degradation."""
    return metrics.outcomes_by_day(
        _load_labelled_predictions(spark, data_dir),
        read_input(spark, data_dir, "card_transactions"),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall curves for each scored version at every threshold from 0 to 100."""
    return thresholds.sweep_thresholds(_load_labelled_predictions(spark, data_dir))


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent ranking metrics for each version's scores."""
    return thresholds.ranking_metrics(_load_labelled_predictions(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each version's scores to positive-class probabilities with isotonic (non-decreasing) regression."""
    return calibrate(
        thresholds.score_histogram(_load_labelled_predictions(spark, data_dir))
    )


def cost_optimal_threshold(
    spark: SparkSession, data_dir: str, *, review_cents: int = 5000
) -> DataFrame:
    """Find the alert threshold that minimizes review costs plus missed fraud losses, per version and country.

    ``default_cost_cents`` is the cost at the current threshold of 30.
    """
    transactions = read_input(spark, data_dir, "card_transactions")
    return thresholds.min_cost_thresholds(
        _load_labelled_predictions(spark, data_dir), transactions, review_cents
    )


def cascade_savings(
    spark: SparkSession, data_dir: str, *, margins: tuple = (0, 5, 10, 20, 100)
) -> DataFrame:
    """Simulate token savings and confusion counts if only scores within each margin of threshold 30 go to the model."""
    return thresholds.simulate_cascade(
        _load_labelled_predictions(spark, data_dir), margins
    )


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_predictions(
        *read_inputs(spark, data_dir, "ground_truth", "recorded_predictions")
    )
