"""Row-level evaluation of recorded predictions against the ground truth. Reruns and duplicate rows are all counted."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import evaluation
from cardsift.sources.exports import publish, read_published
from cardsift.sources.inputs import read_inputs
from cardsift.sources.outputs import Outputs


def evaluate_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tag every prediction that has a true label as TP, TN, FP or FN; FRAUD and SUSPICIOUS are positive.

    Overwrites the CSV table ``outcomes``, partitioned by model version. Totals are collected during the write
    and saved to ``outcome_totals.json``.
    """
    outputs = Outputs(spark, output_dir)
    truth, predictions = _read_truth_and_predictions(spark, data_dir)
    table = outputs.table("outcomes", "csv", partition_by=["model_version"])
    evaluated, get_totals = evaluation.observe_totals(
        evaluation.with_truth(predictions.select(evaluation.EVALUATION_COLUMNS), truth)
    )
    table.replace(evaluation.select_outcome_rows(evaluated))
    outputs.report("outcome_totals", get_totals())
    # Spark writes an empty-string partition value as null, so restore it on read.
    return table.read().fillna({"model_version": ""})


def compare_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each transaction's true label with the predicted label and outcome of all three versions.

    A missing prediction counts as negative. Overwrites the CSV table ``comparison``, and writes the row count and
    column names to ``comparison_summary.json``.
    """
    outputs = Outputs(spark, output_dir)
    comparison, get_summary = evaluation.observe_summary(
        _build_comparison(spark, data_dir)
    )
    stored = outputs.store("comparison", comparison, "csv")
    outputs.report("comparison_summary", get_summary())
    return stored


def publish_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the comparison as CSV files with ``export/_manifest.json``, for a dashboard tool to load.

    Returns the rows as that tool will see them, read back through the manifest.
    """
    comparison = _build_comparison(spark, data_dir)
    manifest = publish(comparison, Outputs(spark, output_dir).path("export"))
    return read_published(spark, manifest, comparison.schema)


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four cells of each version's confusion matrix; any label other than exactly LEGIT is positive."""
    return evaluation.confusion_cells(*_read_truth_and_predictions(spark, data_dir))


def outcome_counts_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each version's outcomes under all three definitions of a positive label, to show where reports disagree."""
    return evaluation.count_outcomes(*_read_truth_and_predictions(spark, data_dir))


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each version's predictions with the ground truth to show what evaluation drops or double-counts."""
    return evaluation.compute_coverage(*_read_truth_and_predictions(spark, data_dir))


def _read_truth_and_predictions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "ground_truth", "recorded_predictions")


def _build_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    truth, predictions = _read_truth_and_predictions(spark, data_dir)
    return evaluation.side_by_side(truth, evaluation.split_by_version(predictions))
