"""Jobs that create and maintain ground truth labels."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import merges
from cardsift.operators.evaluation import (
    compute_label_delays,
    count_outcome_transitions,
)
from cardsift.operators.fraud_history import compute_point_in_time_history
from cardsift.operators.scoring import baseline_labels
from cardsift.sources.inputs import read_input, read_inputs
from cardsift.sources.outputs import Outputs


def label_ground_truth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each transaction row a baseline label using the operational rules.

    Overwrites the CSV table ``baseline_labels``, which contains no features or scores, so that the labels can be
    withheld from the classifiers under test. The investigators' ``ground_truth`` table is not modified.
    """
    labels = baseline_labels(read_input(spark, data_dir, "card_transactions"))
    Outputs(spark, output_dir).table("baseline_labels", "csv").replace(labels)
    return labels


def apply_label_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert investigators' label reviews into ``reviewed_truth``, which is initialized from the ground truth.

    A transaction's latest review sets or withdraws its label, unless the label is newer. Reviews may be duplicated or
    arrive out of order. Returns the active labels.
    """
    truth, reviews = read_inputs(spark, data_dir, "ground_truth", "label_reviews")
    table = Outputs(spark, output_dir).keyed_table("reviewed_truth", "transaction_id")
    table.upsert(
        merges.build_review_upserts(
            table.create_once(lambda: merges.init_label_table(truth)), reviews
        )
    )
    return merges.get_active_labels(table.read())


def restate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each version's outcome transitions after label reviews are applied; 'NONE' means no label."""
    return count_outcome_transitions(
        *read_inputs(
            spark, data_dir, "ground_truth", "label_reviews", "recorded_predictions"
        )
    )


def label_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay in days from payment to label for each class, with the cumulative share of labels received.

    If fraud is confirmed later than other classes, metrics for recent days overstate a classifier's performance. This
    report shows how long that bias lasts.
    """
    return compute_label_delays(
        *read_inputs(spark, data_dir, "card_transactions", "ground_truth")
    )


def derive_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time customer and merchant fraud history for each deduplicated transaction, as of its payment.

    A label is valid from when it is assigned until a review changes or withdraws it, and never counts toward its own
    transaction. The counts can therefore be used as classifier features without data leakage.
    """
    return compute_point_in_time_history(
        *read_inputs(
            spark, data_dir, "card_transactions", "ground_truth", "label_reviews"
        )
    )
