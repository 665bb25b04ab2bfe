"""End-to-end experiment that compares model classification guided by rules with that guided by customer profiles."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from cardsift.functions.labels import is_positive, outcome, confusion_counts
from cardsift.inference.runs import run_per_version, stored_predictions
from cardsift.inference.service import ModelService
from cardsift.operators.evaluation import VERSIONS, unpivot_confusion_counts
from cardsift.operators.profiles import attach_profiles, deduplicate_and_attach_profiles
from cardsift.operators.rows import is_unique, with_placeholder_rows
from cardsift.operators.scoring import baseline_labels, with_both_scores
from cardsift.operators.skew import in_small_tasks
from cardsift.session import run_concurrently
from cardsift.sources.inputs import read_input, read_inputs
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import MEMORY_FILE_SCHEMA, TRANSACTION_SCHEMA

# Columns that each version adds to its outcome table and to the comparison table, in addition to its label.
_OUTCOME_EXTRA_COLUMNS = {"v1": [], "v2": ["risk_score"], "v3": ["behavioral_score"]}
_COMPARISON_EXTRA_COLUMNS = {
    "v1": [],
    "v2": [],
    "v3": ["behavioral_score", "risk_factors"],
}


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelService | None = None,
) -> DataFrame:
    """Label deduplicated transactions with the rules, classify them with all three versions, and write the evaluation.

    Writes ``inputs``, ``truth``, ``predictions_<version>``, ``outcomes_<version>``, ``confusion_matrices`` and the CSV
    table ``comparison``. A rerun with the same ``output_dir`` resumes from the original input snapshot, sends only
    unanswered requests, and skips tables whose predictions have not changed. Uses stub clients if no ``model`` is
    given.

    Returns each version's confusion counts and number of ``unclassified`` transactions. Failed requests count as
    unclassified and have no outcome in any table; they are listed in ``failed_requests_<version>`` and counted in
    ``calls_<version>.json``. Version 2 receives the score that defines the ground truth, so its perfect result is only
    a sanity check of the pipeline.
    """
    outputs = Outputs(spark, output_dir)
    transactions, profiles = run_concurrently(
        spark,
        lambda: read_input(spark, data_dir, "card_transactions", TRANSACTION_SCHEMA),
        lambda: read_input(spark, data_dir, "customer_profiles", MEMORY_FILE_SCHEMA),
    )
    inputs = outputs.table("inputs").create_once(
        lambda: deduplicate_and_attach_profiles(transactions, profiles)
    )
    classify = partial(
        stored_predictions,
        outputs,
        inputs,
        unique_ids=is_unique(inputs, "transaction_id"),
    )

    # The ground truth labels are not passed to the classifiers.
    truth, predictions = run_concurrently(
        spark,
        lambda: outputs.table("truth").create_once(lambda: baseline_labels(inputs)),
        lambda: run_per_version(spark, model, classify),
    )

    def run_stage(
        name: str, build_df: Callable[[], DataFrame], file_format: str = "parquet"
    ) -> DataFrame:
        revisions = [table.revision for table in predictions.values()]
        return outputs.table(name, file_format).create_once(
            build_df, prediction_revisions=revisions
        )

    joined = run_stage(
        "truth_and_predictions", partial(_join_predictions_to_truth, outputs, truth)
    )
    run_concurrently(
        spark,
        *(
            partial(
                run_stage,
                f"outcomes_{version}",
                partial(_select_outcomes, joined, version),
            )
            for version in VERSIONS
        ),
        partial(
            run_stage,
            "confusion_matrices",
            lambda: unpivot_confusion_counts(_aggregate_outcomes(joined, "not_legit")),
        ),
        partial(run_stage, "comparison", partial(_select_comparison, joined), "csv"),
    )
    outputs.table("comparison").write_manifest()
    return _aggregate_outcomes(joined, "flagged")


def profile_rules_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts of the behavioral rules against the operational rules on deduplicated transactions.

    This gives, without any model calls, the result version 3 would get in ``run_experiment`` if the model never
    overrode its thresholds. Transactions without a profile are ``unclassified``.
    """
    transactions, profiles = read_inputs(
        spark, data_dir, "card_transactions", "customer_profiles"
    )
    scored = with_both_scores(attach_profiles(transactions, profiles, "keep"))
    decisions = scored.select(
        "transaction_id",
        is_positive("operational_band").alias("actual"),
        when(col("has_profile"), is_positive("behavioral_band")).alias("predicted"),
    )
    return decisions.distinct().agg(
        *confusion_counts(), expr("count_if(predicted IS NULL) AS unclassified")
    )


def _join_predictions_to_truth(outputs: Outputs, truth: DataFrame) -> DataFrame:
    """Left join each version's predictions to the ground truth. This is the only join in the evaluation.

    ``<version>_answered`` is false for a failed request and null if no request was made.

    Every table has one row per transaction, so no skew handling is needed. Each task sorts its partition of all four
    tables, whose labels and reasons expand to many times their compressed size, so partitions are sized by row count.
    """
    repartition_by_id = partial(
        in_small_tasks, keys=["transaction_id"], row_count=truth.count()
    )
    joined = repartition_by_id(truth)
    for version in VERSIONS:
        predictions = outputs.table(f"predictions_{version}")
        extra_columns = dict.fromkeys(
            _OUTCOME_EXTRA_COLUMNS[version] + _COMPARISON_EXTRA_COLUMNS[version]
        )
        requests = predictions.read().selectExpr(
            "transaction_id",
            f"true AS {version}_answered",
            "classification",
            *extra_columns,
        )
        if predictions.notes["failed_requests"]:
            failed_requests = outputs.table(f"failed_requests_{version}").read()
            unanswered = failed_requests.selectExpr(
                "transaction_id", f"false AS {version}_answered"
            )
            requests = requests.unionByName(unanswered, allowMissingColumns=True)
        # Rename after repartitioning: Spark raises a shuffle directly below a join to the session's partition count.
        labels = repartition_by_id(requests).withColumnRenamed(
            "classification", f"{version}_label"
        )
        joined = joined.join(labels.hint("merge"), "transaction_id", "left")
    return joined


def _select_outcomes(joined: DataFrame, version: str) -> DataFrame:
    return joined.filter(f"{version}_answered").select(
        "transaction_id",
        col("true_label").alias("truth"),
        col(f"{version}_label").alias("prediction"),
        *_OUTCOME_EXTRA_COLUMNS[version],
        outcome("true_label", f"{version}_label").alias("outcome"),
    )


def _select_comparison(joined: DataFrame) -> DataFrame:
    columns = []
    for version in VERSIONS:
        outcome_col = when(
            expr(f"{version}_answered IS NOT false"),
            outcome("true_label", f"{version}_label"),
        )
        columns += [f"{version}_label", outcome_col.alias(f"{version}_outcome")]
    extra_columns = (
        name for version in VERSIONS for name in _COMPARISON_EXTRA_COLUMNS[version]
    )
    return joined.select("transaction_id", "true_label", *columns, *extra_columns)


def _aggregate_outcomes(joined: DataFrame, policy: str) -> DataFrame:
    stack_args = ", ".join(
        f"'{version}', {version}_label, {version}_answered" for version in VERSIONS
    )
    stacked = joined.selectExpr(
        "true_label",
        f"stack({len(VERSIONS)}, {stack_args}) AS (model_version, label, answered)",
    )
    decisions = stacked.select(
        "model_version",
        is_positive("true_label", policy).alias("actual"),
        when(col("answered"), is_positive("label", policy)).alias("predicted"),
    )
    by_version = with_placeholder_rows(decisions, model_version=VERSIONS).groupBy(
        "model_version"
    )
    return by_version.agg(
        *confusion_counts(), expr("count(actual) - count(predicted) AS unclassified")
    )
