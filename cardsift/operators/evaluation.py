"""Evaluate predictions against ground truth labels."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, col, count_if, expr, when

from cardsift.functions.labels import (
    OUTCOMES,
    ALERT_POLICIES,
    is_positive,
    severity_to_label,
    outcome,
    confusion_counts,
    label_to_severity,
)
from cardsift.functions.literals import sql_text
from cardsift.operators.merges import build_review_upserts, init_label_table
from cardsift.operators.rows import collect_summary, get_latest_records
from cardsift.operators.skew import left_join_details, lookup_join

VERSIONS = ("v1", "v2", "v3")
# Prediction columns required by ``select_outcome_rows``.
EVALUATION_COLUMNS = ["model_version", "transaction_id", "classification", "score"]


def with_actuals(truth: DataFrame) -> DataFrame:
    """Add ``actual`` (whether the label is positive) and ``actual_severity`` to the ground truth."""
    return truth.withColumns(
        {
            "actual": is_positive("true_label"),
            "actual_severity": label_to_severity("true_label"),
        }
    )


def labelled(
    transactions: DataFrame, truth: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate transactions and join them to the ground truth, including the ``with_actuals`` columns."""
    return transactions.dropDuplicates(["transaction_id"]).join(
        with_actuals(truth), "transaction_id", how
    )


def compute_label_delays(transactions: DataFrame, truth: DataFrame) -> DataFrame:
    """Count ``labels`` by class and calendar days since payment, with each class's cumulative ``share_arrived``."""
    delay = expr("datediff(to_date(labeled_at), to_date(ts)) AS delay_days")
    grouped = labelled(transactions, truth).groupBy(
        severity_to_label("actual_severity", "OTHER").alias("truth_class"), delay
    )
    cumulative_sql = "sum(labels) OVER (PARTITION BY truth_class ORDER BY delay_days)"
    share_sql = f"{cumulative_sql} / sum(labels) OVER (PARTITION BY truth_class) AS share_arrived"
    return grouped.agg(expr("count(1) AS labels")).selectExpr("*", share_sql)


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per transaction and version, with a ``predicted`` flag and ``predicted_severity``.

    Deriving these columns first lets most reports shuffle a few bytes per prediction instead of free text.
    """
    derived_cols = {
        "predicted": is_positive("classification"),
        "predicted_severity": label_to_severity("classification"),
    }
    return get_latest_records(
        predictions.withColumns(derived_cols),
        ["transaction_id", "model_version"],
        "prediction_id",
    )


def get_labelled_predictions(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner join the latest predictions to the ground truth, including the ``with_actuals`` columns."""
    return get_latest_predictions(predictions).join(
        with_actuals(truth), "transaction_id"
    )


def with_truth(
    predictions: DataFrame, truth: DataFrame, may_have_hot_ids: bool = True
) -> DataFrame:
    """Add ``true_label`` and ``outcome`` to every prediction; the outcome is null if no ground truth row matches."""
    labels = truth.selectExpr("transaction_id", "true_label", "true AS has_truth")
    if may_have_hot_ids:
        joined = lookup_join(predictions, labels, ["transaction_id"], "transaction_id")
    else:
        joined = predictions.join(labels, "transaction_id", "left")
    return joined.withColumn(
        "outcome", when(col("has_truth"), outcome("true_label", "classification"))
    )


def select_outcome_rows(predictions_with_truth: DataFrame) -> DataFrame:
    """Return the ``with_truth`` rows that have ground truth, with ``truth``, ``prediction`` and ``outcome`` columns."""
    return predictions_with_truth.filter("has_truth").selectExpr(
        "model_version",
        "transaction_id",
        "true_label AS truth",
        "classification AS prediction",
        "score",
        "outcome",
    )


def outcome_totals(outcomes: DataFrame) -> DataFrame:
    """Count ``tp``, ``tn``, ``fp`` and ``fn`` per ``model_version`` from the ``outcome`` column."""
    count_exprs = (
        expr(f"count_if(outcome = '{name.upper()}') AS {name}") for name in OUTCOMES
    )
    return outcomes.groupBy("model_version").agg(*count_exprs)


def observe_totals(
    outcomes: DataFrame, expected_versions: Sequence[str] = VERSIONS
) -> tuple[DataFrame, Callable[[], list]]:
    """Return the observed DataFrame and a function that returns its ``outcome_totals`` as dicts after an action runs.

    The ``expected_versions`` are counted during that action. An extra pass runs only if other versions are present.
    """
    observation = Observation()
    is_unexpected = ~col("model_version").isin(*expected_versions)
    counts_template = ", ".join(
        f"count_if(model_version = {{0}} AND outcome = '{name.upper()}') AS {name}"
        for name in OUTCOMES
    )
    totals_template = f"if(any(model_version = {{0}}), struct({{0}} AS model_version, {counts_template}), NULL)"
    metrics = [
        expr(totals_template.format(sql_text(version))) for version in expected_versions
    ]

    def get_totals() -> list[dict]:
        rows = [row for row in observation.get["expected"] if row]
        if observation.get["others"]:
            rows += collect_summary(
                outcome_totals(outcomes.filter(is_unexpected)), "versions"
            )
        return [row.asDict() for row in sorted(rows)]

    return (
        outcomes.observe(
            observation,
            array(metrics).alias("expected"),
            count_if(is_unexpected).alias("others"),
        ),
        get_totals,
    )


def observe_summary(df: DataFrame) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a function that returns its row count and column names after an action runs."""
    observation = Observation()
    return df.observe(
        observation, expr("count(1) AS rows")
    ), lambda: observation.get | {"columns": df.columns}


def count_outcomes(
    truth: DataFrame,
    predictions: DataFrame,
    policies: Sequence[str] = tuple(ALERT_POLICIES),
) -> DataFrame:
    """Count ``tp``, ``tn``, ``fp`` and ``fn`` per ``model_version`` and ``policy``; versions with no labels get zeros."""
    actual_cols = [
        is_positive("true_label", policy).alias(f"actual_{policy}")
        for policy in policies
    ]
    predicted_cols = [
        is_positive("classification", policy).alias(f"predicted_{policy}")
        for policy in policies
    ]
    decisions = predictions.select("transaction_id", "model_version", *predicted_cols)
    joined = lookup_join(
        decisions,
        truth.select("transaction_id", *actual_cols),
        ["transaction_id"],
        "transaction_id",
    )
    stack_args = ", ".join(
        f"'{policy}', actual_{policy}, predicted_{policy}" for policy in policies
    )
    by_policy = joined.selectExpr(
        "model_version",
        f"stack({len(policies)}, {stack_args}) AS (policy, actual, predicted)",
    )
    return by_policy.groupBy("model_version", "policy").agg(*confusion_counts())


def confusion_cells(
    truth: DataFrame, predictions: DataFrame, policy: str = "not_legit"
) -> DataFrame:
    """Return the four cells of each version's confusion matrix, including zero counts."""
    return unpivot_confusion_counts(count_outcomes(truth, predictions, [policy]))


def unpivot_confusion_counts(counts: DataFrame) -> DataFrame:
    """Unpivot each version's ``tp``, ``tn``, ``fp`` and ``fn`` into four rows."""
    stack_args = ", ".join(
        f"{int(actual)}, {int(predicted)}, '{name.upper()}', {name}"
        for name, (actual, predicted) in OUTCOMES.items()
    )
    return counts.selectExpr(
        "model_version",
        f"stack({len(OUTCOMES)}, {stack_args}) AS (actual, predicted, cell, n)",
    )


def split_by_version(predictions: DataFrame) -> dict[str, DataFrame]:
    """Split recorded predictions by version for ``side_by_side``; v3 also includes its score and risk factors."""
    extra_cols = {"v3": ("score AS behavioral_score", "risk_factors")}
    return {
        version: predictions.filter(col("model_version") == version).selectExpr(
            "transaction_id", "classification", *extra_cols.get(version, ())
        )
        for version in VERSIONS
    }


def side_by_side(
    truth: DataFrame,
    predictions_by_version: Mapping[str, DataFrame],
    policy: str = "flagged",
) -> DataFrame:
    """Return every ground truth row with ``<version>_label``, ``<version>_outcome`` and any extra prediction columns.

    A missing prediction counts as negative. All joins use the same join key, so each table is shuffled at most once.
    """
    renamed_dfs, version_cols, extra_cols = [], [], []
    for version, predictions in predictions_by_version.items():
        label_col = f"{version}_label"
        renamed_dfs.append(predictions.withColumnRenamed("classification", label_col))
        version_cols += [
            label_col,
            outcome("true_label", label_col, policy).alias(f"{version}_outcome"),
        ]
        extra_cols += [
            name
            for name in predictions.columns
            if name not in ("transaction_id", "classification")
        ]
    joined = left_join_details(
        truth.select("transaction_id", "true_label"), renamed_dfs, "transaction_id"
    )
    return joined.select("transaction_id", "true_label", *version_cols, *extra_cols)


def compute_coverage(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count each version's duplicate rows, reruns, and transactions with and without ground truth."""
    runs = predictions.groupBy("model_version", "transaction_id", "prediction_id").agg(
        expr("count(1) AS copies")
    )
    per_transaction = runs.groupBy("model_version", "transaction_id").agg(
        expr("sum(copies) AS copies"), expr("count(1) AS runs")
    )
    counts = (
        per_transaction.join(
            truth.selectExpr("transaction_id", "true AS has_truth"),
            "transaction_id",
            "left",
        )
        .groupBy("model_version")
        .agg(
            expr("sum(copies) AS prediction_rows"),
            expr("sum(copies - runs) AS repeated_rows"),
            expr("sum(runs - 1) AS rerun_rows"),
            expr("count(has_truth) AS matched"),
            expr("count_if(has_truth IS NULL) AS without_truth"),
        )
    )
    return counts.withColumn(
        "without_prediction", truth.selectExpr("count(1)").scalar() - col("matched")
    )


def count_outcome_transitions(
    truth: DataFrame, reviews: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Count each version's latest predictions by their outcome before and after the reviews are applied."""
    actual = is_positive("true_label")
    revised_labels = build_review_upserts(init_label_table(truth), reviews).select(
        "transaction_id", "withdrawn", actual.alias("revised")
    )
    joined = (
        get_latest_predictions(predictions)
        .join(
            truth.select("transaction_id", actual.alias("before")),
            "transaction_id",
            "left",
        )
        .join(revised_labels, "transaction_id", "left")
        .withColumn(
            "after",
            expr(
                "CASE WHEN withdrawn IS NULL THEN before WHEN NOT withdrawn THEN revised END"
            ),
        )
    )
    outcome_template = "if({0} IS NULL, 'NONE', if({0}, if(predicted, 'TP', 'FN'), if(predicted, 'FP', 'TN')))"
    outcome_cols = [
        expr(outcome_template.format(stage)).alias(f"outcome_{stage}")
        for stage in ("before", "after")
    ]
    return joined.groupBy("model_version", *outcome_cols).agg(expr("count(1) AS n"))
