"""ML jobs: rule weights, rule discovery, classifiers, segmentation and anomaly detection. Duplicates count once."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from cardsift.functions.clock import timestamp_literal
from cardsift.functions.labels import LABELS, SUSPICIOUS_THRESHOLD, severity_to_label
from cardsift.functions.rules import OPERATIONAL_RULES
from cardsift.learning import classifier, discovery, quality, segments, weights
from cardsift.learning.anomalies import anomaly_scores
from cardsift.operators.evaluation import labelled, get_latest_predictions, with_actuals
from cardsift.operators.profiles import attach_profiles
from cardsift.operators.ranking import with_top_flag
from cardsift.operators.rows import with_columns_evaluated_once
from cardsift.operators.rule_analysis import count_firing_patterns
from cardsift.session import run_concurrently
from cardsift.sources.inputs import read_input, read_inputs
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import FEATURES, PROFILE_FIELDS
from cardsift.sources.scratch import materialize

# Data before this date is the training set; the rest is the holdout set.
HOLDOUT_START = "2025-03-01"
ALERT_PROBABILITY_THRESHOLD = 0.5


def tune_rule_weights(
    spark: SparkSession, data_dir: str, *, step: int = 5
) -> DataFrame:
    """Tune the manual operational rule weights in increments of ``step`` until misclassifications stop decreasing."""
    patterns = count_firing_patterns(
        *read_inputs(spark, data_dir, "card_transactions", "ground_truth"),
        OPERATIONAL_RULES,
    )
    return weights.tune_weights(patterns, OPERATIONAL_RULES, step)


def learn_rule_weights(
    spark: SparkSession, data_dir: str, *, penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression to estimate each operational rule's weight as interpretable log odds."""
    patterns = count_firing_patterns(
        *read_inputs(spark, data_dir, "card_transactions", "ground_truth"),
        OPERATIONAL_RULES,
    )
    return weights.fit_logistic_weights(patterns, OPERATIONAL_RULES, penalty)


def train_fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hold_out_from: str = HOLDOUT_START,
) -> DataFrame:
    """Train a fourth model version that needs no LLM, and score transactions from ``hold_out_from`` onward.

    Training uses only transactions and labels before that date. The model is saved as ``fraud_classifier.json`` and
    reloaded for scoring. ``held_out_quality.json`` compares it with the operational rule score.
    """
    outputs = Outputs(spark, output_dir)
    transactions, truth = read_inputs(
        spark, data_dir, "card_transactions", "ground_truth"
    )
    _train_and_save(outputs, transactions, truth, hold_out_from)

    model = classifier.Model(**outputs.load("fraud_classifier"))
    predictions = classifier.with_probabilities(
        _select_holdout(transactions, hold_out_from), model
    )
    score_columns = [
        expr("probabilities[1] AS probability"),
        OPERATIONAL_RULES.score().alias("risk_score"),
    ]
    scored = outputs.store(
        "learned_scores", predictions.select("transaction_id", *score_columns)
    )
    outputs.report(
        "held_out_quality",
        quality.compare_with_rules(scored.join(with_actuals(truth), "transaction_id")),
    )
    return scored.selectExpr(
        "transaction_id",
        "probability",
        f"probability >= {ALERT_PROBABILITY_THRESHOLD} AS flagged",
    )


def explain_learned_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hold_out_from: str = HOLDOUT_START,
    reasons: int = 3,
) -> DataFrame:
    """Return the top reasons for each classifier alert, analogous to ``risk_factors`` for the rule scores.

    Uses the model that ``train_fraud_classifier`` saved in the output directory, training and saving one first if it
    is missing. Reasons are ranked by their log-odds contribution relative to a typical training transaction;
    ``top_contribution`` is the contribution of the first reason.
    """
    outputs = Outputs(spark, output_dir)
    transactions = read_input(spark, data_dir, "card_transactions")
    if not outputs.has("fraud_classifier"):
        _train_and_save(
            outputs,
            transactions,
            read_input(spark, data_dir, "ground_truth"),
            hold_out_from,
        )
    model = classifier.Model(**outputs.load("fraud_classifier"))
    scored = classifier.with_probabilities(
        _select_holdout(transactions, hold_out_from), model
    )
    alerts = with_columns_evaluated_once(
        scored, probability=expr("probabilities[1]")
    ).filter(f"probability >= {ALERT_PROBABILITY_THRESHOLD}")
    return classifier.with_explanations(alerts, model, reasons).selectExpr(
        "transaction_id",
        "probability",
        "risk_factors",
        "get(contributions, 0) AS top_contribution",
    )


def distill_model_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    teacher: str = "v1",
    hold_out_from: str = HOLDOUT_START,
) -> DataFrame:
    """Train a student model on the ``teacher`` version's labels, and label all other transactions without paid calls.

    The model is saved as ``student.json``. ``teacher_agreement.json`` reports its agreement rate on the holdout labels.
    """
    outputs = Outputs(spark, output_dir)
    transactions, predictions = read_inputs(
        spark, data_dir, "card_transactions", "recorded_predictions"
    )
    teacher_predictions = get_latest_predictions(
        predictions.filter(col("model_version") == teacher)
    )
    dataset = materialize(
        transactions.select("transaction_id", *FEATURES, "ts")
        .dropDuplicates(["transaction_id"])
        .join(
            teacher_predictions.selectExpr(
                "transaction_id", "predicted_severity AS label"
            ),
            "transaction_id",
            "left",
        )
    )
    is_training_row = isnotnull("label") & (
        col("ts") < timestamp_literal(hold_out_from)
    )
    model = classifier.train(dataset.filter(is_training_row), len(LABELS))
    outputs.save("student", asdict(model))

    student_predictions = classifier.with_probabilities(
        dataset.filter(~is_training_row), model
    ).select(
        "transaction_id",
        severity_to_label("label").alias("teacher_label"),
        severity_to_label(
            "int(array_position(probabilities, array_max(probabilities)) - 1)"
        ).alias("student_label"),
        expr("array_max(probabilities) AS confidence"),
    )
    student_labels = outputs.store("student_labels", student_predictions)
    agreement_exprs = [
        "count(teacher_label) AS held_out",
        "avg(int(student_label = teacher_label)) AS agreement",
    ]
    outputs.report(
        "teacher_agreement",
        student_labels.selectExpr(*agreement_exprs).first().asDict(),
    )
    return student_labels


def discover_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    hold_out_from: str = HOLDOUT_START,
    max_rules: int = discovery.SearchConfig.max_rules,
    max_conditions: int = discovery.SearchConfig.max_conditions,
    beam_width: int = discovery.SearchConfig.beam_width,
) -> DataFrame:
    """Discover interpretable rules that detect the false negatives of the operational rules.

    Returns one row per rule with its SQL condition, weight and reason, plus its training and holdout metrics on the
    labelled transactions that the operational rules don't flag. Profiles are joined as of ``hold_out_from``.
    """
    transactions, truth, profiles = read_inputs(
        spark, data_dir, "card_transactions", "ground_truth", "customer_profiles"
    )
    cutoff = timestamp_literal(hold_out_from)
    unflagged = transactions.filter(OPERATIONAL_RULES.score() < SUSPICIOUS_THRESHOLD)
    eligible = labelled(unflagged, truth).filter(
        (col("ts") >= cutoff) | (col("labeled_at") < cutoff)
    )
    enriched = attach_profiles(
        eligible,
        profiles.filter(col("updated_at") < cutoff),
        "keep",
        traffic=transactions,
    )
    dataset = materialize(
        enriched.select(
            *FEATURES,
            *PROFILE_FIELDS,
            "actual",
            (col("ts") >= cutoff).alias("held_out"),
        )
    )
    rules = discovery.discover(
        dataset.filter("NOT held_out"),
        discovery.SearchConfig(max_rules, max_conditions, beam_width),
    )
    return quality.rule_report(dataset, rules)


def segment_customers(
    spark: SparkSession, data_dir: str, *, groups: int = 5, min_transactions: int = 5
) -> DataFrame:
    """Cluster customers into peer groups by activity, spend and risk behaviour, so that limits can be set per group."""
    customer_features = segments.build_customer_features(
        read_input(spark, data_dir, "card_transactions"), min_transactions
    )
    return segments.cluster_customers(customer_features, groups)


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percent: int = 1,
) -> DataFrame:
    """Compute an anomaly score per transaction and flag the top ``percent``, to surface fraud that no rule covers.

    Scoring is unsupervised; labels are only used for the ranking metrics in ``anomaly_quality.json``.
    """
    transactions, truth = read_inputs(
        spark, data_dir, "card_transactions", "ground_truth"
    )
    scores = anomaly_scores(transactions)
    labelled_scores = scores.join(with_actuals(truth), "transaction_id")
    flagged, ranking_metrics = run_concurrently(
        spark,
        lambda: with_top_flag(
            scores, "anomaly_score", "transaction_id", percent, "is_anomaly"
        ),
        lambda: quality.evaluate_rankings(
            labelled_scores, anomaly_score="anomaly_score"
        ),
    )
    Outputs(spark, output_dir).report("anomaly_quality", ranking_metrics)
    return flagged


def _train_and_save(
    outputs: Outputs, transactions: DataFrame, truth: DataFrame, hold_out_from: str
) -> None:
    cutoff = timestamp_literal(hold_out_from)
    training_set = labelled(
        transactions.filter(col("ts") < cutoff),
        truth.filter(col("labeled_at") < cutoff),
    )
    outputs.save(
        "fraud_classifier",
        asdict(
            classifier.train(
                training_set.selectExpr("*", "int(actual) AS label"), classes=2
            )
        ),
    )


def _select_holdout(transactions: DataFrame, hold_out_from: str) -> DataFrame:
    return (
        transactions.filter(col("ts") >= timestamp_literal(hold_out_from))
        .select("transaction_id", *FEATURES)
        .distinct()
    )
