"""DuckDB reference queries for the expected output of the evaluation jobs."""

from cardsift.plans import shared_sql as sql

OUTCOMES = f"""
    SELECT model_version, transaction_id, true_label AS truth, classification AS prediction, score,
           {sql.outcome("true_label", "classification")} AS outcome
    FROM recorded_predictions JOIN ground_truth USING (transaction_id)"""

COMPARISON = f"""
    SELECT g.transaction_id, true_label,
           a.classification AS v1_label, {sql.outcome("true_label", "a.classification")} AS v1_outcome,
           b.classification AS v2_label, {sql.outcome("true_label", "b.classification")} AS v2_outcome,
           c.classification AS v3_label, {sql.outcome("true_label", "c.classification")} AS v3_outcome,
           c.score AS behavioral_score, c.risk_factors
    FROM ground_truth g
    LEFT JOIN recorded_predictions a ON a.transaction_id = g.transaction_id AND a.model_version = 'v1'
    LEFT JOIN recorded_predictions b ON b.transaction_id = g.transaction_id AND b.model_version = 'v2'
    LEFT JOIN recorded_predictions c ON c.transaction_id = g.transaction_id AND c.model_version = 'v3'"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in ("true_label", "v1_label", "v2_label", "v3_label", "risk_factors")
)
PUBLISHED_COMPARISON = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM ({COMPARISON})"

_PREDICTIONS_LEFT_JOIN_TRUTH = (
    "recorded_predictions LEFT JOIN ground_truth USING (transaction_id)"
)

CONFUSION_CELLS = f"""
    SELECT model_version, actual, predicted, cell,
           count(labeled_at) FILTER (WHERE (true_label IS DISTINCT FROM 'LEGIT')::INT = actual
                                       AND (classification IS DISTINCT FROM 'LEGIT')::INT = predicted) AS n
    FROM {_PREDICTIONS_LEFT_JOIN_TRUTH},
         (VALUES (0, 0, 'TN'), (0, 1, 'FP'), (1, 0, 'FN'), (1, 1, 'TP')) cells(actual, predicted, cell)
    GROUP BY ALL"""

_POLICIES = {
    "flagged": sql.positive("{0}"),
    "not_legit": "{0} IS DISTINCT FROM 'LEGIT'",
    "fraud_only": "{0} IS NOT DISTINCT FROM 'FRAUD'",
}
OUTCOMES_BY_POLICY = " UNION ALL ".join(
    f"""SELECT model_version, '{policy}' AS policy, {sql.outcome_counts()}
        FROM (SELECT model_version, if(labeled_at IS NULL, NULL, {predicate.format("true_label")}) AS actual,
                     {predicate.format("classification")} AS predicted
              FROM {_PREDICTIONS_LEFT_JOIN_TRUTH})
        GROUP BY model_version""" for policy, predicate in _POLICIES.items()
)

COVERAGE = f"""
    SELECT model_version, count(*) AS prediction_rows, count(*) - count(DISTINCT prediction_id) AS repeated_rows,
           count(DISTINCT prediction_id) - count(DISTINCT transaction_id) AS rerun_rows,
           count(DISTINCT transaction_id) FILTER (WHERE labeled_at IS NOT NULL) AS matched,
           count(DISTINCT transaction_id) FILTER (WHERE labeled_at IS NULL) AS without_truth,
           (SELECT count(*) FROM ground_truth) - matched AS without_prediction
    FROM {_PREDICTIONS_LEFT_JOIN_TRUTH} GROUP BY model_version"""
