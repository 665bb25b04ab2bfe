"""DuckDB reference query for the prediction log after a run with the stub clients. New IDs are arbitrary, so omitted."""

from cardsift.plans import shared_sql as sql
from cardsift.plans.classification_sql import (
    MODEL_ONLY_PREDICTIONS,
    PROFILE_GUIDED_PREDICTIONS,
    RULE_GUIDED_PREDICTIONS,
)

LATEST_RUNS = f"""
    WITH runs AS (
        SELECT model_version, transaction_id, prediction_id, classification, score, risk_factors
        FROM recorded_predictions
        UNION SELECT 'v1', transaction_id, NULL, classification, NULL, NULL FROM ({MODEL_ONLY_PREDICTIONS})
        UNION SELECT 'v2', transaction_id, NULL, classification, risk_score, risk_factors
              FROM ({RULE_GUIDED_PREDICTIONS})
        UNION SELECT 'v3', transaction_id, NULL, classification, behavioral_score, risk_factors
              FROM ({PROFILE_GUIDED_PREDICTIONS}))
    SELECT model_version, transaction_id, classification, score, risk_factors, prediction_id IS NULL AS fresh,
           count(*) OVER pair AS runs,
           if(labeled_at IS NULL, NULL, {sql.outcome("true_label", "classification")}) AS outcome
    FROM runs LEFT JOIN ground_truth USING (transaction_id)
    WINDOW pair AS (PARTITION BY model_version, transaction_id)
    QUALIFY row_number() OVER (pair ORDER BY prediction_id DESC NULLS FIRST) = 1"""
