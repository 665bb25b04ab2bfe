"""DuckDB SQL for the expected output of the prediction and model call streams after they have processed all input."""

from cardsift.plans import shared_sql as sql
from cardsift.plans.model_service_sql import PARSED_CALLS

TIMELY_OUTCOMES = f"""
    SELECT DISTINCT prediction_id, transaction_id, model_version, true_label AS truth, classification AS prediction,
           {sql.outcome("true_label", "classification")} AS outcome
    FROM recorded_predictions JOIN ground_truth USING (transaction_id)
    WHERE labeled_at BETWEEN predicted_at - INTERVAL 7 DAYS AND predicted_at + INTERVAL 30 DAYS"""

TOKEN_RATE = f"""
    SELECT time_bucket(INTERVAL 15 MINUTES, called_at) - back * INTERVAL 15 MINUTES AS window_start, model_version,
           count(*) AS calls, count(error_code) AS failed, {sql.total("tokens")} AS total_tokens,
           failed >= 3 AND failed >= calls / 2 AS outage
    FROM (SELECT DISTINCT call_id, called_at, model_version, error_code, total_tokens AS tokens FROM {PARSED_CALLS}),
         range(4) quarters(back)
    GROUP BY 1, 2"""
