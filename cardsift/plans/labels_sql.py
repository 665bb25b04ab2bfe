"""DuckDB reference queries for the label jobs."""

from cardsift.plans import shared_sql as sql

BASELINE_LABELS = f"SELECT transaction_id, {sql.band(sql.RISK_SCORE)} AS true_label FROM card_transactions"

REVIEWED_TRUTH = """
    WITH deciding AS (
        FROM label_reviews
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1),
    applied AS (
        FROM deciding LEFT JOIN ground_truth USING (transaction_id)
        WHERE labeled_at IS NULL OR labeled_at <= reviewed_at)
    SELECT transaction_id, true_label, labeled_at, 'kept' AS merge_action
    FROM ground_truth ANTI JOIN applied USING (transaction_id)
    UNION ALL
    SELECT transaction_id, new_label, reviewed_at, if(labeled_at IS NULL, 'inserted', 'updated')
    FROM applied WHERE NOT withdrawn"""

OUTCOME_TRANSITIONS = f"""
    SELECT model_version,
           if(b.transaction_id IS NULL, 'NONE', {sql.outcome("b.true_label", "classification")}) AS outcome_before,
           if(a.transaction_id IS NULL, 'NONE', {sql.outcome("a.true_label", "classification")}) AS outcome_after,
           count(*) AS n
    FROM {sql.LATEST_PREDICTIONS} p
    LEFT JOIN ground_truth b ON b.transaction_id = p.transaction_id
    LEFT JOIN ({REVIEWED_TRUTH}) a ON a.transaction_id = p.transaction_id
    GROUP BY ALL"""

LABEL_DELAYS = f"""
    SELECT truth_class, delay_days, count(*) AS labels, share_arrived
    FROM (SELECT {sql.label_class("true_label")} AS truth_class, (labeled_at::DATE - ts::DATE)::INT AS delay_days,
                 cume_dist() OVER (PARTITION BY truth_class ORDER BY delay_days) AS share_arrived
          FROM {sql.LABELLED_TRANSACTIONS})
    GROUP BY ALL"""


def _record(entity: str) -> str:
    prior_labels = f"""FROM spans s WHERE s.{entity}_id = t.{entity}_id AND s.transaction_id <> t.transaction_id
                 AND s.given_at < t.ts AND t.ts <= s.ended_at"""
    return f"""if({entity}_id IS NULL, NULL, (SELECT count(*) {prior_labels})) AS {entity}_labelled,
               if({entity}_id IS NULL, NULL, (SELECT count(*) {prior_labels} AND upper(label) = 'FRAUD')) AS {entity}_frauds"""


FRAUD_HISTORY = f"""
    WITH verdicts AS (
        SELECT transaction_id, labeled_at AS given_at, NULL AS review_id, true_label AS label, false AS withdrawn
        FROM ground_truth
        UNION SELECT transaction_id, reviewed_at, review_id, new_label, withdrawn FROM label_reviews),
    spans AS (
        SELECT transaction_id, customer_id, merchant_id, label, given_at,
               lead(given_at, 1, TIMESTAMP 'infinity')
                   OVER (PARTITION BY transaction_id ORDER BY given_at, review_id NULLS FIRST) AS ended_at
        FROM verdicts JOIN {sql.TRANSACTIONS} USING (transaction_id) QUALIFY NOT withdrawn)
    SELECT transaction_id, {_record("customer")}, {_record("merchant")} FROM {sql.TRANSACTIONS} t"""
