"""DuckDB reference SQL for the output of the transaction streams after all input is processed."""

from cardsift.plans import shared_sql as sql

OPERATIONAL_AND_BEHAVIORAL_SCORES = f"""
    SELECT transaction_id, customer_id, {sql.RISK_SCORE} AS risk_score, {sql.band("risk_score")} AS operational_band,
           {sql.BEHAVIORAL_SCORE} AS behavioral_score, {sql.band("behavioral_score")} AS behavioral_band
    FROM card_transactions LEFT JOIN {sql.CURRENT_PROFILES} USING (customer_id)"""

CLASSIFIED_ARRIVALS = f"""
    SELECT transaction_id, risk_score, {sql.band("risk_score")} AS classification,
           if(risk_score >= 30, 5, 3)::BIGINT AS output_tokens
    FROM {sql.SCORED_TRANSACTIONS}"""

HOURLY_RISK = f"""
    SELECT date_trunc('hour', ts) AS hour_start, {sql.band("risk_score")} AS rule_label, count(*) AS n,
           {sql.total(sql.CENTS)} AS amount_cents
    FROM {sql.SCORED_TRANSACTIONS} WHERE received_at <= ts + INTERVAL 24 HOURS GROUP BY ALL"""

PROFILE_MEMORY = f"FROM {sql.learned_profiles(sql.TRANSACTIONS)}"
