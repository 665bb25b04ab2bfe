"""DuckDB reference queries for the scoring jobs."""

from cardsift.plans import shared_sql as sql

_RULE_FLAGS = ", ".join(
    f"coalesce({condition}, false) AS {name}"
    for name, condition, _, _ in sql.OPERATIONAL_RULES
)

OPERATIONAL_SCORES = f"""
    SELECT transaction_id, {_RULE_FLAGS}, {sql.RISK_SCORE} AS risk_score, {sql.band("risk_score")} AS rule_label,
           {sql.reasons(sql.OPERATIONAL_RULES)} AS risk_factors
    FROM card_transactions"""

BEHAVIORAL_SCORES = f"""
    SELECT transaction_id, customer_id, profile_id IS NOT NULL AS has_profile,
           {sql.BEHAVIORAL_SCORE} AS behavioral_score, {sql.band("behavioral_score")} AS rule_label,
           {sql.reasons(sql.BEHAVIORAL_RULES)} AS risk_factors
    FROM card_transactions LEFT JOIN {sql.CURRENT_PROFILES} USING (customer_id)"""


def _column_by_name(name: str, *columns: str) -> str:
    return (
        f"CASE {name} "
        + " ".join(f"WHEN '{column}' THEN {column}" for column in columns)
        + " END"
    )


_STRING_COLUMNS = (
    "merchant_risk",
    "merchant_category",
    "merchant_country",
    "ip_country",
)

RULE_SET_SCORES = f"""
    WITH tested AS (
        SELECT transaction_id, rule_set, rule_id, weight, reason,
               {sql.number(_column_by_name("feature", "amount", "velocity_24h", "customer_age_days"))} AS figure,
               {_column_by_name("feature", *_STRING_COLUMNS)} AS word,
               {_column_by_name("feature", "device_changed", "card_present")} AS flag,
               CASE comparison WHEN 'gt' THEN figure > {sql.number("number_value")}
                               WHEN 'lt' THEN figure < {sql.number("number_value")}
                               WHEN 'eq' THEN word = text_value
                               WHEN 'ne' THEN word <> text_value
                               WHEN 'differs' THEN word <> {_column_by_name("text_value", *_STRING_COLUMNS)}
                               WHEN 'is_true' THEN flag
                               WHEN 'is_false' THEN NOT flag END AS fired
        FROM {sql.TRANSACTIONS}, risk_rules)
    SELECT transaction_id, rule_set, least(100, greatest(0, sum(if(fired, weight, 0))))::INT AS score,
           {sql.band("score")} AS rule_label,
           coalesce(string_agg(reason, ' | ' ORDER BY rule_id) FILTER (WHERE fired), '') AS risk_factors
    FROM tested GROUP BY transaction_id, rule_set"""

SCORES_AS_OF = f"""
    SELECT transaction_id, profile_id, {sql.BEHAVIORAL_SCORE} AS behavioral_score,
           {sql.band("behavioral_score")} AS rule_label
    FROM {sql.TRANSACTIONS} t LEFT JOIN customer_profiles p ON p.customer_id = t.customer_id AND updated_at <= ts
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, profile_id DESC) = 1"""

TRAILING_SCORES = f"""
    WITH dated AS (SELECT *, ts::DATE AS paid_on, customer_id || '/' || ts::DATE AS visit FROM {sql.TRANSACTIONS}),
    earlier AS (
        SELECT visits.visit, dated.* EXCLUDE (visit)
        FROM (SELECT DISTINCT visit, customer_id, paid_on FROM dated) visits
        JOIN dated ON dated.customer_id = visits.customer_id AND visits.paid_on - dated.paid_on BETWEEN 1 AND 30)
    SELECT transaction_id, coalesce(history_size, 0) AS history_size, avg_amount, avg_velocity, common_country,
           preferred_category, {sql.BEHAVIORAL_SCORE} AS behavioral_score
    FROM dated LEFT JOIN {sql.learned_profiles("earlier", key="visit")} USING (visit)"""

SCORES_BY_PAYMENT_DATE = f"""
    SELECT ts::DATE AS payment_date, count(*) AS n, {sql.count("risk_score >= 60")} AS fraud,
           {sql.count("risk_score BETWEEN 30 AND 59")} AS suspicious,
           count(DISTINCT date_trunc('month', received_at))::INT AS loads
    FROM {sql.SCORED_TRANSACTIONS} GROUP BY 1"""
