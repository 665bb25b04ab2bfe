"""DuckDB reference queries for the expected output of the classification jobs when run with the stub clients."""

from cardsift.functions.prompts import TEMPLATES
from cardsift.plans import shared_sql as sql
from cardsift.plans.model_service_sql import PARSED_CALLS

_DOUBLE_COLUMNS = ("amount", "avg_amount", "avg_velocity")
_BOOLEAN_COLUMNS = ("device_changed", "card_present", "usual_card_present")
_TRANSACTION_PROMPT_FIELDS = """amount merchant_risk merchant_category velocity_24h merchant_country ip_country device_changed
    card_present customer_age_days"""
_PROFILE_PROMPT_FIELDS = """amount merchant_country merchant_category velocity_24h merchant_risk device_changed avg_amount
    common_country preferred_category avg_velocity usual_card_present"""


def _format_field(name: str) -> str:
    if name in _DOUBLE_COLUMNS:
        value_expr = f"printf('%.2f', {sql.number(name)})"
    elif name in _BOOLEAN_COLUMNS:
        value_expr = f"CASE WHEN {name} THEN 'True' WHEN NOT {name} THEN 'False' END"
    else:
        value_expr = f"{name}::VARCHAR"
    return f"'{name}: ' || coalesce({value_expr}, 'nan')"


def _build_prompt_query(
    version: str, relation: str, fields: str, rules: tuple | None = None
) -> str:
    score, reasons = (
        (sql.score(rules), sql.reasons(rules)) if rules else ("NULL::INT", "''")
    )
    guidance = """'Risk score: ' || score || '/100. FRAUD starts at 60, SUSPICIOUS at 30.' || chr(10)
                  || 'Reasons:' || chr(10) || bullets || chr(10) || 'Facts:'"""
    return f"""(
        SELECT transaction_id, customer_id, merchant_risk, '{version}' AS model_version, {score} AS score,
               {reasons} AS risk_factors, concat_ws(chr(10), {", ".join(map(_format_field, fields.split()))}) AS facts,
               if(risk_factors = '', '', '- ' || replace(risk_factors, ' | ', chr(10) || '- ')) AS bullets,
               concat_ws(chr(10), $${TEMPLATES[version].task}$$, {guidance}, facts,
                         'Answer with one bare word: LEGIT, SUSPICIOUS or FRAUD.') AS prompt
        FROM {relation})"""


_V1_PROMPTS = _build_prompt_query("v1", "card_transactions", _TRANSACTION_PROMPT_FIELDS)
_V2_PROMPTS = _build_prompt_query(
    "v2", "card_transactions", _TRANSACTION_PROMPT_FIELDS, sql.OPERATIONAL_RULES
)
_V3_PROMPTS = _build_prompt_query(
    "v3",
    f"card_transactions JOIN {sql.CURRENT_PROFILES} USING (customer_id)",
    _PROFILE_PROMPT_FIELDS,
    sql.BEHAVIORAL_RULES,
)
_LABEL_BY_RISK_TIER = "CASE merchant_risk WHEN 'HIGH' THEN 'FRAUD' WHEN 'MEDIUM' THEN 'SUSPICIOUS' ELSE 'LEGIT' END"
_TOKEN_COLUMNS = """ceil(length(prompt) / 4)::BIGINT AS input_tokens,
    if(classification = 'LEGIT', 3, 5)::BIGINT AS output_tokens, input_tokens + output_tokens AS total_tokens"""

MODEL_ONLY_PREDICTIONS = f"""
    SELECT transaction_id, {_LABEL_BY_RISK_TIER} AS classification, {_TOKEN_COLUMNS},
           round(total_tokens / 200000 * 100, 6) AS context_usage_pct
    FROM {_V1_PROMPTS}"""

RULE_GUIDED_PREDICTIONS = f"""
    SELECT transaction_id, score AS risk_score, {sql.band("score")} AS classification, risk_factors, {_TOKEN_COLUMNS}
    FROM {_V2_PROMPTS}"""

PROFILE_GUIDED_PREDICTIONS = f"""
    SELECT transaction_id, customer_id, score AS behavioral_score, {sql.band("score")} AS classification,
           risk_factors, {_TOKEN_COLUMNS}
    FROM {_V3_PROMPTS}"""

PROMPTS = " UNION ".join(
    f"SELECT transaction_id, model_version, facts, bullets, prompt FROM {subquery}"
    for subquery in (_V1_PROMPTS, _V2_PROMPTS, _V3_PROMPTS)
)

TOKEN_BUDGET = f"""
    SELECT model_version, count(*) AS calls, sum((length(prompt) + 3) // 4)::BIGINT AS input_tokens,
           max((length(prompt) + 3) // 4) AS longest_prompt_tokens, 5 * count(*) AS max_output_tokens
    FROM ({PROMPTS}) GROUP BY model_version"""

RESUMED_CLASSIFICATIONS = f"""
    WITH stored AS (
        FROM {PARSED_CALLS} WHERE model_version = 'v2' AND error_code IS NULL AND reply_text IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY call_id DESC) = 1)
    SELECT transaction_id, coalesce(classification, {sql.band("risk_score")}) AS classification,
           call_id IS NOT NULL AS reused, call_id
    FROM {sql.SCORED_TRANSACTIONS} LEFT JOIN stored USING (transaction_id)"""

RETRIED_REQUESTS = f"""
    SELECT transaction_id, if(r = 0, NULL, {_LABEL_BY_RISK_TIER}) AS classification,
           CASE WHEN r <= 1 THEN 3 WHEN r <= 9 THEN 2 ELSE 1 END AS attempts,
           CASE WHEN r IN (0, 10) THEN 0 WHEN classification = 'LEGIT' THEN 3 ELSE 5 END::BIGINT AS output_tokens,
           r = 0 AS failed, if(r = 0, 'CallError: the service is unavailable', NULL) AS error_message
    FROM (SELECT *, (transaction_id % 100 + 100) % 100 AS r FROM {sql.TRANSACTIONS})"""

DISTINCT_RULE_GUIDED_PREDICTIONS = f"SELECT DISTINCT * FROM ({RULE_GUIDED_PREDICTIONS})"

BUDGETED_DECISIONS = f"""
    WITH priced AS (
        SELECT *, input_tokens + 5 AS cost,
               if({sql.AMOUNT} > 0 AND isfinite(amount), floor(least(amount, 1e15)), 0) AS stake
        FROM ({DISTINCT_RULE_GUIDED_PREDICTIONS}) JOIN {sql.TRANSACTIONS} USING (transaction_id))
    SELECT transaction_id, risk_score, classification, if(is_sent, 'model', 'rules') AS decided_by,
           if(is_sent, total_tokens, 0) AS total_tokens
    FROM (SELECT *, 4 * sum(cost) OVER (ORDER BY abs(risk_score - 30), stake DESC, transaction_id)
                    <= sum(cost) OVER () AS is_sent
          FROM priced)"""
