"""DuckDB reference queries for the experiment's results with the stub clients."""

from cardsift.plans import shared_sql as sql


def _build_totals_query(predicted_expr: str) -> str:
    return f"""
        {sql.outcome_counts("risk_score >= 30", predicted_expr)}, {sql.count(f"({predicted_expr}) IS NULL")} AS unclassified
        FROM {sql.SCORED_TRANSACTIONS} LEFT JOIN {sql.CURRENT_PROFILES} USING (customer_id)"""


_PROFILE_RULE_PREDICTION = f"if(profile_id IS NULL, NULL, {sql.BEHAVIORAL_SCORE} >= 30)"

EXPERIMENT_TOTALS = f"""
    SELECT 'v1' AS model_version, {_build_totals_query("coalesce(merchant_risk IN ('HIGH', 'MEDIUM'), false)")}
    UNION ALL SELECT 'v2', {_build_totals_query("risk_score >= 30")}
    UNION ALL SELECT 'v3', {_build_totals_query(_PROFILE_RULE_PREDICTION)}"""

PROFILE_RULE_TOTALS = f"SELECT {_build_totals_query(_PROFILE_RULE_PREDICTION)}"
