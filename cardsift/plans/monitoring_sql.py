"""DuckDB reference query for the drift job. The sketch-based jobs have error bounds instead of an exact result."""

from cardsift.plans import shared_sql as sql

_BIN_EDGES = {
    "amount": [100, 300, 1000, 3000],
    "velocity_24h": [2, 4, 8],
    "customer_age_days": [9, 90, 365],
}
_CATEGORICAL_FEATURES = (
    "merchant_risk",
    "merchant_category",
    "merchant_country",
    "ip_country",
    "device_changed",
    "card_present",
)
_BIN_EXPRESSIONS = {name: name for name in _CATEGORICAL_FEATURES} | {
    name: f"if(NOT isnan({name}), len([edge FOR edge IN {edges} IF edge < {name}]), NULL)"
    for name, edges in _BIN_EDGES.items()
}
_BINNED_FEATURES = " UNION ALL ".join(
    f"""SELECT date_trunc('month', ts)::DATE AS paid_in, '{name}' AS feature, ({bin_expr})::VARCHAR AS bin
        FROM {sql.TRANSACTIONS}"""
    for name, bin_expr in _BIN_EXPRESSIONS.items()
)

FEATURE_DRIFT = f"""
    WITH binned AS ({_BINNED_FEATURES}),
    months AS (SELECT DISTINCT paid_in AS month_start, min(paid_in) OVER () AS baseline FROM binned),
    counts AS (
        SELECT month_start, feature, {sql.count("paid_in = baseline")} AS b, {sql.count("paid_in = month_start")} AS m
        FROM months JOIN binned ON paid_in IN (month_start, baseline) WHERE month_start > baseline
        GROUP BY month_start, feature, bin),
    shares AS (
        SELECT month_start, feature, (b + 0.5) / (sum(b) OVER whole + 0.5 * count(*) OVER whole) AS b,
               (m + 0.5) / (sum(m) OVER whole + 0.5 * count(*) OVER whole) AS m
        FROM counts WINDOW whole AS (PARTITION BY month_start, feature))
    SELECT month_start, feature, count(*)::INT AS bins, sum((m - b) * ln(m / b)) AS psi FROM shares GROUP BY ALL"""
