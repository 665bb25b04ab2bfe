"""DuckDB reference queries for the expected output of the casework jobs."""

from cardsift.plans import shared_sql as sql

_ORDER_BY_RISK_DESC = (
    f"ORDER BY risk_score DESC, {sql.AMOUNT} DESC NULLS LAST, transaction_id"
)

REVIEW_QUEUE = f"""
    SELECT ts::DATE AS payment_date,
           (row_number() OVER (PARTITION BY ts::DATE {_ORDER_BY_RISK_DESC}))::INT AS queue_position,
           transaction_id, customer_id, risk_score
    FROM (FROM {sql.SCORED_TRANSACTIONS} WHERE risk_score >= 30
          QUALIFY customer_id IS NULL OR row_number() OVER (PARTITION BY ts::DATE, customer_id {_ORDER_BY_RISK_DESC}) = 1)
    QUALIFY queue_position <= 20"""

CASES = f"""
    WITH marked AS (
        SELECT *, ts - lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) > INTERVAL 60 MINUTES AS opens
        FROM {sql.SCORED_TRANSACTIONS} WHERE risk_score >= 30 AND customer_id IS NOT NULL)
    SELECT customer_id, min(ts) AS opened_at, max(ts) AS last_alert_at, count(*) AS alerts,
           max(risk_score) AS max_score, {sql.total(sql.CENTS)} AS amount_cents
    FROM (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY customer_id ORDER BY ts) AS case_number FROM marked)
    GROUP BY customer_id, case_number"""

CUSTOMER_SUMMARIES = f"""
    WITH scored AS (
        SELECT customer_id, ts, {sql.BEHAVIORAL_SCORE} AS score,
               row_number() OVER (PARTITION BY customer_id ORDER BY ts, transaction_id) AS place
        FROM {sql.TRANSACTIONS} LEFT JOIN {sql.CURRENT_PROFILES} USING (customer_id) WHERE customer_id IS NOT NULL)
    SELECT customer_id, count(*) AS n, {sql.count("score >= 30")} AS flagged, avg(score) AS mean_score,
           max(score) AS max_score, max(ts) FILTER (WHERE score >= 30) AS last_flagged_at, max(streak) AS longest_streak
    FROM (SELECT *, place - max(if(score < 30, place, 0)) OVER (PARTITION BY customer_id ORDER BY place) AS streak
          FROM scored)
    GROUP BY customer_id"""

STRATIFIED_SAMPLE = f"""
    SELECT transaction_id, rule_label, count(*) OVER (PARTITION BY rule_label) AS stratum_size,
           greatest(stratum_size / 100, 1) AS sample_weight
    FROM (SELECT transaction_id, {sql.band("risk_score")} AS rule_label FROM {sql.SCORED_TRANSACTIONS})
    QUALIFY row_number() OVER (PARTITION BY rule_label
                               ORDER BY md5('42:sample:' || transaction_id), transaction_id) <= 100"""

_NETWORK_CTES = f"""
    uses AS (
        FROM (SELECT DISTINCT device_id, customer_id FROM auth_events WHERE customer_id IS NOT NULL AND device_id <> '')
        QUALIFY count(*) OVER (PARTITION BY device_id) <= 10),
    links AS MATERIALIZED (
        SELECT DISTINCT a.customer_id, b.customer_id AS neighbour
        FROM uses a JOIN uses b USING (device_id) WHERE a.customer_id <> b.customer_id),
    own AS MATERIALIZED (
        SELECT customer_id, coalesce(share, 0) AS own_risk
        FROM (SELECT DISTINCT customer_id FROM links)
        LEFT JOIN (SELECT customer_id, avg(if(upper(true_label) = 'FRAUD', 1, 0)) AS share
                   FROM {sql.LABELLED_TRANSACTIONS} GROUP BY ALL) USING (customer_id))"""

DEVICE_RINGS = f"""
    WITH RECURSIVE {_NETWORK_CTES},
    reached(customer_id, other) AS (
        SELECT customer_id, customer_id FROM own
        UNION
        SELECT reached.customer_id, neighbour FROM reached JOIN links ON links.customer_id = other)
    SELECT customer_id, ring_id, count(*) OVER ring AS ring_size,
           {sql.count("own_risk > 0")} OVER ring AS fraud_customers
    FROM (SELECT customer_id, min(other) AS ring_id FROM reached GROUP BY ALL) JOIN own USING (customer_id)
    WINDOW ring AS (PARTITION BY ring_id)"""

_PROPAGATION_CTES = ", ".join(f"""step_{step + 1} AS MATERIALIZED (
        SELECT own.customer_id, count(*) AS neighbours, own.own_risk,
               0.5 * own.own_risk + 0.5 * avg(earlier.network_risk) AS network_risk
        FROM own JOIN links USING (customer_id) JOIN step_{step} earlier ON earlier.customer_id = neighbour
        GROUP BY own.customer_id, own.own_risk)""" for step in range(10))
NETWORK_RISK = f"""
    WITH {_NETWORK_CTES}, step_0 AS (SELECT customer_id, own_risk AS network_risk FROM own), {_PROPAGATION_CTES}
    FROM step_10"""

_LOG_FEATURES = {
    name: f"ln(1 + if({name} > 0 AND {name}::VARCHAR NOT IN ('nan', '-nan', 'inf'), {name}::DOUBLE, 0)) AS {name}"
    for name in ("amount", "velocity_24h", "customer_age_days")
}
_CATEGORICAL_FEATURES = (
    "merchant_risk",
    "merchant_category",
    "merchant_country",
    "ip_country",
    "device_changed",
    "card_present",
)

# All valid precedents for each alert: its five nearest neighbours, plus any tied with the fifth.
PRECEDENT_CANDIDATES = f"""
    WITH scaled AS (SELECT * REPLACE ({", ".join(_LOG_FEATURES.values())}) FROM {sql.SCORED_TRANSACTIONS}),
    known AS (
        FROM scaled JOIN ground_truth USING (transaction_id)
        WHERE greatest(ts, labeled_at) < '2025-03-01' AND upper(true_label) IN ('LEGIT', 'SUSPICIOUS', 'FRAUD')),
    pairs AS (
        SELECT a.transaction_id, b.transaction_id AS precedent_id, upper(true_label) AS precedent_label,
               {" + ".join(f"abs(a.{name} - b.{name})" for name in _LOG_FEATURES)}
               + {" + ".join(f"(a.{name} IS DISTINCT FROM b.{name})::INT" for name in _CATEGORICAL_FEATURES)} AS distance
        FROM scaled a, known b WHERE a.ts >= '2025-03-01' AND a.risk_score >= 30)
    SELECT pairs.* FROM pairs
    JOIN (SELECT transaction_id, min(distance, 5)[-1] AS fifth FROM pairs GROUP BY ALL) USING (transaction_id)
    WHERE distance <= fifth + 1e-9"""
