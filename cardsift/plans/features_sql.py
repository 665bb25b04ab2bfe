"""DuckDB reference queries for the feature jobs."""

from cardsift.plans import shared_sql as sql

_DERIVED_FEATURES = f"""(
    SELECT e.*,
           if(customer_id IS NULL, NULL, count(*) OVER last_day) AS velocity_24h,
           if(customer_id IS NULL, NULL,
              last_value(nullif(device_id, '') IGNORE NULLS) OVER earlier) AS previous_device,
           coalesce(nullif(device_id, '') <> previous_device, false) AS device_changed,
           if(customer_id IS NULL, NULL,
              ts::DATE - coalesce(opened_on, min(ts::DATE) OVER (PARTITION BY customer_id))) AS customer_age_days,
           if(customer_id IS NULL, NULL, if(opened_on IS NULL, 'first_seen', 'register')) AS age_source
    FROM {sql.EVENTS} e LEFT JOIN customer_accounts USING (customer_id)
    WINDOW last_day AS (PARTITION BY customer_id ORDER BY ts RANGE INTERVAL 24 HOURS PRECEDING),
           earlier AS (PARTITION BY customer_id ORDER BY ts, auth_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

VELOCITIES = f"SELECT auth_id, customer_id, ts, velocity_24h FROM {_DERIVED_FEATURES}"
DEVICE_CHANGES = f"SELECT auth_id, customer_id, previous_device, device_changed FROM {_DERIVED_FEATURES}"
ACCOUNT_AGES = f"SELECT auth_id, customer_id, customer_age_days, age_source FROM {_DERIVED_FEATURES}"

AUTHORIZATION_SCORES = f"""
    SELECT auth_id, velocity_24h, device_changed, customer_age_days, {sql.RISK_SCORE} AS risk_score,
           {sql.band("risk_score")} AS rule_label
    FROM {_DERIVED_FEATURES} LEFT JOIN merchants USING (merchant_id)"""

_WINDOW_ACTIVITY_TEMPLATE = f"""
    SELECT auth_id, {{0}} AS span_hours,
           if(customer_id IS NULL, NULL, count(*) OVER of_customer) AS attempts,
           if(customer_id IS NULL, NULL, TRY_CAST(coalesce(sum(cents) OVER of_customer, 0) AS BIGINT)) AS amount_cents,
           if(customer_id IS NULL, NULL, count(DISTINCT nullif(device_id, '')) OVER of_customer) AS customer_devices,
           if(device_id != '', count(DISTINCT customer_id) OVER on_device, NULL) AS device_customers
    FROM (SELECT *, TRY_CAST(round({sql.AMOUNT} * 100) AS HUGEINT) AS cents FROM {sql.EVENTS})
    WINDOW of_customer AS (PARTITION BY customer_id ORDER BY ts RANGE INTERVAL {{0}} HOURS PRECEDING),
           on_device AS (PARTITION BY device_id ORDER BY ts RANGE INTERVAL {{0}} HOURS PRECEDING)"""

RECENT_ACTIVITY = " UNION ALL ".join(
    map(_WINDOW_ACTIVITY_TEMPLATE.format, (1, 24, 168))
)

VELOCITY_SPIKES = f"""
    SELECT auth_id, customer_id, ts,
           count(*) OVER (PARTITION BY customer_id ORDER BY ts RANGE INTERVAL 1 HOUR PRECEDING) AS velocity_1h,
           count(*) OVER (PARTITION BY customer_id ORDER BY ts RANGE INTERVAL 168 HOURS PRECEDING) AS velocity_168h,
           (velocity_168h - velocity_1h + 1) / 167 AS expected
    FROM {sql.EVENTS} WHERE customer_id IS NOT NULL
    QUALIFY velocity_1h >= 4 AND velocity_1h >= 20 * expected"""
