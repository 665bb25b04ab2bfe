"""DuckDB SQL for the expected output of the authorization stream after it has processed all input."""

from cardsift.plans import shared_sql as sql

LIVE_FEATURES = f"""
    WITH kept AS (
        SELECT *, row_number() OVER (ORDER BY received_at, auth_id) AS arrival,
               coalesce(nullif(device_id, '') <> lag(nullif(device_id, '') IGNORE NULLS)
                            OVER (PARTITION BY customer_id ORDER BY received_at, auth_id), false) AS device_changed
        FROM {sql.EVENTS} WHERE customer_id IS NOT NULL AND received_at <= ts + INTERVAL 24 HOURS)
    SELECT e.auth_id, e.customer_id, count(*) AS velocity_24h, e.device_changed
    FROM kept e JOIN kept known ON known.customer_id = e.customer_id AND known.arrival <= e.arrival
                               AND known.ts BETWEEN e.ts - INTERVAL 24 HOURS AND e.ts
    GROUP BY ALL"""
