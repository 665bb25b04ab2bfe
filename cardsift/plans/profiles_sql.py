"""DuckDB reference queries for the profile jobs."""

from cardsift.plans import shared_sql as sql

_PROFILE_COLUMNS_SQL = (
    "avg_amount, common_country, preferred_category, avg_velocity, usual_card_present"
)

LEARNED_PROFILES = f"SELECT customer_id, {_PROFILE_COLUMNS_SQL}, history_size FROM {sql.learned_profiles(sql.TRANSACTIONS)}"

MERGED_PROFILES = f"""
    SELECT customer_id, profile_id, {_PROFILE_COLUMNS_SQL}, updated_at,
           CASE WHEN customer_id NOT IN (SELECT customer_id FROM customer_profiles WHERE updated_at < '2025-02-01')
                THEN 'inserted'
                WHEN updated_at >= '2025-02-01' THEN 'updated' ELSE 'kept' END AS merge_action
    FROM {sql.CURRENT_PROFILES}"""

REFRESHED_PROFILES = f"""
    WITH recent AS (FROM {sql.TRANSACTIONS} WHERE ts > (SELECT max(ts) FROM card_transactions) - INTERVAL 30 DAYS),
    learned AS (FROM {sql.learned_profiles("recent")} WHERE history_size >= 5)
    SELECT customer_id, {_PROFILE_COLUMNS_SQL},
           if(customer_id IN (SELECT customer_id FROM customer_profiles), 'refreshed', 'inserted') AS merge_action
    FROM learned
    UNION ALL
    SELECT customer_id, {_PROFILE_COLUMNS_SQL}, 'kept' FROM {sql.CURRENT_PROFILES} ANTI JOIN learned USING (customer_id)"""


def _build_backtest_query(
    source: str, profiles: str, tested: str = "ts >= '2025-03-01'"
) -> str:
    return f"""
        SELECT '{source}' AS profile_source, {sql.outcome_counts(predicted=f"{sql.BEHAVIORAL_SCORE} >= 30")},
               {sql.count("p.customer_id IS NULL")} AS no_profile
        FROM {sql.LABELLED_TRANSACTIONS} t LEFT JOIN {profiles} p ON p.customer_id = t.customer_id WHERE {tested}"""


def _seeded_random_int(field: str, num_values: int) -> str:
    return f"(('0x' || md5('42:{field}:' || customer_id)[1:8])::BIGINT % {num_values})"


_STORED_PROFILES_BEFORE_HOLDOUT = """(
    FROM customer_profiles WHERE updated_at < '2025-03-01'
    QUALIFY profile_id = max(profile_id) OVER (PARTITION BY customer_id))"""
_LEARNED_PROFILES_BEFORE_HOLDOUT = sql.learned_profiles(
    f"(FROM {sql.TRANSACTIONS} WHERE ts < '2025-03-01')"
)

PROFILE_BACKTEST = f"{_build_backtest_query('stored', _STORED_PROFILES_BEFORE_HOLDOUT)} UNION ALL {_build_backtest_query('history', _LEARNED_PROFILES_BEFORE_HOLDOUT)}"

_PLACEBO_PROFILES = f"""(
    SELECT DISTINCT customer_id, (10000 + {_seeded_random_int("avg_amount", 290_001)}) / 100 AS avg_amount,
           ['BR', 'US', 'MX', 'AR'][1 + {_seeded_random_int("common_country", 4)}] AS common_country,
           ['FOOD', 'TECH', 'TRAVEL', 'GAMING'][1 + {_seeded_random_int("preferred_category", 4)}] AS preferred_category,
           1 + {_seeded_random_int("avg_velocity", 5)} AS avg_velocity
    FROM customer_profiles)"""

PLACEBO_BACKTEST = f"""
    {_build_backtest_query("stored", sql.CURRENT_PROFILES, tested="true")}
    UNION ALL {_build_backtest_query("placebo", _PLACEBO_PROFILES, tested="true")}"""

STALE_PROFILES = f"""
    SELECT customer_id, history_size, {sql.score(sql.BEHAVIORAL_RULES[:4])} AS typical_score,
           {sql.reasons(sql.BEHAVIORAL_RULES[:4])} AS risk_factors
    FROM ({LEARNED_PROFILES}) typical(customer_id, amount, merchant_country, merchant_category, velocity_24h)
    JOIN {sql.CURRENT_PROFILES} USING (customer_id)
    WHERE history_size >= 5 AND typical_score > 0"""

_PROFILE_FIELDS = "avg_amount common_country preferred_category avg_velocity usual_card_present".split()
_FIELDS_AS_TEXT = ", ".join(f"[{name}::VARCHAR] AS {name}" for name in _PROFILE_FIELDS)
_CONFLICTING_FIELDS = ", ".join(
    f"if(count(DISTINCT {name}) > 1, '{name}', NULL)" for name in _PROFILE_FIELDS
)
_BEHAVIORAL_BAND = sql.band(sql.BEHAVIORAL_SCORE)

AMBIGUOUS_LOOKUPS = f"""
    WITH marked AS (
        SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1 AS is_newest,
               row_number() OVER (PARTITION BY customer_id ORDER BY profile_id DESC) = 1 AS is_last
        FROM customer_profiles),
    rivals AS (
        SELECT customer_id, concat_ws(',', {_CONFLICTING_FIELDS}) AS differing_fields,
               count(DISTINCT ({", ".join(_PROFILE_FIELDS)})) FILTER (WHERE is_newest) > 1 AS ambiguous
        FROM (SELECT customer_id, is_newest, {_FIELDS_AS_TEXT} FROM marked WHERE is_newest OR is_last) GROUP BY customer_id),
    bands AS (
        SELECT transaction_id, count(DISTINCT {_BEHAVIORAL_BAND}) - 1 AS changes_band
        FROM {sql.TRANSACTIONS} JOIN marked USING (customer_id) WHERE is_newest OR is_last GROUP BY transaction_id),
    judged AS (
        SELECT *, CASE WHEN customer_id IS NULL THEN 'guest' WHEN ambiguous IS NULL THEN 'unknown'
                       WHEN ambiguous THEN 'ambiguous' WHEN differing_fields != '' THEN 'overridden' END AS problem
        FROM {sql.TRANSACTIONS} LEFT JOIN rivals USING (customer_id) LEFT JOIN bands USING (transaction_id))
    SELECT customer_id, problem, differing_fields, count(*) AS transactions,
           {sql.total(f"greatest({sql.CENTS}, 0)")} AS cents_at_risk,
           if(problem = 'overridden', {sql.total("changes_band")}, NULL) AS band_changes
    FROM judged WHERE problem IS NOT NULL GROUP BY customer_id, problem, differing_fields"""
