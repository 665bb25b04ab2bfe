"""DuckDB reference queries for the model service reports."""

from cardsift.plans import shared_sql as sql

_TEXT_JSON_PATH = "'$.output.message.content[0].text'"
_WHITESPACE_PATTERN = r"[\s\v\x85\pZ]"


def _extract_token_count(name: str) -> str:
    path = f"'$.usage.{name}'"
    return f"if(json_type(reply, {path}) IN ('BIGINT', 'UBIGINT'), json_extract(reply, {path})::BIGINT, 0)"


PARSED_CALLS = f"""(
    SELECT *, if(json_type(reply, {_TEXT_JSON_PATH}) = 'VARCHAR', json_extract_string(reply, {_TEXT_JSON_PATH}), NULL) AS reply_text,
           upper(replace(regexp_replace(reply_text, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '*', ''))
               AS classification,
           {_extract_token_count("inputTokens")} AS input_tokens, {_extract_token_count("outputTokens")} AS output_tokens,
           {_extract_token_count("totalTokens")} AS total_tokens
    FROM (SELECT *, if(json_valid(response), response, NULL) AS reply FROM model_calls))"""

PARSED_REPLIES = f"""
    SELECT call_id, transaction_id, model_version, classification, input_tokens, output_tokens, total_tokens,
           round(total_tokens / 200000 * 100, 6) AS context_usage_pct
    FROM {PARSED_CALLS}"""

TOKEN_USAGE = f"""
    SELECT CASE grouping(model_version, usage_date) WHEN 0 THEN 'day' WHEN 1 THEN 'version' ELSE 'all' END AS level,
           model_version, usage_date, count(*) AS calls, {sql.total("i")} AS input_tokens,
           {sql.total("o")} AS output_tokens, {sql.total("t")} AS total_tokens,
           {sql.count("t <> i + o")} AS inconsistent_calls, avg(t) AS mean_total_tokens,
           max(t) / 200000 * 100 AS max_context_pct
    FROM (SELECT DISTINCT prediction_id, model_version, predicted_at::DATE AS usage_date,
                 coalesce(input_tokens, 0) AS i, coalesce(output_tokens, 0) AS o, coalesce(total_tokens, 0) AS t
          FROM recorded_predictions)
    GROUP BY ROLLUP (model_version, usage_date) HAVING count(*) > 0"""

REPLY_VERDICTS = f"""
    WITH judged AS (
        SELECT DISTINCT call_id, model_version,
               CASE WHEN error_code IS NOT NULL THEN 'failed'
                    WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                    WHEN reply_text IS NULL THEN 'no_text'
                    WHEN reply_text IN ('LEGIT', 'SUSPICIOUS', 'FRAUD') THEN 'clean'
                    WHEN classification IN ('LEGIT', 'SUSPICIOUS', 'FRAUD') THEN 'repaired'
                    WHEN json_extract_string(reply, '$.stopReason') = 'max_tokens' THEN 'cut_off'
                    ELSE 'off_label' END AS verdict
        FROM {PARSED_CALLS})
    SELECT model_version, verdict, count(*) AS calls,
           count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share
    FROM judged GROUP BY model_version, verdict"""

CALL_RELIABILITY = f"""
    WITH numbered AS (
        SELECT *, error_code IS NULL AS ok, row_number() OVER request AS attempt,
               sum((error_code IS NULL)::INT) OVER request AS successes
        FROM (SELECT DISTINCT * FROM model_calls)
        WINDOW request AS (PARTITION BY transaction_id, model_version ORDER BY call_id)),
    counted AS (
        SELECT model_version, count(*) AS calls, {sql.count("attempt = 1")} AS requests,
               {sql.count("ok AND attempt = 1")} AS first_try,
               {sql.count("ok AND attempt > 1 AND successes = 1")} AS recovered,
               requests - first_try - recovered AS lost, {sql.count("ok AND successes > 1")} AS surplus_calls,
               list(latency_ms ORDER BY latency_ms) FILTER (WHERE ok AND latency_ms IS NOT NULL) AS waits
        FROM numbered GROUP BY model_version)
    SELECT * EXCLUDE (waits), waits[ceil(0.5 * len(waits))::INT] AS p50_latency_ms,
           waits[ceil(0.99 * len(waits))::INT] AS p99_latency_ms
    FROM counted"""

THROTTLING_BY_LOAD = f"""
    WITH loaded AS (
        SELECT *, date_trunc('minute', called_at) AS minute, count(*) OVER (PARTITION BY minute) AS load
        FROM (SELECT DISTINCT * FROM model_calls)),
    classes AS (
        SELECT (2 ** floor(log2(load)))::BIGINT AS load_from, count(DISTINCT minute) AS minutes, count(*) AS calls,
               {sql.count("error_code = 'throttled'")} / calls AS throttled_share,
               {sql.count("error_code IS NULL")} / minutes AS answered_per_minute
        FROM loaded GROUP BY load_from)
    SELECT *, bool_and(throttled_share <= 0.05) OVER (ORDER BY load_from) AS is_safe FROM classes"""
