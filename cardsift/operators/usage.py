"""Token usage, response quality and reliability metrics for the model service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, ceil, col, expr, inline, length, lit, struct

from cardsift.functions.clock import period_index
from cardsift.functions.labels import LABELS
from cardsift.functions.prompts import TEMPLATES
from cardsift.functions.replies import CONTEXT_WINDOW_TOKENS
from cardsift.inference.service import CHARACTERS_PER_TOKEN, MAX_OUTPUT_TOKENS
from cardsift.operators.classification import TOKEN_COLUMNS, parse_replies


def token_budget(profiled_df: DataFrame) -> DataFrame:
    """Estimate ``calls``, ``input_tokens`` and maximum output tokens per version from the output of ``attach_profiles``."""
    token_estimates = (
        struct(
            lit(version).alias("model_version"),
            (col("has_profile") if template.needs_profile else lit(True)).alias(
                "is_sent"
            ),
            ceil(length(template.prompt()) / CHARACTERS_PER_TOKEN).alias("tokens"),
        )
        for version, template in TEMPLATES.items()
    )
    return (
        profiled_df.select(inline(array(*token_estimates)))
        .filter("is_sent")
        .groupBy("model_version")
        .agg(
            expr("count(1) AS calls"),
            expr("sum(tokens) AS input_tokens"),
            expr("max(tokens) AS longest_prompt_tokens"),
            expr(f"count(1) * {MAX_OUTPUT_TOKENS} AS max_output_tokens"),
        )
    )


def token_usage(
    predictions: DataFrame, context_window: int = CONTEXT_WINDOW_TOKENS
) -> DataFrame:
    """Roll up calls and tokens per version and day, per version, and overall. Reruns count because each is billed."""
    token_exprs = [f"coalesce({name}, 0) AS {name}" for name in TOKEN_COLUMNS]
    billed_calls = predictions.selectExpr(
        "prediction_id",
        "model_version",
        "to_date(predicted_at) AS usage_date",
        *token_exprs,
    )
    measures = {
        "calls": "count(1)",
        **{name: f"sum({name})" for name in TOKEN_COLUMNS},
        "inconsistent_calls": "count_if(total_tokens != input_tokens + output_tokens)",
        "mean_total_tokens": "sum(total_tokens) / count(1)",
        "max_context_pct": f"max(total_tokens) / {context_window} * 100",
    }
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'version' ELSE 'all' END AS level"
    )
    totals = (
        billed_calls.distinct()
        .rollup("model_version", "usage_date")
        .agg(
            level, *(expr(f"{measure} AS {name}") for name, measure in measures.items())
        )
    )
    return totals.filter("calls > 0").select(
        "level", "model_version", "usage_date", *measures
    )


def reply_verdicts(calls: DataFrame) -> DataFrame:
    """Count distinct calls per version and ``verdict``, with each verdict's ``share`` of the version's calls."""
    verdict_sql = f"""
        CASE WHEN error_code IS NOT NULL THEN 'failed'
             WHEN NOT readable THEN 'unreadable'
             WHEN reply_text IS NULL THEN 'no_text'
             WHEN reply_text IN {LABELS} THEN 'clean'
             WHEN classification IN {LABELS} THEN 'repaired'
             WHEN stop_reason = 'max_tokens' THEN 'cut_off'
             ELSE 'off_label'
        END AS verdict"""
    distinct_calls = (
        parse_replies(calls)
        .selectExpr("call_id", "model_version", verdict_sql)
        .distinct()
    )
    counts = distinct_calls.groupBy("model_version", "verdict").agg(
        expr("count(1) AS calls")
    )
    return counts.selectExpr(
        "*", "calls / sum(calls) OVER (PARTITION BY model_version) AS share"
    )


def call_reliability(calls: DataFrame) -> DataFrame:
    """Compute request outcomes, duplicate billed calls and exact latency percentiles of successful calls per version."""
    distinct_calls = calls.selectExpr(
        "call_id",
        "transaction_id",
        "model_version",
        "latency_ms",
        "error_code IS NULL AS succeeded",
    ).distinct()
    requests = distinct_calls.groupBy("model_version", "transaction_id").agg(
        expr("count(1) AS calls"),
        expr("count_if(succeeded) AS successes"),
        expr("min_by(succeeded, call_id) AS first_try"),
    )
    outcomes = requests.groupBy("model_version").agg(
        expr("sum(calls) AS calls"),
        expr("count(1) AS requests"),
        expr("count_if(first_try) AS first_try"),
        expr("count_if(successes > 0 AND NOT first_try) AS recovered"),
        expr("count_if(successes = 0) AS lost"),
        expr("sum(greatest(successes - 1, 0)) AS surplus_calls"),
    )
    return outcomes.join(
        _latency_percentiles(distinct_calls.filter("succeeded"), 50, 99),
        "model_version",
        "left",
    )


def throttling_by_load(calls: DataFrame, max_throttled_share: float) -> DataFrame:
    """Compute throttling rates of distinct calls, bucketed by calls per minute into ``[load_from, 2 * load_from)``.

    A bucket ``is_safe`` if neither it nor any lower-load bucket has a throttled share above ``max_throttled_share``.
    """
    distinct_calls = calls.select(
        "call_id", period_index("called_at", 60).alias("minute"), "error_code"
    ).distinct()
    per_minute = distinct_calls.groupBy("minute").agg(
        expr("count(1) AS calls"),
        expr("count_if(error_code = 'throttled') AS throttled"),
        expr("count_if(error_code IS NULL) AS answered"),
    )
    load_buckets = per_minute.groupBy(
        expr("shiftleft(1L, length(bin(calls)) - 1) AS load_from")
    ).agg(
        expr("count(1) AS minutes"),
        expr("sum(calls) AS calls"),
        expr("sum(throttled) / sum(calls) AS throttled_share"),
        expr("avg(answered) AS answered_per_minute"),
    )
    # The unpartitioned window is safe because there are at most 63 buckets.
    return load_buckets.withColumn(
        "is_safe",
        expr("max(throttled_share) OVER (ORDER BY load_from)") <= max_throttled_share,
    )


def _latency_percentiles(calls: DataFrame, *percentiles: int) -> DataFrame:
    """Compute nearest-rank percentiles from a millisecond histogram, to avoid sorting the individual calls."""
    histogram = (
        calls.filter("latency_ms IS NOT NULL")
        .groupBy("model_version", "latency_ms")
        .count()
    )
    cumulative_counts = histogram.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY model_version ORDER BY latency_ms) AS reached",
        "sum(count) OVER (PARTITION BY model_version) AS total",
    )
    return cumulative_counts.groupBy("model_version").agg(
        *(
            expr(
                f"min(if(reached * 100 >= total * {p}, latency_ms, NULL)) AS p{p}_latency_ms"
            )
            for p in percentiles
        )
    )
