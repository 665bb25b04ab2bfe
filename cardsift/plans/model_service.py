"""Reports on the model service's replies, token usage and reliability."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import usage
from cardsift.operators.classification import TOKEN_COLUMNS, parse_replies
from cardsift.sources.inputs import read_input


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged reply into a label, token counts and context usage; malformed replies yield null and zeros."""
    return parse_replies(read_input(spark, data_dir, "model_calls")).select(
        "call_id",
        "transaction_id",
        "model_version",
        "classification",
        *TOKEN_COLUMNS,
        "context_usage_pct"
    )


def token_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate token usage by version and day, with subtotals, to show the cost of the longer prompts."""
    return usage.token_usage(read_input(spark, data_dir, "recorded_predictions"))


def reply_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed, truncated and invalid-label replies, which evaluation silently treats as negatives."""
    return usage.reply_verdicts(read_input(spark, data_dir, "model_calls"))


def call_reliability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each version's retries, requests that never succeeded, duplicate billed calls, and p50 and p99 latency."""
    return usage.call_reliability(read_input(spark, data_dir, "model_calls"))


def throttling_by_load_report(
    spark: SparkSession, data_dir: str, *, tolerated_share: float = 0.05
) -> DataFrame:
    """Report the throttling rate by calls per minute across all versions, to choose a rate limit for new runs."""
    return usage.throttling_by_load(
        read_input(spark, data_dir, "model_calls"), tolerated_share
    )
