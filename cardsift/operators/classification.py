"""Prompts, reply parsing and predictions for the three model versions. Labels come from the model, not the score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, lit, zeroifnull

from cardsift.functions import replies
from cardsift.functions.prompts import TEMPLATES
from cardsift.inference.service import MAX_OUTPUT_TOKENS, TEMPERATURE
from cardsift.operators.rows import get_latest_records
from cardsift.sources.schemas import PREDICTION_FILE_SCHEMAS

TOKEN_COLUMNS = tuple(replies.TOKEN_PATHS)
SCORE_COLUMNS = {"v2": "risk_score", "v3": "behavioral_score"}


def parse_replies(calls: DataFrame) -> DataFrame:
    """Parse each logged ``response`` once per row and add its fields as columns.

    Adds ``readable``, ``reply_text``, ``stop_reason``, ``classification``, the three token counts (0 if missing; the
    total is read from the response, never summed) and ``context_usage_pct``.
    """
    # Exploding a one-element array keeps the optimizer from inlining the parse into downstream filters.
    unwrapped = calls.withColumn(
        "enclosed", explode(array(replies.parse_wrapped_json("response")))
    )
    token_counts = {
        name: zeroifnull(replies.get_typed_field("reply", path, "BIGINT"))
        for name, path in replies.TOKEN_PATHS.items()
    }
    reply_columns = {
        "readable": isnotnull("reply"),
        "reply_text": replies.get_typed_field("reply", replies.TEXT_PATH, "STRING"),
        "stop_reason": replies.get_typed_field("reply", "stopReason", "STRING"),
    }
    derived_columns = {
        "classification": replies.normalize_label("reply_text"),
        "context_usage_pct": replies.context_usage_pct("total_tokens"),
    }
    parsed = unwrapped.withColumn(
        "reply", replies.extract_json_object("enclosed", "response")
    )
    return (
        parsed.withColumns(reply_columns | token_counts)
        .withColumns(derived_columns)
        .drop("enclosed", "reply")
    )


def guidance_columns(version: str) -> dict[str, Column]:
    """Return a version's non-reply prediction columns: rule score, risk factors and customer ID, where applicable."""
    template = TEMPLATES[version]
    columns = {"customer_id": col("customer_id")} if template.needs_profile else {}
    if template.rules:
        columns |= {
            SCORE_COLUMNS[version]: template.rules.score(),
            "risk_factors": template.rules.reasons(),
        }
    return columns


def to_predictions(replies_df: DataFrame, version: str) -> DataFrame:
    """Project rows with replies and ``guidance_columns`` onto the version's prediction file schema."""
    enriched = replies_df.withColumn(
        "context_usage_pct", replies.context_usage_pct("total_tokens")
    )
    return enriched.select(*PREDICTION_FILE_SCHEMAS[version])


def build_version_prompts(transactions: DataFrame, version: str) -> DataFrame:
    """Build one version's ``facts``, ``bullets`` and ``prompt`` columns from the output of ``attach_profiles``."""
    template = TEMPLATES[version]
    columns = {
        "model_version": lit(version),
        "facts": template.facts(),
        "bullets": template.bullets(),
    }
    prompt = template.assemble(col("facts"), col("bullets"))
    return (
        template.eligible(transactions)
        .withColumns(columns)
        .select("transaction_id", *columns, prompt.alias("prompt"))
    )


def build_batch_requests(prompts: DataFrame) -> DataFrame:
    """Convert each prompt to the ``Request.body()`` format, keeping its transaction ID."""
    return prompts.selectExpr(
        "transaction_id",
        "array(struct('user' AS role, array(struct(prompt AS text)) AS content)) AS messages",
        f"struct({TEMPERATURE} AS temperature, {MAX_OUTPUT_TOKENS} AS maxTokens) AS inferenceConfig",
    )


def get_latest_usable_replies(calls: DataFrame, version: str) -> DataFrame:
    """Return ``call_id`` and ``classification`` of each transaction's latest call to ``version`` that returned text."""
    successful_calls = parse_replies(
        calls.filter(col("model_version") == version).filter("error_code IS NULL")
    )
    usable_replies = successful_calls.filter("reply_text IS NOT NULL").select(
        "transaction_id", "call_id", "classification"
    )
    return get_latest_records(usable_replies, ["transaction_id"], "call_id")
