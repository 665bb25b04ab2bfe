"""Helpers for appending new predictions to the log that the evaluation jobs read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, max_by

from cardsift.functions.clock import EPOCH
from cardsift.functions.prompts import TEMPLATES
from cardsift.operators.classification import SCORE_COLUMNS, TOKEN_COLUMNS
from cardsift.operators.skew import in_small_tasks

# Extra columns in the stored log that identify the model and its input. They are null for imported rows.
PROVENANCE_SCHEMA = {"model": "string", "prompt_version": "string", "facts": "bigint"}


def with_provenance(predictions: DataFrame) -> DataFrame:
    """Add null provenance columns so that imported predictions match the stored log schema."""
    return predictions.withColumns(
        {name: lit(None).cast(sql_type) for name, sql_type in PROVENANCE_SCHEMA.items()}
    )


def build_log_entries(responses: DataFrame, version: str, model_name: str) -> DataFrame:
    """Convert a version's model responses to the log schema, without ``prediction_id`` and ``predicted_at``."""
    template = TEMPLATES[version]
    return responses.select(
        "transaction_id",
        lit(version).alias("model_version"),
        "classification",
        expr(SCORE_COLUMNS.get(version, "int(NULL)")).alias("score"),
        expr("risk_factors" if template.rules else "string(NULL)").alias(
            "risk_factors"
        ),
        *TOKEN_COLUMNS,
        lit(model_name).alias("model"),
        lit(template.version).alias("prompt_version"),
        "facts",
    )


def unrecorded(entries: DataFrame, log: DataFrame) -> DataFrame:
    """Return the entries not yet in the log, with the current timestamp and ids above the log's maximum."""
    max_id, provenance_count = log.selectExpr(
        "coalesce(max(prediction_id), 0)", "count(model)"
    ).first()
    # Imported rows have a null model and never match an entry, so skip the anti join if the log has no other rows.
    new_entries = (
        entries.join(
            log, ["transaction_id", "model_version", *PROVENANCE_SCHEMA], "left_anti"
        )
        if provenance_count
        else entries
    )
    return new_entries.selectExpr(
        "*",
        f"{max_id}L + 1 + monotonically_increasing_id() AS prediction_id",
        f"{EPOCH} + unix_micros(now()) * INTERVAL 1 MICROSECOND AS predicted_at",
    ).select(log.columns)


def get_latest_runs(log: DataFrame) -> DataFrame:
    """Return the row with the highest ``prediction_id`` per version and transaction, with a count of distinct ``runs``.

    A single shuffle on ``transaction_id`` is reused for deduplication, aggregation and any downstream join on that key.
    """
    keys = ["model_version", "transaction_id"]
    latest_values = (
        max_by(name, "prediction_id").alias(name)
        for name in log.columns
        if name not in keys
    )
    partitioned = in_small_tasks(log, ["transaction_id"], log.count())
    return (
        partitioned.distinct()
        .groupBy(keys)
        .agg(*latest_values, count("*").alias("runs"))
    )
