"""Compute the rows to upsert into a stored table from a batch of changes.

Each ``build_*_upserts`` function returns only the rows to upsert, in the stored table's schema. A stored row records
the version of the change that wrote it and is overwritten only by a newer one, so batches can arrive out of order or
be replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from cardsift.operators.profiles import current_profiles
from cardsift.operators.rows import get_latest_records
from cardsift.sources.schemas import TRANSACTION_SCHEMA

_RECORD_STRUCT_SQL = f"struct({', '.join(TRANSACTION_SCHEMA)})"

# A key inserted by an earlier batch stays 'inserted': merge actions are always relative to the initial load.
_IS_NEW_KEY_SQL = "coalesce(stored.merge_action, 'inserted') = 'inserted'"


def _join_stored_rows(
    changes: DataFrame, stored: DataFrame, join_key: str
) -> DataFrame:
    """Add the matching row as a ``stored`` struct, null for a new key. A small batch filters the table without a shuffle."""
    matched = stored.join(changes.select(join_key), join_key, "left_semi")
    return changes.join(
        matched.selectExpr(join_key, "struct(*) AS stored"), join_key, "left"
    )


def init_transaction_table(transactions: DataFrame) -> DataFrame:
    """Return the deduplicated transactions in the schema used by ``build_correction_upserts``."""
    return (
        transactions.select(*TRANSACTION_SCHEMA)
        .distinct()
        .selectExpr(
            "*",
            "'unchanged' AS merge_action",
            "CAST(NULL AS STRUCT<delivered_at: TIMESTAMP_NTZ, line_id: BIGINT>) AS corrected_by",
            f"if(false, {_RECORD_STRUCT_SQL}, NULL) AS original",
        )
    )


def build_correction_upserts(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each transaction's latest delivered correction. A corrected row keeps its initial values in ``original``."""
    latest_corrections = get_latest_records(
        corrections, ["transaction_id"], "delivered_at", "line_id"
    )
    stored_record_sql = (
        f"struct({', '.join(f'stored.{name}' for name in TRANSACTION_SCHEMA)})"
    )
    original_sql = f"""
        CASE WHEN stored.corrected_by IS NOT NULL THEN stored.original
             WHEN stored IS NOT NULL THEN {stored_record_sql}
        END"""
    action_sql = f"if(original IS NULL, 'inserted', if(original <=> {_RECORD_STRUCT_SQL}, 'unchanged', 'updated'))"
    return (
        _join_stored_rows(latest_corrections, stored, "transaction_id")
        .withColumns(
            {
                "corrected_by": struct("delivered_at", "line_id"),
                "original": expr(original_sql),
            }
        )
        .filter("stored.corrected_by IS NULL OR corrected_by > stored.corrected_by")
        .withColumn("merge_action", expr(action_sql))
        .select(stored.columns)
    )


def init_profile_table(profiles: DataFrame) -> DataFrame:
    """Return each customer's current profile in the schema used by both profile merges."""
    return current_profiles(profiles).withColumn("merge_action", lit("kept"))


def build_profile_upserts(stored: DataFrame, appended_profiles: DataFrame) -> DataFrame:
    """Return each customer's current appended profile, if it is new or later in the file than the stored one."""
    return (
        _join_stored_rows(current_profiles(appended_profiles), stored, "customer_id")
        .filter("stored IS NULL OR profile_id > stored.profile_id")
        .withColumn(
            "merge_action", expr(f"if({_IS_NEW_KEY_SQL}, 'inserted', 'updated')")
        )
        .select(stored.columns)
    )


def build_relearned_profile_upserts(
    stored: DataFrame, learned_profiles: DataFrame
) -> DataFrame:
    """Return upserts for newly learned profiles, which always overwrite the stored ones."""
    action = expr(f"if({_IS_NEW_KEY_SQL}, 'inserted', 'refreshed')")
    return (
        _join_stored_rows(learned_profiles, stored, "customer_id")
        .withColumn("merge_action", action)
        .select(stored.columns)
    )


def init_label_table(truth: DataFrame) -> DataFrame:
    """Return the ground truth in the schema used by ``build_review_upserts``."""
    return truth.selectExpr(
        "transaction_id",
        "true_label",
        "labeled_at",
        "'kept' AS merge_action",
        "CAST(NULL AS BIGINT) AS review_id",
        "false AS withdrawn",
    )


def build_review_upserts(stored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each transaction's latest review, unless its stored label is newer.

    A withdrawn label is kept as a tombstone marked ``withdrawn``, so that an older review cannot restore it.
    """
    latest_reviews = get_latest_records(
        reviews, ["transaction_id"], "reviewed_at", "review_id"
    )
    is_newer_sql = """
        stored IS NULL OR reviewed_at > stored.labeled_at
        OR reviewed_at = stored.labeled_at AND coalesce(review_id > stored.review_id, true)"""
    return (
        _join_stored_rows(latest_reviews, stored, "transaction_id")
        .filter(is_newer_sql)
        .withColumnsRenamed({"new_label": "true_label", "reviewed_at": "labeled_at"})
        .withColumn(
            "merge_action", expr(f"if({_IS_NEW_KEY_SQL}, 'inserted', 'updated')")
        )
        .select(stored.columns)
    )


def get_active_labels(stored: DataFrame) -> DataFrame:
    """Return the labels that have not been withdrawn."""
    return stored.filter("NOT withdrawn").select(
        "transaction_id", "true_label", "labeled_at", "merge_action"
    )


def reviewed_truth(truth: DataFrame, reviews: DataFrame) -> DataFrame:
    """Apply all reviews to the ground truth and return the active labels, without storing an intermediate table."""
    upserts = build_review_upserts(init_label_table(truth), reviews)
    return get_active_labels(
        upserts.unionByName(
            init_label_table(truth).join(upserts, "transaction_id", "left_anti")
        )
    )
