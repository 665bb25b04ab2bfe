"""Validate transactions before they are scored or sent to a paid model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsift.operators.profiles import attach_profiles
from cardsift.sources.schemas import DOMAINS, FEATURES

_VALID_VALUES = {
    "amount": "isnan(amount) OR amount > 0 AND amount < double('inf')",
    "velocity_24h": "velocity_24h >= 1",
    "customer_age_days": "customer_age_days >= 0",
    **{name: f"{name} IN {values}" for name, values in DOMAINS.items()},
}

# (field, problem) -> SQL predicate that is true when a transaction fails the check.
_VALIDATION_CHECKS = {
    **{(name, "missing"): f"{name} IS NULL" for name in (*FEATURES, "customer_id")},
    ("amount", "missing"): "amount IS NULL OR isnan(amount)",
    **{
        (name, "out_of_domain"): f"NOT ({is_valid_sql})"
        for name, is_valid_sql in _VALID_VALUES.items()
    },
    ("customer_id", "no_profile"): "customer_id IS NOT NULL AND NOT has_profile",
    ("transaction_id", "repeated"): "copies > 1",
}


def check_transactions(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Deduplicate transactions and add ``problems``, an array of ``field:problem`` strings, and a ``usable`` flag.

    Duplicate delivery is reported as a problem, but it is the only one that leaves a transaction usable.
    """
    deduplicated_df = transactions.groupBy(transactions.columns).agg(
        expr("count(1) AS copies")
    )
    checks_sql = ", ".join(
        f"if({condition}, '{field}:{problem}', NULL)"
        for (field, problem), condition in _VALIDATION_CHECKS.items()
    )
    return (
        attach_profiles(deduplicated_df, profiles, "keep", traffic=transactions)
        .withColumn("problems", expr(f"array_except(array({checks_sql}), array(NULL))"))
        .select(
            *transactions.columns,
            "problems",
            expr("size(problems) = int(copies > 1) AS usable"),
        )
    )


def explode_problems(validated_df: DataFrame) -> DataFrame:
    """Explode the output of ``check_transactions`` into one row per ``transaction_id``, ``field`` and ``problem``."""
    return validated_df.selectExpr(
        "transaction_id", "explode(problems) AS found"
    ).selectExpr(
        "transaction_id",
        "substring_index(found, ':', 1) AS field",
        "substring_index(found, ':', -1) AS problem",
    )
