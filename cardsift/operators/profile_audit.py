"""Audit of profile lookups that reports every problem customer instead of failing on the first, as strict jobs do."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat_ws,
    expr,
    greatest,
    struct,
    when,
)

from cardsift.functions.hashing import row_hash
from cardsift.functions.money import cents_at_risk, try_cast_cents
from cardsift.operators.profiles import last_by, get_profile_order_columns
from cardsift.operators.scoring import with_behavioral_score
from cardsift.operators.skew import lookup_join
from cardsift.sources.schemas import BEHAVIORAL_FEATURES, PROFILE_FIELDS


def doubtful_lookups(
    transactions: DataFrame, profiles: DataFrame, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per customer whose transactions have a profile lookup ``problem``.

    The current profile is the latest by ``order_by``. The possible problems are:

    - "guest": the transactions have a null ``customer_id``.
    - "unknown": the customer has no profile.
    - "ambiguous": conflicting profiles tie for latest.
    - "overridden": the latest profile is unambiguous, but another has a higher ``profile_id`` and is used by default.

    ``differing_fields`` lists the fields on which the profiles conflict. Each row also has the number of distinct
    ``transactions``, their ``cents_at_risk`` and, for overridden profiles, how many would change behavioural band.
    """
    features = transactions.select(
        "transaction_id", "customer_id", *BEHAVIORAL_FEATURES
    )
    joined = lookup_join(
        features,
        _summarize_profile_conflicts(profiles, order_by),
        ["customer_id"],
        "transaction_id",
    )
    problem_sql = """CASE WHEN customer_id IS NULL THEN 'guest' WHEN ambiguous IS NULL THEN 'unknown'
                      WHEN ambiguous THEN 'ambiguous' WHEN differing_fields != '' THEN 'overridden' END"""
    flagged = joined.withColumn("problem", expr(problem_sql)).filter(
        "problem IS NOT NULL"
    )
    for profile_col in ("by_order", "by_default"):
        scored = with_behavioral_score(flagged.select("*", f"{profile_col}.*"))
        flagged = scored.withColumn(profile_col, col("rule_label")).select(
            flagged.columns
        )

    group_keys = ["customer_id", "problem", "differing_fields"]
    changes_band = expr(
        "if(problem = 'overridden', bigint(by_order != by_default), NULL) AS changes_band"
    )
    # Deduplicate after filtering, so that the many unaffected transactions stay out of this shuffle.
    affected = flagged.select(
        "transaction_id", *group_keys, cents_at_risk().alias("cents"), changes_band
    ).distinct()
    return affected.groupBy(*group_keys).agg(
        expr("count(1) AS transactions"),
        try_cast_cents("sum(cents)").alias("cents_at_risk"),
        expr("sum(changes_band) AS band_changes"),
    )


def _summarize_profile_conflicts(
    profiles: DataFrame, order_by: Sequence[str] | None
) -> DataFrame:
    """Compare each customer's latest profile under ``order_by`` and the default ordering, in a single aggregation.

    Conflicts between tied rows are detected by comparing each field's minimum and maximum hash.
    """
    order_cols = get_profile_order_columns(profiles, order_by)
    default_order_cols = get_profile_order_columns(profiles) or order_cols
    fields = struct(*PROFILE_FIELDS)

    def is_ambiguous(name: str) -> Column:
        return last_by(order_cols, row_hash(name)) != bitwise_not(
            last_by(order_cols, bitwise_not(row_hash(name)))
        )

    def is_overridden(name: str) -> Column:
        return last_by(order_cols, row_hash(name)) != last_by(
            default_order_cols, row_hash(name)
        )

    differing_fields = (
        when(is_ambiguous(name) | is_overridden(name), name) for name in PROFILE_FIELDS
    )
    return profiles.groupBy("customer_id").agg(
        last_by(order_cols, fields).alias("by_order"),
        last_by(default_order_cols, fields).alias("by_default"),
        greatest(*map(is_ambiguous, PROFILE_FIELDS)).alias("ambiguous"),
        concat_ws(",", *differing_fields).alias("differing_fields"),
    )
