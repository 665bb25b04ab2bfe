"""Validate, load and apply rule sets from an analyst-maintained table."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, expr, inline, lit, struct

from cardsift.functions.labels import band
from cardsift.functions.literals import sql_double, sql_text
from cardsift.functions.rules import Rule, RuleSet
from cardsift.operators.rows import collect_summary
from cardsift.sources.schemas import FEATURES

_NUMERIC_FEATURES = tuple(
    name for name, sql_type in FEATURES.items() if sql_type in ("double", "bigint")
)
_STRING_FEATURES = tuple(
    name for name, sql_type in FEATURES.items() if sql_type == "string"
)
_BOOLEAN_FEATURES = tuple(
    name for name, sql_type in FEATURES.items() if sql_type == "boolean"
)

# Comparison operator -> (supported features, SQL predicate template).
_COMPARISONS = {
    "gt": (_NUMERIC_FEATURES, "{feature} > {number} AND NOT isnan({feature})"),
    "lt": (_NUMERIC_FEATURES, "{feature} < {number}"),
    "eq": (_STRING_FEATURES, "{feature} = {text}"),
    "ne": (_STRING_FEATURES, "{feature} != {text}"),
    "differs": (_STRING_FEATURES, "{feature} != {other_feature}"),
    "is_true": (_BOOLEAN_FEATURES, "{feature}"),
    "is_false": (_BOOLEAN_FEATURES, "NOT {feature}"),
}


def validate_rules(risk_rules: DataFrame) -> DataFrame:
    """Add a ``fault`` column with the reason the rule can never fire, or null if the rule is valid."""
    is_supported_sql = " OR ".join(
        f"comparison = '{name}' AND feature IN {features}"
        for name, (features, _) in _COMPARISONS.items()
    )
    fault_sql = f"""
        CASE WHEN feature NOT IN {tuple(FEATURES)} THEN 'unknown_feature'
             WHEN NOT ({is_supported_sql}) THEN 'wrong_comparison'
             WHEN comparison IN ('gt', 'lt') AND nanvl(number_value, NULL) IS NULL THEN 'missing_limit'
             WHEN comparison IN ('eq', 'ne', 'differs') AND text_value IS NULL THEN 'missing_text'
             WHEN comparison = 'differs' AND text_value NOT IN {_STRING_FEATURES} THEN 'unknown_other_feature'
             WHEN comparison = 'differs' AND text_value = feature THEN 'compared_with_itself'
        END"""
    return risk_rules.withColumn("fault", expr(fault_sql))


def load_rule_sets(risk_rules: DataFrame) -> tuple[list[RuleSet], list[dict]]:
    """Return the table's rule sets and the invalid rules that were excluded from them.

    Rules are configuration, so they are compiled to column expressions that score each row with no join or shuffle.
    """
    rows = sorted(
        collect_summary(validate_rules(risk_rules), "rules"),
        key=lambda row: (row.rule_set, row.rule_id),
    )
    rule_sets = [
        RuleSet(
            name, tuple(_row_to_rule(row) for row in rule_rows if row.fault is None)
        )
        for name, rule_rows in groupby(rows, key=lambda row: row.rule_set)
    ]
    invalid_rules = [
        {"rule_set": row.rule_set, "rule_id": row.rule_id, "fault": row.fault}
        for row in rows
        if row.fault
    ]
    return rule_sets, invalid_rules


def _row_to_rule(row: Row) -> Rule:
    _, predicate = _COMPARISONS[row.comparison]
    condition = predicate.format(
        feature=row.feature,
        number=sql_double(row.number_value or 0),
        text=sql_text(row.text_value or ""),
        other_feature=row.text_value,
    )
    return Rule(f"rule_{row.rule_id}", condition, row.weight, row.reason)


def score_by_rule_set(
    transactions: DataFrame, rule_sets: Sequence[RuleSet]
) -> DataFrame:
    """Return ``score``, ``rule_label`` and ``risk_factors`` per distinct ``transaction_id`` and ``rule_set``."""
    flag_columns, results = {}, []
    for index, rules in enumerate(rule_sets):
        bitmask_columns, packed_rules = rules.packed(f"fired_{index}")
        flag_columns |= bitmask_columns
        results.append(
            struct(lit(rules.name), packed_rules.score(), packed_rules.reasons())
        )
    results_array = array(*results).cast(
        "array<struct<rule_set: string, score: int, risk_factors: string>>"
    )
    deduplicated_df = (
        transactions.withColumns(flag_columns)
        .select("transaction_id", *flag_columns)
        .distinct()
    )
    scored_df = deduplicated_df.select("transaction_id", inline(results_array))
    return scored_df.select(
        "transaction_id",
        "rule_set",
        "score",
        band("score").alias("rule_label"),
        "risk_factors",
    )
