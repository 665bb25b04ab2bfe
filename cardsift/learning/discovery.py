"""Learn short, interpretable rules with beam search and sequential covering.

Each transaction is encoded as a bitmask of the candidate conditions it satisfies, and rows are counted per distinct
mask. A rule is also a bitmask, and matches the rows that have all of its bits set. Each search step is a single
aggregation over those counts, with a result size bounded by the number of candidates.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline

from cardsift.functions.labels import FRAUD_THRESHOLD, SUSPICIOUS_THRESHOLD
from cardsift.functions.literals import literal_array, sql_text
from cardsift.functions.rules import Rule, RuleSet
from cardsift.operators.rows import collect_summary, value_counts
from cardsift.sources.scratch import materialize

# Low quantiles provide the candidate "<" thresholds, and high quantiles the candidate ">" thresholds.
_LOW_QUANTILES = (0.01, 0.03, 0.1)
_HIGH_QUANTILES = (0.5, 0.75, 0.9, 0.97, 0.99)

# Numeric SQL expression -> reason template for a threshold on it.
_NUMERIC_FEATURES = {
    "nanvl(amount, NULL)": "amount {} {}",
    "velocity_24h": "{} {} attempts in a day",
    "customer_age_days": "account age {} {} days",
    "nanvl(try_divide(amount, avg_amount), NULL)": "amount {} {} times the usual",
    "nanvl(try_divide(velocity_24h, avg_velocity), NULL)": "velocity {} {} times the usual",
}
_BOOLEAN_FEATURES = {
    "device_changed": "device changed",
    "NOT card_present": "card not present",
    "merchant_country != ip_country": "merchant and network countries differ",
    "merchant_country != common_country": "away from the usual country",
    "merchant_category != preferred_category": "outside the usual category",
    "card_present != usual_card_present": "card used in an unusual way",
}
# Categorical column -> reason template for one of its values.
_CATEGORICAL_FEATURES = {
    "merchant_risk": "{}-risk merchant",
    "merchant_category": "{} merchant",
    "merchant_country": "merchant in {}",
    "ip_country": "network in {}",
}
# Bits per mask word. A mask is stored as an array with enough words to hold all conditions.
_WORD_BITS = 63


@dataclass(frozen=True)
class SearchConfig:
    """Rule search limits. A rule's precision lower bound must be at least ``min_lift`` times the base rate."""

    max_rules: int = 5
    max_conditions: int = 3
    beam_width: int = 20
    min_caught: int = 3
    min_lift: float = 2.0


@dataclass(frozen=True)
class _Condition:
    sql: str
    words: str
    # A rule has at most one condition per subject, e.g. a single upper bound on the amount.
    subject: str


def discover(examples_df: DataFrame, config: SearchConfig) -> RuleSet:
    """Learn rules that predict ``actual``, selecting each one on the rows that earlier rules do not cover.

    ``examples_df`` contains feature and profile columns, and is scanned three times. Each rule's weight is enough to
    flag a transaction on its own, and scales up to the fraud threshold with the rule's precision.
    """
    quantiles_sql = f"array{_LOW_QUANTILES + _HIGH_QUANTILES}"
    base_rate, *limits = examples_df.selectExpr(
        "avg(int(actual))",
        *(
            f"percentile_approx(double({feature}), {quantiles_sql})"
            for feature in _NUMERIC_FEATURES
        ),
    ).first()
    if not base_rate:
        return RuleSet("discovered", ())

    boolean_conditions = [
        _Condition(sql, reason, sql) for sql, reason in _BOOLEAN_FEATURES.items()
    ]
    threshold_conditions = _threshold_conditions(limits)
    categorical_conditions = _categorical_conditions(
        examples_df, base_rate, config.min_caught
    )
    conditions = [*boolean_conditions, *categorical_conditions, *threshold_conditions]
    grouped_by_mask = examples_df.groupBy(_build_bitmask(conditions).alias("mask"))
    uncovered_df = materialize(
        grouped_by_mask.agg(expr("count(1) AS n"), expr("count_if(actual) AS caught"))
    )
    candidates = _beam_search(uncovered_df, conditions, base_rate, config)

    rules = []
    while candidates and len(rules) < config.max_rules:
        match_counts = _count_rule_matches(uncovered_df, candidates)
        candidates = [
            rule
            for rule, (n, positives) in match_counts.items()
            if _meets_rule_criteria(n, positives, base_rate, config)
        ]
        if candidates:
            best_rule = max(
                candidates,
                key=lambda rule: (
                    _z_score(*match_counts[rule], base_rate),
                    -rule.bit_count(),
                    -rule,
                ),
            )
            rules.append(
                _build_rule(
                    len(rules) + 1,
                    best_rule,
                    conditions,
                    _precision_lower_bound(*match_counts[best_rule]),
                )
            )
            mismatch_predicates = (
                f"mask[{index}] & {bits}L != {bits}L"
                for index, bits in _bitmask_words(best_rule)
            )
            uncovered_df = uncovered_df.filter(" OR ".join(mismatch_predicates))
    return RuleSet("discovered", tuple(rules))


def _categorical_conditions(
    examples_df: DataFrame, base_rate: float, min_positives: int
) -> list[_Condition]:
    """Return an equality condition for each categorical value with enough positive rows, highest z-score first."""
    counts_df = value_counts(
        examples_df, ["actual"], list(_CATEGORICAL_FEATURES)
    ).filter("value IS NOT NULL")
    agg_exprs = (expr("sum(count) AS n"), expr("sum(count * int(actual)) AS caught"))
    candidates_df = (
        counts_df.groupBy("feature", "value")
        .agg(*agg_exprs)
        .filter(col("caught") >= min_positives)
    )
    rows = collect_summary(candidates_df, "category values with positive rows")
    rows.sort(
        key=lambda row: (
            -_z_score(row.n, row.caught, base_rate),
            row.feature,
            row.value,
        )
    )
    return [
        _Condition(
            f"{feature} = {sql_text(value)}",
            _CATEGORICAL_FEATURES[feature].format(value),
            feature,
        )
        for feature, value, *_ in rows
    ]


def _build_bitmask(conditions: list[_Condition]) -> Column:
    bit_exprs = [
        f"if({condition.sql}, {1 << bit % _WORD_BITS}L, 0L)"
        for bit, condition in enumerate(conditions)
    ]
    return array(
        *(
            expr(" | ".join(bit_exprs[i : i + _WORD_BITS]))
            for i in range(0, len(bit_exprs), _WORD_BITS)
        )
    )


def _bitmask_words(rule: int) -> list[tuple[int, int]]:
    """Return ``(index, bits)`` for each non-zero word of the rule's bitmask."""
    words = (
        rule >> offset & (1 << _WORD_BITS) - 1
        for offset in range(0, rule.bit_length(), _WORD_BITS)
    )
    return [(index, bits) for index, bits in enumerate(words) if bits]


def _threshold_conditions(limits: list[list[float] | None]) -> list[_Condition]:
    conditions = []
    comparisons = [("<", "under")] * len(_LOW_QUANTILES) + [(">", "over")] * len(
        _HIGH_QUANTILES
    )
    for (feature, template), values in zip(
        _NUMERIC_FEATURES.items(), limits, strict=True
    ):
        for (op, direction), value in zip(comparisons, values or (), strict=False):
            if math.isfinite(value):
                threshold = f"{float(f'{value:.2g}'):g}"
                conditions.append(
                    _Condition(
                        f"{feature} {op} {threshold}",
                        template.format(direction, threshold),
                        feature + op,
                    )
                )
    return list(dict.fromkeys(conditions))


def _beam_search(
    counts_df: DataFrame,
    conditions: list[_Condition],
    base_rate: float,
    config: SearchConfig,
) -> list[int]:
    """Extend the rules with the highest z-scores one condition at a time, and return all qualifying rules found."""
    beam, qualifying_rules = [0], []
    for _ in range(config.max_conditions):
        used_subjects = {
            rule: {part.subject for part in _parts(rule, conditions)} for rule in beam
        }
        extended_rules = {
            rule | 1 << bit
            for rule in beam
            for bit, condition in enumerate(conditions)
            if condition.subject not in used_subjects[rule]
        }
        match_counts = _count_rule_matches(counts_df, sorted(extended_rules))
        qualifying_rules += [
            rule
            for rule, (n, positives) in match_counts.items()
            if _meets_rule_criteria(n, positives, base_rate, config)
        ]
        beam = sorted(
            match_counts,
            key=lambda rule: (-_z_score(*match_counts[rule], base_rate), rule),
        )[: config.beam_width]
    return qualifying_rules


def _count_rule_matches(
    counts_df: DataFrame, rules: list[int]
) -> dict[int, tuple[int, int]]:
    """Return the total and positive match counts of each rule, omitting rules with no matches."""
    rule_words = [_bitmask_words(rule) for rule in rules]
    rule_rows = (
        (index, *zip(*words, strict=True)) for index, words in enumerate(rule_words)
    )
    matches_df = counts_df.select(
        "*",
        inline(
            literal_array(rule_rows, "rule int, places array<int>, bits array<bigint>")
        ),
    )
    for i in range(max(map(len, rule_words), default=0)):
        matches_df = matches_df.filter(
            f"get(mask, get(places, {i})) & get(bits, {i}) <=> get(bits, {i})"
        )
    return {
        rules[index]: (n, positives)
        for index, n, positives in matches_df.groupBy("rule")
        .sum("n", "caught")
        .collect()
    }


def _z_score(n: int, positives: int, base_rate: float) -> float:
    """Return the z-score of the positive count against the base rate, up to a constant factor."""
    return (positives - n * base_rate) / math.sqrt(n)


def _precision_lower_bound(n: int, positives: int, z: float = 1.645) -> float:
    """Return the one-sided Wilson lower bound on precision, at 95% confidence by default."""
    return (
        positives
        + z * z / 2
        - z * math.sqrt(positives * (n - positives) / n + z * z / 4)
    ) / (n + z * z)


def _meets_rule_criteria(
    n: int, positives: int, base_rate: float, config: SearchConfig
) -> bool:
    return (
        positives >= config.min_caught
        and _precision_lower_bound(n, positives) >= config.min_lift * base_rate
    )


def _parts(rule: int, conditions: list[_Condition]) -> list[_Condition]:
    return [condition for bit, condition in enumerate(conditions) if rule >> bit & 1]


def _build_rule(
    rule_number: int, rule: int, conditions: list[_Condition], precision: float
) -> Rule:
    rule_conditions = _parts(rule, conditions)
    return Rule(
        name=f"discovered_{rule_number}",
        condition=" AND ".join(condition.sql for condition in rule_conditions),
        weight=SUSPICIOUS_THRESHOLD
        + 5 * round(precision * (FRAUD_THRESHOLD - SUSPICIOUS_THRESHOLD) / 5),
        reason=", ".join(condition.words for condition in rule_conditions).capitalize(),
    )
