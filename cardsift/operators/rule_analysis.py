"""Evaluate rules and customer profiles against the investigators' ground truth labels."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from cardsift.functions.labels import (
    SUSPICIOUS_THRESHOLD,
    band,
    severity_to_label,
    confusion_counts,
)
from cardsift.functions.literals import sql_text
from cardsift.functions.rules import BEHAVIORAL_RULES, OPERATIONAL_RULES, RuleSet
from cardsift.operators.evaluation import labelled
from cardsift.operators.rows import with_placeholder_rows
from cardsift.operators.scoring import with_score
from cardsift.operators.skew import lookup_join
from cardsift.sources.schemas import PROFILE_FIELDS
from cardsift.sources.scratch import materialize

# Which rule sets flagged a transaction, indexed by 2 * (live flagged) + (candidate flagged).
_FLAGGED_BY = ("neither", "candidate_only", "live_only", "both")


def count_firing_patterns(
    transactions: DataFrame, ground_truth: DataFrame, rules: RuleSet
) -> DataFrame:
    """Count labelled transactions (``n``) per combination of rule flags and ``actual``.

    Any metric that depends only on the rule weights can be computed from this small aggregate.
    """
    counts, packed_rules = _count_packed_patterns(transactions, ground_truth, rules)
    return counts.select(*packed_rules.flags(), "actual", "n")


def _count_packed_patterns(
    transactions: DataFrame, ground_truth: DataFrame, rules: RuleSet
) -> tuple[DataFrame, RuleSet]:
    bitmask_columns, packed_rules = rules.packed("fired")
    patterns = labelled(
        transactions.withColumns(bitmask_columns), ground_truth
    ).groupBy(*bitmask_columns, "actual")
    return patterns.agg(expr("count(1) AS n")), packed_rules


def compute_rule_effectiveness(
    labelled_df: DataFrame, rule_sets: Sequence[RuleSet]
) -> DataFrame:
    """Compute each rule's firing count, precision, recall and lift in a single pass."""
    counts_sql = ", ".join(
        f"struct({sql_text(rules.name)}, {sql_text(rule.name)}, "
        f"count_if({rule.condition}), count_if(actual AND ({rule.condition})))"
        for rules in rule_sets
        for rule in rules.rules
    )
    totals = labelled_df.selectExpr(
        "count(1) AS n",
        "count_if(actual) AS positives",
        f"array({counts_sql}) AS counts",
    )
    per_rule = totals.selectExpr(
        "n",
        "positives",
        "inline(counts) AS (rule_set, rule_name, fired, fired_positive)",
    )
    return per_rule.selectExpr(
        "* EXCEPT (n, positives)",
        "try_divide(fired_positive, fired) AS precision_rate",
        "try_divide(fired_positive, positives) AS recall_rate",
        "try_divide(try_divide(fired_positive, fired), try_divide(positives, n)) AS lift",
    )


def run_rule_ablation(
    transactions: DataFrame, ground_truth: DataFrame, rules: RuleSet = OPERATIONAL_RULES
) -> DataFrame:
    """Compute confusion counts and band changes with each rule removed in turn, plus a 'none' baseline."""
    patterns, all_rules = _count_packed_patterns(transactions, ground_truth, rules)
    variants = {"none": all_rules} | {
        rule.name: all_rules.without(rule.name) for rule in rules.rules
    }
    scores = map_from_arrays(
        lit(list(variants)), array(*(variant.score() for variant in variants.values()))
    )
    rescored_df = patterns.select(
        "n",
        "actual",
        all_rules.score().alias("whole_score"),
        explode(scores).alias("removed_rule", "score"),
    )
    band_changes = when(band("score") != band("whole_score"), col("n")).otherwise(0)
    return (
        with_placeholder_rows(rescored_df, removed_rule=list(variants))
        .groupBy("removed_rule")
        .agg(
            *confusion_counts(predicted=f"score >= {SUSPICIOUS_THRESHOLD}", weight="n"),
            F.sum(band_changes).alias("band_changes"),
        )
    )


def compare_bands_to_truth(
    profiled_df: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Count distinct transactions per operational band, behavioural band and true class, with each class's share."""
    scores = profiled_df.select(
        "transaction_id",
        OPERATIONAL_RULES.score().alias("own"),
        BEHAVIORAL_RULES.score().alias("habit"),
    )
    truth_class = when(isnull("actual"), "UNLABELLED").otherwise(
        severity_to_label("actual_severity", "OTHER")
    )
    bands = [
        band("own").alias("operational_band"),
        band("habit").alias("behavioral_band"),
    ]
    return (
        labelled(scores, ground_truth, "left")
        .groupBy(*bands, truth_class.alias("truth_class"))
        .agg(expr("count(1) AS n"))
        .selectExpr(
            "*",
            "n / sum(n) OVER (PARTITION BY operational_band, behavioral_band) AS share",
        )
    )


def compare_challenger_rules(
    transactions: DataFrame,
    ground_truth: DataFrame,
    candidates: Sequence[RuleSet],
    live_rules: RuleSet = OPERATIONAL_RULES,
) -> DataFrame:
    """For each candidate rule set, count the transactions flagged by it only, the live rules only, both or neither."""
    candidate_names = [rules.name for rules in candidates]
    scores = {f"score_{index}": rules.score() for index, rules in enumerate(candidates)}
    scored_df = transactions.withColumns({"live_score": live_rules.score(), **scores})
    scores_by_name = map_from_arrays(lit(candidate_names), array(*scores)).cast(
        "map<string, int>"
    )
    flagged_by_index = f"2 * int(live_score >= {SUSPICIOUS_THRESHOLD}) + int(score >= {SUSPICIOUS_THRESHOLD})"
    comparison_df = (
        labelled(scored_df, ground_truth, "left")
        .select(
            "actual", "live_score", explode(scores_by_name).alias("rule_set", "score")
        )
        .withColumn("flagged_by", expr(f"get(array{_FLAGGED_BY}, {flagged_by_index})"))
    )
    return (
        with_placeholder_rows(
            comparison_df, rule_set=candidate_names, flagged_by=_FLAGGED_BY
        )
        .groupBy("rule_set", "flagged_by")
        .agg(
            expr("count(score) AS n"),
            expr("count(actual) AS labelled"),
            expr("count_if(actual) AS positives"),
        )
    )


def backtest_profiles(
    transactions: DataFrame,
    ground_truth: DataFrame,
    profile_sources: Mapping[str, DataFrame],
) -> DataFrame:
    """Compute the behavioural rules' confusion counts for each profile source, a table with one row per customer."""
    tagged_dfs = [
        profiles.select(
            "customer_id",
            *PROFILE_FIELDS,
            lit(name).alias("profile_source"),
            lit(True).alias("found"),
        )
        for name, profiles in profile_sources.items()
    ]
    exploded_sources = explode(lit(list(profile_sources)))
    profiled_df = lookup_join(
        labelled(transactions, ground_truth).withColumn(
            "profile_source", exploded_sources
        ),
        reduce(DataFrame.unionByName, tagged_dfs),
        ["customer_id", "profile_source"],
        "transaction_id",
        traffic=transactions.withColumn("profile_source", exploded_sources),
    )
    scored_df = profiled_df.select(
        "profile_source", "actual", "found", BEHAVIORAL_RULES.score().alias("score")
    )
    return (
        with_placeholder_rows(scored_df, profile_source=list(profile_sources))
        .groupBy("profile_source")
        .agg(
            *confusion_counts(predicted=f"score >= {SUSPICIOUS_THRESHOLD}"),
            expr("count(score) - count(found) AS no_profile"),
        )
    )


def find_stale_profiles(
    stored_profiles: DataFrame, learned_profiles: DataFrame
) -> DataFrame:
    """Find customers whose typical transaction, built from the learned profile, scores above 0 on the stored one."""
    typical_transactions = learned_profiles.selectExpr(
        "customer_id",
        "history_size",
        "avg_amount AS amount",
        "avg_velocity AS velocity_24h",
        "common_country AS merchant_country",
        "preferred_category AS merchant_category",
        "false AS device_changed",
        "string(NULL) AS merchant_risk",
    )
    scored_df = with_score(
        typical_transactions.join(stored_profiles, "customer_id"),
        BEHAVIORAL_RULES,
        "typical_score",
    )
    return scored_df.filter("typical_score > 0").select(
        "customer_id", "history_size", "typical_score", "risk_factors"
    )


def audit_merchant_tiers(
    transactions: DataFrame,
    ground_truth: DataFrame,
    merchants: DataFrame,
    prior_weight: float,
    lift_threshold: float,
) -> DataFrame:
    """Compute each merchant's positive rate, smoothed toward the overall rate, and flag understated risk tiers."""
    per_merchant = labelled(transactions, ground_truth).groupBy("merchant_id")
    counts = materialize(
        per_merchant.agg(
            expr("count(1) AS labelled"), expr("count_if(actual) AS positives")
        )
    )
    overall_rate = counts.selectExpr(
        "try_divide(sum(positives), sum(labelled))"
    ).scalar()
    return (
        counts.filter("merchant_id IS NOT NULL")
        .join(merchants.select("merchant_id", "merchant_risk"), "merchant_id", "left")
        .withColumn("overall", overall_rate)
        .withColumn(
            "smoothed_rate",
            expr(
                f"(positives + {prior_weight} * overall) / (labelled + {prior_weight})"
            ),
        )
        .selectExpr(
            "merchant_id",
            "merchant_risk",
            "labelled",
            "positives",
            "smoothed_rate",
            f"smoothed_rate > {lift_threshold} * overall AND NOT (merchant_risk <=> 'HIGH') AS underrated",
        )
    )
