"""DuckDB reference queries for the rule analysis jobs."""

from cardsift.plans import shared_sql as sql
from cardsift.plans.scoring_sql import RULE_SET_SCORES

RULE_EFFECTIVENESS = " UNION ALL ".join(
    f"""SELECT '{rule_set}' AS rule_set, '{name}' AS rule_name, {sql.count(condition)} AS fired,
               {sql.count(f"actual AND {condition}")} AS fired_positive,
               fired_positive / nullif(fired, 0) AS precision_rate,
               fired_positive / nullif({sql.count("actual")}, 0) AS recall_rate,
               precision_rate / nullif(avg(actual::INT), 0) AS lift
        FROM {sql.LABELLED_TRANSACTIONS} LEFT JOIN {sql.CURRENT_PROFILES} USING (customer_id)"""
    for rule_set, rules in (
        ("operational", sql.OPERATIONAL_RULES),
        ("behavioral", sql.BEHAVIORAL_RULES),
    )
    for name, condition, _, _ in rules
)


def _build_ablation_query(removed: str) -> str:
    score = sql.score(
        tuple(rule for rule in sql.OPERATIONAL_RULES if rule[0] != removed)
    )
    return f"""
        SELECT '{removed}' AS removed_rule, {sql.outcome_counts(predicted=f"{score} >= 30")},
               {sql.count(f"{sql.band(score)} <> {sql.band(sql.RISK_SCORE)}")} AS band_changes
        FROM {sql.LABELLED_TRANSACTIONS}"""


RULE_ABLATION = " UNION ALL ".join(
    map(_build_ablation_query, ["none", *(rule[0] for rule in sql.OPERATIONAL_RULES)])
)

BANDS_AGAINST_TRUTH = f"""
    SELECT *, n / sum(n) OVER (PARTITION BY operational_band, behavioral_band) AS share
    FROM (SELECT {sql.band("risk_score")} AS operational_band, {sql.band(sql.BEHAVIORAL_SCORE)} AS behavioral_band,
                 if(labeled_at IS NULL, 'UNLABELLED', {sql.label_class("true_label")}) AS truth_class, count(*) AS n
          FROM {sql.SCORED_TRANSACTIONS} LEFT JOIN {sql.CURRENT_PROFILES} USING (customer_id)
                            LEFT JOIN ground_truth USING (transaction_id)
          GROUP BY ALL)"""

CHALLENGER_OVERLAP = f"""
    WITH sides(flagged_by, live, candidate) AS (
        VALUES ('both', true, true), ('live_only', true, false), ('candidate_only', false, true),
               ('neither', false, false))
    SELECT rule_set, flagged_by, {sql.count("fits")} AS n, {sql.count("fits AND labeled_at IS NOT NULL")} AS labelled,
           {sql.count(f"fits AND {sql.positive('true_label')}")} AS positives
    FROM (SELECT *, live = (risk_score >= 30) AND candidate = (score >= 30) AS fits
          FROM ({RULE_SET_SCORES}) JOIN {sql.SCORED_TRANSACTIONS} USING (transaction_id)
               LEFT JOIN ground_truth USING (transaction_id), sides)
    GROUP BY ALL"""

FREQUENT_REASON_SETS = f"""
    WITH RECURSIVE alerts AS (
        SELECT *, count(*) OVER (PARTITION BY model_version) AS total FROM {sql.LABELLED_PREDICTIONS} WHERE predicted),
    named AS (
        SELECT DISTINCT model_version, transaction_id, actual, total,
               unnest(string_split(risk_factors, ' | ')) AS reason
        FROM alerts),
    common AS (FROM named WHERE reason <> '' QUALIFY count(*) OVER (PARTITION BY model_version, reason) * 50 >= total),
    subsets AS (
        SELECT model_version, transaction_id, actual, total, reason AS last_reason, [reason] AS chosen FROM common
        UNION ALL
        SELECT model_version, transaction_id, s.actual, s.total, reason, list_append(chosen, reason)
        FROM subsets s JOIN common USING (model_version, transaction_id) WHERE reason > last_reason)
    SELECT model_version, array_to_string(chosen, ' | ') AS reasons, len(chosen)::INT AS set_size, count(*) AS alerts,
           {sql.count("NOT actual")} AS false_alarms
    FROM subsets GROUP BY model_version, chosen, total HAVING count(*) * 50 >= total"""

MERCHANT_TIERS = f"""
    SELECT merchant_id, merchant_risk, labelled, positives, (positives + 20 * p) / (labelled + 20) AS smoothed_rate,
           smoothed_rate > 1.5 * p AND merchant_risk IS DISTINCT FROM 'HIGH' AS underrated
    FROM (SELECT merchant_id, count(*) AS labelled, {sql.count("actual")} AS positives
          FROM {sql.LABELLED_TRANSACTIONS} WHERE merchant_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN merchants USING (merchant_id), (SELECT avg(actual::INT) AS p FROM {sql.LABELLED_TRANSACTIONS})"""
