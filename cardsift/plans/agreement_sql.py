"""DuckDB reference queries for the expected output of the agreement jobs."""

from cardsift.plans import shared_sql as sql

_LABELS = "['LEGIT', 'SUSPICIOUS', 'FRAUD']"

BAND_OVERRIDES = f"""
    SELECT model_version, transaction_id, score, {sql.band("score")} AS rule_label, classification,
           CASE sign(list_position({_LABELS}, upper(classification)) - list_position({_LABELS}, rule_label))
                WHEN 1 THEN 'raised' WHEN -1 THEN 'lowered' ELSE 'invalid' END AS direction,
           CASE WHEN labeled_at IS NULL THEN 'unknown'
                WHEN {sql.positive("classification")} = (score >= 30) THEN 'neutral'
                WHEN {sql.positive("classification")} = {sql.positive("true_label")} THEN 'helped'
                ELSE 'hurt' END AS effect
    FROM {sql.LATEST_PREDICTIONS} LEFT JOIN ground_truth USING (transaction_id)
    WHERE score IS NOT NULL AND upper(classification) IS DISTINCT FROM rule_label"""

RERUN_STABILITY = f"""
    SELECT model_version, count(*) AS predicted, {sql.count("runs > 1")} AS rerun,
           {sql.count("labels > 1")} AS label_changed, {sql.count("decisions > 1")} AS decision_changed,
           1 - label_changed / nullif(rerun, 0) AS stability
    FROM (SELECT model_version, count(DISTINCT prediction_id) AS runs, count(DISTINCT [classification]) AS labels,
                 count(DISTINCT {sql.positive("classification")}) AS decisions
          FROM recorded_predictions GROUP BY model_version, transaction_id)
    GROUP BY model_version"""

MAJORITY_VOTES = f"""
    SELECT transaction_id,
           CASE most WHEN 0 THEN NULL WHEN f THEN 'FRAUD' WHEN s THEN 'SUSPICIOUS' ELSE 'LEGIT' END AS vote_label,
           (f + s + l)::INT AS votes, most::INT AS winning_votes, sign(f) + sign(s) + sign(l) > 1 AS disputed
    FROM (SELECT transaction_id, {sql.count("upper(classification) = 'FRAUD'")} AS f,
                 {sql.count("upper(classification) = 'SUSPICIOUS'")} AS s,
                 {sql.count("upper(classification) = 'LEGIT'")} AS l, greatest(f, s, l) AS most
          FROM {sql.LATEST_PREDICTIONS} GROUP BY transaction_id)"""

VERSION_PAIRS = f"""
    WITH pairs AS (
        SELECT a.model_version AS version_a, b.model_version AS version_b, a.predicted::INT AS pa,
               b.predicted::INT AS pb, a.predicted = a.actual AS a_right, b.predicted = b.actual AS b_right
        FROM {sql.LABELLED_PREDICTIONS} a JOIN {sql.LABELLED_PREDICTIONS} b USING (transaction_id) WHERE a.model_version < b.model_version),
    counted AS (
        SELECT version_a, version_b, count(*) AS n, {sql.count("a_right AND b_right")} AS both_right,
               {sql.count("a_right AND NOT b_right")} AS only_a_right,
               {sql.count("b_right AND NOT a_right")} AS only_b_right,
               {sql.count("NOT a_right AND NOT b_right")} AS both_wrong,
               avg(pa) * avg(pb) + (1 - avg(pa)) * (1 - avg(pb)) AS e
        FROM pairs GROUP BY ALL)
    SELECT * EXCLUDE (e), (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar,
           ((both_right + both_wrong) / n - e) / nullif(1 - e, 0) AS kappa
    FROM counted"""
