"""DuckDB reference queries for the metric jobs."""

from cardsift.plans import shared_sql as sql

_SCORED_PREDICTIONS = f"(FROM {sql.LABELLED_PREDICTIONS} WHERE score IS NOT NULL)"
_PREDICTIONS_WITH_TRANSACTIONS = (
    f"(FROM {sql.LABELLED_PREDICTIONS} JOIN {sql.TRANSACTIONS} USING (transaction_id))"
)
_LOSS_CENTS = f"greatest({sql.CENTS}, 0)"

SCORECARD = f"""
    SELECT model_version, n, (tp + tn) / n AS accuracy, tp / nullif(tp + fp, 0) AS precision_rate,
           tp / nullif(tp + fn, 0) AS recall_rate, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
           fp / nullif(fp + tn, 0) AS false_positive_rate, (tp + fn) / n AS flag_all_accuracy,
           same / n AS exact_match_rate, tokens / nullif(tp, 0) AS tokens_per_catch
    FROM (SELECT model_version, count(*) AS n, {sql.outcome_counts()}, {sql.total("total_tokens")} AS tokens,
                 {sql.count("upper(classification) = upper(true_label)")} AS same
          FROM {sql.LABELLED_PREDICTIONS} GROUP BY model_version)"""

MULTICLASS_CONFUSION_MATRIX = f"""
    WITH classes(name) AS (VALUES ('LEGIT'), ('SUSPICIOUS'), ('FRAUD'), ('OTHER')),
    cells AS (
        SELECT model_version, a.name AS actual, p.name AS predicted,
               count(*) FILTER (WHERE {sql.label_class("true_label")} = a.name
                                  AND {sql.label_class("classification")} = p.name) AS n
        FROM {sql.LABELLED_PREDICTIONS}, classes a, classes p GROUP BY model_version, a.name, p.name)
    SELECT *, n / nullif(sum(n) OVER (PARTITION BY model_version, actual), 0) AS share_of_actual,
           n / nullif(sum(n) OVER (PARTITION BY model_version, predicted), 0) AS share_of_predicted
    FROM cells"""

OUTCOMES_BY_SEGMENT = f"""
    SELECT model_version,
           ['both', 'country', 'category', 'all'][grouping(merchant_country, merchant_category) + 1] AS level,
           merchant_country, merchant_category, {sql.outcome_counts()},
           {sql.total(f"if(actual AND NOT predicted, {_LOSS_CENTS}, 0)")} AS missed_cents,
           {sql.total(f"if(predicted AND NOT actual, {_LOSS_CENTS}, 0)")} AS false_alarm_cents
    FROM {_PREDICTIONS_WITH_TRANSACTIONS} GROUP BY model_version, CUBE (merchant_country, merchant_category)"""

OUTCOMES_BY_DAY = f"""
    SELECT *, sum(tp) OVER seven / nullif(sum(tp + fp) OVER seven, 0) AS precision_7d,
           sum(tp) OVER seven / nullif(sum(tp + fn) OVER seven, 0) AS recall_7d
    FROM (SELECT model_version, ts::DATE AS payment_date, {sql.outcome_counts()} FROM {_PREDICTIONS_WITH_TRANSACTIONS} GROUP BY ALL)
    WINDOW seven AS (PARTITION BY model_version ORDER BY payment_date RANGE INTERVAL 6 DAYS PRECEDING)"""

OUTCOMES_BY_THRESHOLD = f"""
    SELECT model_version, threshold::INT AS threshold, {sql.outcome_counts(predicted="score >= t.threshold")},
           tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate,
           fp / nullif(fp + tn, 0) AS false_positive_rate
    FROM {_SCORED_PREDICTIONS}, range(101) t(threshold) GROUP BY model_version, t.threshold"""

RANKING_METRICS = f"""
    WITH placed AS (
        SELECT *, rank() OVER rising + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2 AS mid_rank,
               avg(actual::INT) OVER falling AS precision_here,
               sum(actual::INT) OVER falling / sum(actual::INT) OVER whole
                   - sum(1 - actual::INT) OVER falling / sum(1 - actual::INT) OVER whole AS gap
        FROM {_SCORED_PREDICTIONS}
        WINDOW whole AS (PARTITION BY model_version), rising AS (PARTITION BY model_version ORDER BY score),
               falling AS (PARTITION BY model_version ORDER BY score DESC))
    SELECT model_version, {sql.count("actual")} AS positives, {sql.count("NOT actual")} AS negatives,
           (sum(mid_rank) FILTER (WHERE actual) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
               AS roc_auc,
           if(positives * negatives > 0, avg(precision_here) FILTER (WHERE actual), NULL) AS average_precision,
           if(positives * negatives > 0, max(abs(gap)), NULL) AS ks
    FROM placed GROUP BY model_version"""

# Max-min formula for isotonic regression: over the score intervals containing a score, take the minimum positive rate
# for each interval start, then the maximum across starts.
CALIBRATED_SCORES = f"""
    WITH counts AS (
        SELECT model_version, score, count(*) AS n, {sql.count("actual")} AS positives FROM {_SCORED_PREDICTIONS} GROUP BY ALL),
    runs AS (
        SELECT model_version, a.score AS low, b.score AS high, sum(b.positives) OVER run / sum(b.n) OVER run AS rate
        FROM counts a JOIN counts b USING (model_version) WHERE a.score <= b.score
        WINDOW run AS (PARTITION BY model_version, a.score ORDER BY b.score))
    SELECT model_version, score, n, positives, max(rate) AS probability
    FROM (SELECT model_version, score, n, positives, low, min(rate) AS rate
          FROM counts JOIN runs USING (model_version) WHERE score BETWEEN low AND high GROUP BY ALL)
    GROUP BY ALL"""

MIN_COST_THRESHOLDS = f"""
    WITH costs AS (
        SELECT model_version, merchant_country, t::INT AS threshold, {sql.count("score >= t")} AS flagged,
               {sql.total(f"if(score >= t, 5000, if(upper(true_label) = 'FRAUD', {_LOSS_CENTS}, 0))")} AS cost_cents
        FROM {_PREDICTIONS_WITH_TRANSACTIONS}, range(102) thresholds(t) WHERE score IS NOT NULL GROUP BY ALL)
    SELECT *, max(if(threshold = 30, cost_cents, NULL)) OVER (PARTITION BY model_version, merchant_country)
                  AS default_cost_cents
    FROM costs
    QUALIFY row_number() OVER (PARTITION BY model_version, merchant_country ORDER BY cost_cents, threshold DESC) = 1"""

CASCADE_SAVINGS = f"""
    SELECT model_version, margin, {sql.count("is_sent")} AS sent,
           {sql.total("if(is_sent, total_tokens, 0)")} AS tokens_spent,
           {sql.total("if(is_sent, 0, total_tokens)")} AS tokens_saved,
           {sql.outcome_counts(predicted="if(is_sent, predicted, score >= 30)")}
    FROM (SELECT *, abs(score - 30) < margin AS is_sent FROM {_SCORED_PREDICTIONS}, unnest([0, 5, 10, 20, 100]) margins(margin))
    GROUP BY ALL"""
