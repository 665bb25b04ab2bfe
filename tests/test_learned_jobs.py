"""Tests for model-fitting jobs, checked against brute-force implementations or held-out labels."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from cardsift.functions.labels import LABELS
from cardsift.functions.rules import Rule, RuleSet
from cardsift.learning import classifier, consensus, newton, signals
from cardsift.operators import ranking
from cardsift.plans import learning
from cardsift.plans import shared_sql as sql
from cardsift.plans.agreement import consensus_without_truth
from cardsift.plans.metrics import bootstrap_metric_intervals
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import FEATURES
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    payment,
    collect_sorted_rows,
    write_tables,
)

MARCH_START = datetime(2025, 3, 1)
RULE_NAMES = [name for name, *_ in sql.OPERATIONAL_RULES]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def roc_auc(scores: pd.Series, actual: pd.Series) -> float:
    positives = actual.sum()
    return (scores.rank()[actual].sum() - positives * (positives + 1) / 2) / (
        positives * (~actual).sum()
    )


def load_flags_and_labels(folder: str) -> tuple[np.ndarray, np.ndarray]:
    flags = ", ".join(
        f"coalesce({condition}, false)" for _, condition, _, _ in sql.OPERATIONAL_RULES
    )
    rows = np.array(
        connect_duckdb(folder)
        .sql(f"SELECT {flags}, actual FROM {sql.LABELLED_TRANSACTIONS}")
        .fetchall(),
        dtype=int,
    )
    return rows[:, :-1], rows[:, -1]


def test_tuned_weights_match_row_level_greedy_search(spark, data_dir):
    flags, actual = load_flags_and_labels(data_dir)

    def count_errors(weights):
        return int(((flags @ weights >= 30) != actual).sum())

    weights, moves = [weight for _, _, weight, _ in sql.OPERATIONAL_RULES], 0
    errors_before = count_errors(weights)
    while True:
        candidates = [
            weights[:i] + [weights[i] + step] + weights[i + 1 :]
            for i in range(7)
            for step in (-5, 5)
        ]
        best = min(
            (
                option
                for option in candidates
                if 0 <= min(option) and max(option) <= 100
            ),
            key=count_errors,
        )
        if count_errors(best) >= count_errors(weights):
            break
        weights, moves = best, moves + 1
    expected = [
        (*pair, moves, errors_before, count_errors(weights))
        for pair in zip(RULE_NAMES, weights, strict=True)
    ]
    assert_same_rows(learning.tune_rule_weights(spark, data_dir).collect(), expected)


def test_loss_gradient_is_zero_at_learned_weights(spark, data_dir):
    flags, actual = load_flags_and_labels(data_dir)
    fitted = {
        row.term: row for row in learning.learn_rule_weights(spark, data_dir).collect()
    }
    coefficients = np.array([fitted[name].coefficient for name in RULE_NAMES])
    residuals = (
        1 / (1 + np.exp(-flags @ coefficients - fitted["intercept"].coefficient))
        - actual
    )
    assert residuals.mean() == pytest.approx(0, abs=1e-8)
    assert residuals @ flags / len(actual) + 0.001 * coefficients == pytest.approx(
        0, abs=1e-8
    )
    assert [fitted[name].fired for name in [*RULE_NAMES, "intercept"]] == [
        *flags.sum(axis=0),
        len(actual),
    ]


def test_no_weights_are_learned_from_one_class(spark, tmp_path):
    labels = [{"transaction_id": 1, "true_label": "FRAUD", "labeled_at": MARCH_START}]
    folder = write_tables(tmp_path, card_transactions=[payment(1)], ground_truth=labels)
    assert learning.learn_rule_weights(spark, folder).isEmpty()


@pytest.mark.parametrize("versions_in_memory", [consensus.MAX_VERSIONS_IN_MEMORY, 0])
def test_consensus_matches_row_level_expectation_maximization(
    spark, data_dir, monkeypatch, versions_in_memory
):
    monkeypatch.setattr(consensus, "MAX_VERSIONS_IN_MEMORY", versions_in_memory)
    votes_sql = f"""SELECT transaction_id, model_version, upper(classification) <> 'LEGIT'
                FROM {sql.LATEST_PREDICTIONS} WHERE upper(classification) IN {LABELS}"""
    votes_by_txn = defaultdict(dict)
    for txn_id, version, vote in connect_duckdb(data_dir).sql(votes_sql).fetchall():
        votes_by_txn[txn_id][version] = vote
    versions = {version for votes in votes_by_txn.values() for version in votes}
    posteriors = {
        key: sum(votes.values()) / len(votes) for key, votes in votes_by_txn.items()
    }
    for _ in range(20):
        prevalence = (sum(posteriors.values()) + 1) / (len(posteriors) + 2)
        rates = {}
        for version in versions:
            samples = [
                (posteriors[key], votes[version])
                for key, votes in votes_by_txn.items()
                if version in votes
            ]
            sensitivity = (sum(q * vote for q, vote in samples) + 1) / (
                sum(q for q, _ in samples) + 2
            )
            specificity = (sum((1 - q) * (1 - vote) for q, vote in samples) + 1) / (
                sum(1 - q for q, _ in samples) + 2
            )
            rates[version] = (len(samples), sensitivity, specificity)
        for key, votes in votes_by_txn.items():
            a = prevalence * math.prod(
                rates[v][1] if vote else 1 - rates[v][1] for v, vote in votes.items()
            )
            b = (1 - prevalence) * math.prod(
                1 - rates[v][2] if vote else rates[v][2] for v, vote in votes.items()
            )
            posteriors[key] = a / (a + b)
    expected = [(version, *rates[version], prevalence) for version in versions]
    assert_same_rows(consensus_without_truth(spark, data_dir).collect(), expected)


def test_bootstrap_intervals_agree_with_the_normal_approximation(spark, data_dir):
    counts_sql = f"SELECT model_version, {sql.outcome_counts()} FROM {sql.LABELLED_PREDICTIONS} GROUP BY ALL"
    expected = {}
    for version, tp, tn, fp, fn in connect_duckdb(data_dir).sql(counts_sql).fetchall():
        metrics = {
            "accuracy": (tp + tn, tp + tn + fp + fn),
            "precision": (tp, tp + fp),
            "recall": (tp, tp + fn),
        }
        expected |= {
            (version, metric): (n, successes / n)
            for metric, (successes, n) in metrics.items()
            if n
        }
    rows = collect_sorted_rows(bootstrap_metric_intervals(spark, data_dir))
    assert {row[:2]: row[2:4] for row in rows} == expected
    for _, _, n, estimate, low, high in rows:
        se = math.sqrt(estimate * (1 - estimate) / n)
        assert 0 <= low <= high <= 1
        if n >= 100:
            assert (low, high) == pytest.approx(
                (estimate - 1.96 * se, estimate + 1.96 * se), abs=se + 1 / n
            )
    assert rows == collect_sorted_rows(bootstrap_metric_intervals(spark, data_dir))
    assert rows != collect_sorted_rows(
        bootstrap_metric_intervals(spark, data_dir, seed=7)
    )


def test_classifier_beats_the_rules_on_held_out_labels(spark, sample_dir, tmp_path):
    scores = learning.train_fraud_classifier(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    conn = connect_duckdb(sample_dir)
    labelled = conn.sql(
        f"SELECT *, {sql.RISK_SCORE} AS risk_score FROM {sql.LABELLED_TRANSACTIONS}"
    ).df()
    held_out = labelled.merge(scores, on="transaction_id")
    base_rate = labelled.actual[
        (labelled.ts < MARCH_START) & (labelled.labeled_at < MARCH_START)
    ].mean()

    assert len(held_out) >= 1_000
    assert roc_auc(held_out.probability, held_out.actual) >= roc_auc(
        held_out.risk_score, held_out.actual
    )
    assert ((held_out.probability - held_out.actual) ** 2).mean() < (
        (base_rate - held_out.actual) ** 2
    ).mean()
    report = json.loads((tmp_path / "held_out_quality.json").read_text())
    assert report["classifier"]["roc_auc"] == pytest.approx(
        roc_auc(held_out.probability, held_out.actual)
    )
    assert report["operational_rules"]["roc_auc"] == pytest.approx(
        roc_auc(held_out.risk_score, held_out.actual)
    )


def test_classifier_scores_all_rows_after_cutoff_without_label_leakage(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    ts_by_txn = {
        row["transaction_id"]: row["ts"] for row in tables["card_transactions"]
    }
    first = collect_sorted_rows(
        learning.train_fraud_classifier(
            spark, write_tables(tmp_path / "first", **tables)
        )
    )
    for label in tables["ground_truth"]:
        if (
            max(
                label["labeled_at"], ts_by_txn.get(label["transaction_id"], MARCH_START)
            )
            >= MARCH_START
        ):
            label["true_label"] = "FRAUD"
    second = collect_sorted_rows(
        learning.train_fraud_classifier(
            spark, write_tables(tmp_path / "second", **tables)
        )
    )

    assert sorted(row[0] for row in first) == sorted(
        txn_id for txn_id, ts in ts_by_txn.items() if ts >= MARCH_START
    )
    assert all(
        0 <= probability <= 1 and flagged == (probability >= 0.5)
        for _, probability, flagged in first
    )
    assert [row[1] for row in first] == pytest.approx(
        [row[1] for row in second], abs=1e-6
    )


def test_explanations_are_finite_for_edge_case_rows(spark, awkward_dir):
    alerts = (
        learning.train_fraud_classifier(spark, awkward_dir).where("flagged").toPandas()
    )
    explained = learning.explain_learned_scores(spark, awkward_dir).toPandas()
    assert sorted(explained.transaction_id) == sorted(alerts.transaction_id) != []
    assert (
        np.isfinite(explained.top_contribution).all()
        and (explained.risk_factors != "").all()
    )


def test_explanations_match_alerts_and_list_valid_risk_factors(spark, sample_dir):
    alerts = (
        learning.train_fraud_classifier(spark, sample_dir).where("flagged").toPandas()
    )
    explained = learning.explain_learned_scores(spark, sample_dir).toPandas()
    joined = explained.merge(alerts, on="transaction_id").merge(
        connect_duckdb(sample_dir).sql(f"FROM {sql.TRANSACTIONS}").df()
    )

    assert len(joined) == len(alerts) == len(explained) > 0
    assert joined.probability_x.to_list() == pytest.approx(
        joined.probability_y.to_list(), abs=1e-6
    )
    assert (joined.top_contribution > 0).all()
    valid_reasons = {signal.reason for signal in classifier.SIGNALS}
    for reasons in joined.risk_factors.str.split(" | ", regex=False):
        assert 1 <= len(reasons) <= 3 and set(reasons) <= valid_reasons
    device_alerts = joined[joined.risk_factors.str.contains("Device")]
    assert len(device_alerts) > 0 and device_alerts.device_changed.dropna().all()
    country_alerts = joined[
        joined.risk_factors.str.contains("countries not known to match")
    ]
    assert (
        len(country_alerts) > 0
        and (country_alerts.merchant_country != country_alerts.ip_country).all()
    )


def test_unlisted_country_is_learned_and_is_top_risk_factor_in_saved_model(
    spark, tmp_path
):
    transactions, truth = [], []
    for txn_id in range(600):
        country, label = ("BR", "LEGIT") if txn_id % 5 else ("CL", "FRAUD")
        fields = {
            "merchant_country": country,
            "ip_country": None,
            "device_changed": txn_id % 10 < 3,
        }
        transactions.append(
            payment(txn_id, ts=datetime(2025, txn_id % 3 + 1, 9), **fields)
        )
        truth.append(
            {
                "transaction_id": txn_id,
                "true_label": label,
                "labeled_at": transactions[-1]["ts"],
            }
        )
    folder = write_tables(
        tmp_path / "data", card_transactions=transactions, ground_truth=truth
    )
    output = str(tmp_path)
    learning.train_fraud_classifier(spark, folder, output)
    assert (
        learning.discover_rules(spark, folder, max_conditions=1).first().condition
        == "merchant_country = 'CL'"
    )

    unlabelled_dir = write_tables(
        tmp_path / "unlabelled", card_transactions=transactions
    )
    explained = learning.explain_learned_scores(spark, unlabelled_dir, output).collect()
    assert sorted(row.transaction_id for row in explained) == list(range(5, 600, 15))
    assert all(
        row.risk_factors.startswith("Risky merchant country") for row in explained
    )


def test_first_risk_factor_has_largest_contribution(spark, sample_dir, tmp_path):
    explained = learning.explain_learned_scores(spark, sample_dir, str(tmp_path))
    model = classifier.Model(**Outputs(spark, str(tmp_path)).load("fraud_classifier"))
    alerts = explained.join(
        spark.read.parquet(f"{sample_dir}/card_transactions.parquet"), "transaction_id"
    )
    for reasons, *terms in alerts.selectExpr(
        "risk_factors", *model.terms.values()
    ).collect():
        contributions = {
            reason: term - model.usual[reason]
            for reason, term in zip(model.terms, terms, strict=True)
        }
        assert reasons.startswith(max(contributions, key=contributions.get))


def test_rows_outside_sample_affect_coefficients(spark, tmp_path):
    rows = [payment(txn_id, device_changed=txn_id % 2 == 0) for txn_id in range(4_000)]
    train_df = spark.read.parquet(
        f"{write_tables(tmp_path, card_transactions=rows)}/card_transactions.parquet"
    )
    model = classifier.train(
        train_df.selectExpr("*", "int(transaction_id % 20 IN (0, 2, 4, 1)) AS label"),
        2,
        60,
    )
    scored = (
        classifier.with_probabilities(train_df, model)
        .selectExpr("device_changed", "probabilities[1]")
        .distinct()
    )
    assert dict(scored.collect()) == pytest.approx({True: 0.3, False: 0.1}, abs=0.01)


def test_non_convergence_is_logged(monkeypatch, caplog):
    monkeypatch.setattr(newton, "MAX_STEPS", 1)
    newton.minimise(
        partial(newton.log_loss, np.eye(2), np.array([0, 1]), np.ones(2)),
        np.zeros(2),
        np.zeros(2),
        1e-9,
    )
    assert "not converged" in caplog.text


def test_distilled_student_approximates_teacher_labels(spark, data_dir, tmp_path):
    predictions = learning.distill_model_labels(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    teacher_sql = f"""
        SELECT t.*, nullif({sql.label_class("classification")}, 'OTHER') AS taught
        FROM {sql.TRANSACTIONS} t
        LEFT JOIN (FROM {sql.LATEST_PREDICTIONS} WHERE model_version = 'v1') USING (transaction_id)"""
    rows = connect_duckdb(data_dir).sql(teacher_sql).df()
    is_training = rows.taught.notna() & (rows.ts < MARCH_START)
    scored = rows[~is_training].merge(predictions, on="transaction_id")

    assert len(scored) == len(predictions) == (~is_training).sum()
    assert scored.taught.fillna("").equals(scored.teacher_label.fillna(""))
    assert (
        scored.student_label.isin(LABELS).all()
        and scored.confidence.between(0, 1).all()
    )
    assert (
        len(
            classifier.Model(**Outputs(spark, str(tmp_path)).load("student")).intercepts
        )
        == 2
    )
    held_out = scored.dropna(subset="taught")
    if len(held_out) >= 1_000:
        majority_label = rows.taught[is_training].mode()[0]
        assert (held_out.student_label != held_out.taught).sum() <= (
            held_out.taught != majority_label
        ).sum() / 2


def test_discovery_finds_injected_pattern_missed_by_operational_rules(spark, tmp_path):
    rng = np.random.default_rng(5)
    transactions = [
        payment(
            txn_id,
            amount=float(rng.integers(20, 2_900)),
            merchant_category=str(rng.choice(["FOOD", "TECH", "TRAVEL", "GAMING"])),
            card_present=bool(rng.random() < 0.7),
            ts=datetime(2025, 1 + txn_id % 3, 10),
        )
        for txn_id in range(900)
    ]
    labels = [
        {
            "transaction_id": row["transaction_id"],
            "true_label": (
                "FRAUD"
                if row["merchant_category"] == "GAMING" and not row["card_present"]
                else "LEGIT"
            ),
            "labeled_at": row["ts"],
        }
        for row in transactions
    ]
    folder = write_tables(tmp_path, card_transactions=transactions, ground_truth=labels)
    (rule,) = learning.discover_rules(spark, folder).collect()
    assert rule.condition == "NOT card_present AND merchant_category = 'GAMING'"
    assert rule.reason == "Card not present, gaming merchant"
    assert rule.precision_rate == rule.held_out_precision == 1

    rule_set = RuleSet(
        "new", (Rule(rule.rule_name, rule.condition, rule.weight, rule.reason),)
    )
    flagged = spark.read.parquet(f"{folder}/card_transactions.parquet").where(
        rule_set.score() >= 30
    )
    assert flagged.count() == rule.caught + rule.held_out_caught


def test_discovery_finds_interaction_effect_in_high_cardinality_column(spark, tmp_path):
    cases = (
        [("GAMING", False, True)] * 30
        + [("GAMING", True, False)] * 600
        + [("FOOD", False, False)] * 60
    )
    cases += [
        (f"KIND{category_id}", True, i < 3)
        for category_id in range(70)
        for i in range(12)
    ]
    transactions = [
        payment(txn_id, merchant_category=category, card_present=is_present)
        for txn_id, (category, is_present, _) in enumerate(cases)
    ]
    labels = [
        {
            "transaction_id": txn_id,
            "true_label": "FRAUD" if is_fraud else "LEGIT",
            "labeled_at": datetime(2025, 1, 16),
        }
        for txn_id, (*_, is_fraud) in enumerate(cases)
    ]
    rules = learning.discover_rules(
        spark,
        write_tables(tmp_path, card_transactions=transactions, ground_truth=labels),
    )
    assert collect_sorted_rows(rules.select("condition", "caught")) == [
        ("NOT card_present AND merchant_category = 'GAMING'", 30)
    ]


def test_discovery_finds_injected_pattern_in_edge_case_rows(spark, tmp_path):
    tables = generate_edge_case_tables(seed=4)
    device_changed_by_txn = {
        row["transaction_id"]: row.get("device_changed")
        for row in tables["card_transactions"]
    }
    tables["ground_truth"] = [
        {
            "transaction_id": txn_id,
            "true_label": "FRAUD" if flag else None,
            "labeled_at": datetime(2025, 1, 1),
        }
        for txn_id, flag in device_changed_by_txn.items()
    ]
    (rule,) = learning.discover_rules(spark, write_tables(tmp_path, **tables)).collect()
    assert (rule.condition, rule.held_out_precision) == ("device_changed", 1)


def test_discovered_rules_generalize_to_held_out_labels(spark, sample_dir):
    rules = learning.discover_rules(spark, sample_dir).toPandas()
    assert 1 <= len(rules) <= 5 and rules.weight.between(30, 60).all()
    assert np.average(rules.held_out_lift.fillna(0), weights=rules.held_out_fired) > 2


def test_segments_are_compact_and_distances_exact(spark, data_dir):
    features_sql = f"""
        SELECT customer_id, count(*) AS n, ln(count(*)),
               coalesce(avg(ln(if({sql.AMOUNT} > 0 AND isfinite(amount), amount, NULL))), 0),
               avg(if(velocity_24h > 8, 1, 0)), avg(if(device_changed, 1, 0)),
               avg(if(merchant_country <> ip_country, 1, 0)), avg(if(NOT card_present, 1, 0))
        FROM {sql.TRANSACTIONS} WHERE customer_id IS NOT NULL GROUP BY ALL HAVING n >= 5 ORDER BY customer_id"""
    expected = connect_duckdb(data_dir).sql(features_sql).df()
    result = (
        learning.segment_customers(spark, data_dir)
        .toPandas()
        .sort_values("customer_id", ignore_index=True)
    )
    assert result[["customer_id", "n"]].equals(expected[["customer_id", "n"]])

    features = expected.iloc[:, 2:]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result.segment).mean()
    distances = pd.DataFrame(
        {
            s: np.linalg.norm(scaled - centroid, axis=1)
            for s, centroid in centroids.iterrows()
        }
    )
    assert result.distance.to_list() == pytest.approx(
        [distances.at[i, s] for i, s in result.segment.items()], abs=1e-9
    )
    if len(result) >= 100:
        assert set(result.segment) == set(range(5))
        assert (distances.idxmin(axis=1) == result.segment).mean() >= 0.95
        assert (result.distance**2).sum() <= 0.7 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize(("customers", "kinds"), [(1, 1), (3, 1), (6, 2)])
def test_identical_customers_have_zero_distance_to_centroid(
    spark, tmp_path, customers, kinds
):
    transactions = [
        payment(i, customer_id=i % customers, amount=0.1 + i % kinds)
        for i in range(7 * customers)
    ]
    result = learning.segment_customers(
        spark, write_tables(tmp_path, card_transactions=transactions)
    ).collect()
    assert [(row.n, row.distance) for row in result] == [
        (7, pytest.approx(0, abs=1e-9))
    ] * customers


@pytest.mark.parametrize("max_merged_rank", [ranking.MAX_MERGED_RANK, 1])
def test_anomalies_are_exactly_the_top_percent(
    spark, data_dir, tmp_path, monkeypatch, max_merged_rank
):
    monkeypatch.setattr(ranking, "MAX_MERGED_RANK", max_merged_rank)
    conn = connect_duckdb(data_dir)
    transactions = conn.sql(f"FROM {sql.TRANSACTIONS}").df()
    result = (
        learning.detect_anomalies(spark, data_dir, str(tmp_path))
        .toPandas()
        .merge(transactions)
    )
    ranked = result.sort_values(
        ["anomaly_score", "transaction_id"], ascending=[False, True]
    )
    top_n = math.ceil(len(transactions) / 100)

    assert ranked.is_anomaly.to_list() == [True] * top_n + [False] * (
        len(transactions) - top_n
    )
    assert np.isfinite(result.anomaly_score).all()
    assert (
        result.groupby(list(FEATURES), dropna=False).anomaly_score.nunique().max() == 1
    )
    labelled = result.merge(
        conn.sql(f"SELECT transaction_id, actual FROM {sql.LABELLED_TRANSACTIONS}").df()
    )
    reported_auc = json.loads((tmp_path / "anomaly_quality.json").read_text())[
        "anomaly_score"
    ]["roc_auc"]
    assert reported_auc == pytest.approx(
        roc_auc(labelled.anomaly_score, labelled.actual)
    )
    if len(labelled) >= 1_000:
        assert reported_auc >= 0.65


def test_rarer_values_have_higher_anomaly_scores(spark, tmp_path):
    amounts = [1e9] + [900.0] * 3 + [100.0] * 5_000
    folder = write_tables(
        tmp_path,
        card_transactions=[
            payment(n, amount=amount) for n, amount in enumerate(amounts)
        ],
    )
    scores = dict(learning.detect_anomalies(spark, folder).drop("is_anomaly").collect())
    assert scores[0] > scores[1] > scores[4]


@pytest.mark.usefixtures("as_if_huge")
def test_top_flag_breaks_large_tie_by_id(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_MERGED_RANK", 1)
    df = spark.range(-500, 501).withColumn(
        "score", when(col("id") > 497, 2.0).otherwise(1.0)
    )
    flagged = ranking.with_top_flag(df, "score", "id", 40, "top").where("top")
    assert Counter(row.id for row in flagged.collect()) == Counter(
        [498, 499, 500, *range(-500, -102)]
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.learn_rule_weights,
        learning.train_fraud_classifier,
        learning.explain_learned_scores,
        learning.distill_model_labels,
        learning.discover_rules,
        learning.segment_customers,
        learning.detect_anomalies,
        consensus_without_truth,
        bootstrap_metric_intervals,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_rare_countries_get_individual_or_bucketed_coefficients_from_full_data(
    spark, monkeypatch
):
    monkeypatch.setattr(signals, "OWN_VALUES", 3)
    country = "CASE WHEN id < 40 THEN 'rare' WHEN id < 70 THEN 'rarer' WHEN id % 2 = 0 THEN 'BR' ELSE 'US' END"
    defaults = {
        name: lit(value)
        for name, value in payment(0).items()
        if name in (*FEATURES, "ts")
    }
    train_df = spark.range(200_000, numPartitions=2).withColumns(
        defaults | {"merchant_country": expr(country)}
    )
    train_df = train_df.selectExpr(
        "*", "id AS transaction_id", "int(id < 70 OR id % 10 < 2) AS label"
    )
    model = classifier.train(train_df, classes=2, sample_rows=2_000)
    scored = classifier.with_probabilities(train_df.where("id < 80"), model)
    risk = dict(scored.selectExpr("merchant_country", "probabilities[1]").collect())
    assert min(risk["rare"], risk["rarer"]) > 0.35 > 0.21 > max(risk["BR"], risk["US"])
    assert (
        "'rare'" in model.terms["Risky merchant country"]
        and "'rarer'" not in model.terms["Risky merchant country"]
    )
