"""Tests for scoring rules, labels and monetary rounding, using manually calculated expected values."""

import pytest
from pyspark.sql.functions import col

from cardsift.functions.labels import band, is_positive
from cardsift.functions.literals import sql_text
from cardsift.functions.money import cents, mean_amount
from cardsift.functions.rules import BEHAVIORAL_RULES, OPERATIONAL_RULES, Rule, RuleSet
from cardsift.operators.rows import collect_summary
from cardsift.operators.rule_sets import load_rule_sets, score_by_rule_set
from cardsift.operators.scoring import with_both_scores
from cardsift.plans.scoring import score_rule_sets
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import FEATURES, INPUT_SCHEMAS, PROFILE_FIELDS, to_ddl
from cardsift.sources.synthetic import (
    assign_customers,
    generate_profiles,
    generate_transactions,
)
from tests.support import payment, collect_sorted_rows, write_tables

NAN = float("nan")


def profiled(spark, *row_overrides):
    profile = {
        "avg_amount": 1000.0,
        "common_country": "BR",
        "preferred_category": "FOOD",
        "avg_velocity": 5.0,
    }
    rows = [payment(i, **profile | fields) for i, fields in enumerate(row_overrides)]
    return spark.createDataFrame(
        rows, to_ddl(INPUT_SCHEMAS["card_transactions"] | PROFILE_FIELDS)
    )


def values(df, column):
    return [value for (value,) in df.select(column).collect()]


def test_operational_and_behavioral_scores_match_worked_examples(spark):
    cases = {
        (
            3465.86,
            "MEDIUM",
            "TECH",
            1,
            "MX",
            "US",
            True,
            True,
            559,
            471.24,
            "MX",
            "GAMING",
            2.0,
            False,
        ): (60, 65),
        (
            884.63,
            "LOW",
            "GAMING",
            1,
            "AR",
            "MX",
            False,
            False,
            987,
            1258.6,
            "US",
            "GAMING",
            1.0,
            False,
        ): (30, 25),
        (
            2884.39,
            "MEDIUM",
            "FOOD",
            2,
            "US",
            "US",
            False,
            True,
            775,
            854.69,
            "MX",
            "TECH",
            2.0,
            False,
        ): (0, 75),
        (
            3209.18,
            "LOW",
            "FOOD",
            8,
            "AR",
            "MX",
            False,
            False,
            6,
            1223.32,
            "BR",
            "GAMING",
            3.0,
            False,
        ): (75, 65),
        (
            6833.43,
            "HIGH",
            "TECH",
            11,
            "MX",
            "US",
            True,
            False,
            511,
            565.59,
            "AR",
            "TECH",
            4.0,
            False,
        ): (100, 100),
        (
            7217.37,
            "HIGH",
            "FOOD",
            10,
            "US",
            "US",
            False,
            True,
            848,
            437.46,
            "MX",
            "FOOD",
            5.0,
            True,
        ): (80, 75),
        (None,) * 14: (0, 0),
    }
    scored_df = with_both_scores(
        spark.createDataFrame(list(cases), to_ddl(FEATURES | PROFILE_FIELDS))
    )
    assert [
        tuple(row)
        for row in scored_df.select("risk_score", "behavioral_score").collect()
    ] == list(cases.values())


def test_operational_rules_use_exclusive_thresholds_and_exact_string_matching(spark):
    cases = [
        ("amount", 3000.0, 3000.01),
        ("velocity_24h", 8, 9),
        ("customer_age_days", 10, 9),
    ]
    cases += [
        ("amount", NAN, float("inf")),
        ("merchant_risk", "high", "HIGH"),
        ("ip_country", None, "br"),
    ]
    df = profiled(
        spark, *({column: value} for column, *inputs in cases for value in inputs)
    )
    assert values(df, OPERATIONAL_RULES.score()) == [
        0,
        25,
        0,
        30,
        0,
        20,
        0,
        25,
        0,
        25,
        0,
        20,
    ]


def test_amount_deviation_uses_double_precision(spark):
    amounts = [
        (3000.0, 1000.0),
        (3000.01, 1000.0),
        (300.3, 100.1),
        (NAN, 1.0),
        (1.0, NAN),
        (1.0, None),
    ]
    df = profiled(
        spark,
        *(
            {"amount": amount, "avg_amount": avg_amount}
            for amount, avg_amount in amounts
        ),
    )
    assert values(df, BEHAVIORAL_RULES.score()) == [0, 30, 30, 0, 0, 0]


def test_reasons_follow_rule_order(spark):
    df = profiled(spark, {}, {"card_present": False, "amount": 5000.0})
    assert values(df, OPERATIONAL_RULES.reasons()) == [
        "",
        "High transaction amount | Card not present",
    ]
    assert values(df, OPERATIONAL_RULES.bullets()) == [
        "",
        "- High transaction amount\n- Card not present",
    ]


def test_band_lower_bounds_are_inclusive(spark):
    scores_df = spark.createDataFrame([(29,), (30,), (59,), (60,)], "score int")
    assert values(scores_df, band("score")) == [
        "LEGIT",
        "SUSPICIOUS",
        "SUSPICIOUS",
        "FRAUD",
    ]


def test_positive_label_policies_handle_standard_and_malformed_labels(spark):
    labels = ["FRAUD", "SUSPICIOUS", "LEGIT", "fraud", "legit", "FRAUD.", None]
    df = spark.createDataFrame([(label,) for label in labels], "label string")
    assert values(df, is_positive("label", "flagged")) == [
        True,
        True,
        False,
        True,
        False,
        False,
        False,
    ]
    assert values(df, is_positive("label", "not_legit")) == [
        True,
        True,
        False,
        True,
        True,
        True,
        True,
    ]
    assert values(df, is_positive("label", "fraud_only")) == [
        True,
        False,
        False,
        False,
        False,
        False,
        False,
    ]


def test_amounts_round_half_away_from_zero(spark):
    amounts_df = spark.createDataFrame(
        [(0.125,), (-0.125,), (19.99,), (NAN,), (float("inf"),)], "amount double"
    )
    assert values(amounts_df, cents()) == [13, -13, 1999, None, None]
    totals_df = spark.createDataFrame(
        [(535, 2), (-535, 2), (100, 3), (None, 0)], "total bigint, n bigint"
    )
    assert values(totals_df, mean_amount("total", "n")) == [2.68, -2.68, 0.33, None]


def test_strings_round_trip_as_sql_literals(spark):
    texts = [
        "",
        "plain",
        "it's",
        "a\\n",
        "${spark.app.name}",
        "'); --",
        "é😀\n",
        "/* x */",
    ]
    assert list(spark.range(1).selectExpr(*map(sql_text, texts)).first()) == texts


def test_rule_set_can_span_multiple_bitmask_words(spark):
    rule_set = RuleSet(
        "ladder",
        tuple(Rule(f"over_{n}", f"amount > {n}", n % 2, str(n)) for n in range(150)),
    )
    scored_row = score_by_rule_set(
        profiled(spark, {"amount": 130.0}), [rule_set]
    ).first()
    assert (scored_row.score, scored_row.risk_factors) == (
        65,
        " | ".join(map(str, range(130))),
    )


def test_rules_that_can_never_fire_are_reported(spark, tmp_path):
    invalid_rules = {
        "unknown_feature": {"feature": "mood", "comparison": "gt", "number_value": 1.0},
        "wrong_comparison": {
            "feature": "ip_country",
            "comparison": "gt",
            "number_value": 1.0,
        },
        "missing_limit": {"feature": "amount", "comparison": "lt", "number_value": NAN},
        "missing_text": {"feature": "ip_country", "comparison": "ne"},
        "unknown_other_feature": {
            "feature": "ip_country",
            "comparison": "differs",
            "text_value": "amount",
        },
        "compared_with_itself": {
            "feature": "ip_country",
            "comparison": "differs",
            "text_value": "ip_country",
        },
    }
    rule_specs = [
        *invalid_rules.values(),
        {"feature": "card_present", "comparison": "is_true"},
    ]
    rules = [
        {"rule_id": rule_id, "rule_set": "draft", "weight": 7, **rule}
        for rule_id, rule in enumerate(rule_specs)
    ]
    data_dir = write_tables(tmp_path, card_transactions=[payment(1)], risk_rules=rules)
    assert score_rule_sets(spark, data_dir, data_dir).first().score == 7
    assert [
        entry["fault"] for entry in Outputs(spark, data_dir).load("faulty_rules")
    ] == list(invalid_rules)


def test_oversized_summary_raises_instead_of_truncating(spark):
    assert len(collect_summary(spark.range(5), "things", max_rows=5)) == 5
    rule_exprs = [
        "id AS rule_id",
        "'all' AS rule_set",
        "'amount' AS feature",
        "'gt' AS comparison",
        "1D AS number_value",
    ]
    with pytest.raises(ValueError, match="at most 10000 rules"):
        load_rule_sets(spark.range(10_001).selectExpr(*rule_exprs, "'' AS text_value"))


def test_synthetic_data_is_in_range_and_independent_of_partitioning(spark):
    transactions_df = assign_customers(generate_transactions(spark, 3_000))
    pdf = transactions_df.toPandas()
    assert transactions_df.dtypes == [
        ("transaction_id", "bigint"),
        *FEATURES.items(),
        ("customer_id", "bigint"),
    ]
    assert (
        sorted(pdf.transaction_id) == list(range(1, 3_001))
        and pdf.amount.between(10, 8_000).all()
    )
    assert set(pdf.velocity_24h) == set(range(1, 16)) and set(pdf.customer_id) == set(
        range(1, 51)
    )
    assert (pdf.merchant_country == pdf.ip_country).mean() == pytest.approx(
        0.25, abs=0.03
    )
    assert collect_sorted_rows(
        assign_customers(transactions_df.repartition(7))
    ) == collect_sorted_rows(transactions_df)
    assert collect_sorted_rows(
        generate_transactions(spark, 10, seed=1)
    ) != collect_sorted_rows(generate_transactions(spark, 10))

    customers_df = transactions_df.select("customer_id").distinct()
    profiles_df = generate_profiles(customers_df)
    assert collect_sorted_rows(profiles_df) == collect_sorted_rows(
        generate_profiles(customers_df.repartition(3))
    )
    assert (
        profiles_df.where(
            col("avg_amount").between(100, 3_000) & col("avg_velocity").between(1, 5)
        ).count()
        == 50
    )
