"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Definitions are deliberately duplicated rather than imported, so a bug in the Spark code causes a result mismatch.
"""


def number(column: str) -> str:
    """Convert NaN to null. The check uses text because DuckDB relies on Parquet statistics, which exclude NaN."""
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


AMOUNT = number("amount")
TRANSACTIONS = "(SELECT DISTINCT * FROM card_transactions)"
EVENTS = "(SELECT DISTINCT * FROM auth_events)"
CURRENT_PROFILES = """(
    SELECT * FROM customer_profiles QUALIFY profile_id = max(profile_id) OVER (PARTITION BY customer_id))"""
LATEST_PREDICTIONS = """(
    SELECT * FROM recorded_predictions
    QUALIFY row_number() OVER (PARTITION BY transaction_id, model_version ORDER BY prediction_id DESC) = 1)"""

# Each rule is a (name, condition, weight, reason) tuple.
OPERATIONAL_RULES = (
    ("high_amount", f"{AMOUNT} > 3000", 25, "High transaction amount"),
    ("high_velocity", "velocity_24h > 8", 30, "High transaction velocity"),
    ("device_changed", "device_changed", 15, "Device recently changed"),
    (
        "country_mismatch",
        "merchant_country <> ip_country",
        20,
        "Country mismatch detected",
    ),
    ("high_risk_merchant", "merchant_risk = 'HIGH'", 25, "High-risk merchant"),
    ("new_customer", "customer_age_days < 10", 20, "New customer account"),
    ("card_not_present", "NOT card_present", 10, "Card not present"),
)
BEHAVIORAL_RULES = (
    (
        "high_amount_deviation",
        f"{AMOUNT} > 3 * avg_amount",
        30,
        "Amount deviates from customer behavior",
    ),
    (
        "country_deviation",
        "merchant_country <> common_country",
        25,
        "Country differs from customer pattern",
    ),
    (
        "category_deviation",
        "merchant_category <> preferred_category",
        20,
        "Merchant category differs from customer pattern",
    ),
    (
        "velocity_deviation",
        "velocity_24h > 2 * avg_velocity",
        20,
        "Transaction velocity abnormal",
    ),
    ("device_risk", "device_changed", 15, "Device recently changed"),
    ("high_risk_merchant", "merchant_risk = 'HIGH'", 20, "High-risk merchant"),
)


def score(rules: tuple) -> str:
    """Sum the weights of the rules that fired, capped at 100."""
    return (
        "least(100, "
        + " + ".join(
            f"if({condition}, {weight}, 0)" for _, condition, weight, _ in rules
        )
        + ")"
    )


def reasons(rules: tuple) -> str:
    """Concatenate the reasons of the rules that fired."""
    return (
        "concat_ws(' | ', "
        + ", ".join(f"if({cond}, '{reason}', NULL)" for _, cond, _, reason in rules)
        + ")"
    )


def band(score_expr: str) -> str:
    """Map a score to its risk band."""
    return f"CASE WHEN {score_expr} >= 60 THEN 'FRAUD' WHEN {score_expr} >= 30 THEN 'SUSPICIOUS' ELSE 'LEGIT' END"


def positive(label: str) -> str:
    """Check whether a label is in the positive class (FRAUD or SUSPICIOUS)."""
    return f"coalesce(upper({label}) IN ('FRAUD', 'SUSPICIOUS'), false)"


def label_class(label: str) -> str:
    """Normalize a label to upper case, mapping unknown labels to OTHER."""
    return f"if(upper({label}) IN ('LEGIT', 'SUSPICIOUS', 'FRAUD'), upper({label}), 'OTHER')"


def outcome(true_label: str, prediction: str) -> str:
    """Classify a prediction as TP, TN, FP or FN."""
    return f"if({positive(true_label)} = {positive(prediction)}, 'T', 'F') || if({positive(prediction)}, 'P', 'N')"


def count(condition: str) -> str:
    """Count the rows that match a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def outcome_counts(actual: str = "actual", predicted: str = "predicted") -> str:
    """Build the confusion matrix columns tp, tn, fp and fn."""
    return f"""
        {count(f"({actual}) AND ({predicted})")} AS tp, {count(f"NOT ({actual}) AND NOT ({predicted})")} AS tn,
        {count(f"NOT ({actual}) AND ({predicted})")} AS fp, {count(f"({actual}) AND NOT ({predicted})")} AS fn"""


def total(expr: str) -> str:
    """Sum an expression as a BIGINT, returning 0 for empty input."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


RISK_SCORE = score(OPERATIONAL_RULES)
BEHAVIORAL_SCORE = score(BEHAVIORAL_RULES)
CENTS = f"TRY_CAST(round({AMOUNT} * 100) AS BIGINT)"
SCORED_TRANSACTIONS = f"(SELECT *, {RISK_SCORE} AS risk_score FROM {TRANSACTIONS})"
LABELLED_TRANSACTIONS = f"""(
    SELECT *, {positive("true_label")} AS actual FROM {TRANSACTIONS} JOIN ground_truth USING (transaction_id))"""
LABELLED_PREDICTIONS = f"""(
    SELECT *, {positive("true_label")} AS actual, {positive("classification")} AS predicted
    FROM {LATEST_PREDICTIONS} JOIN ground_truth USING (transaction_id))"""


def learned_profiles(history: str, key: str = "customer_id") -> str:
    """Aggregate deduplicated transactions into a profile, ``history_size`` and ``last_seen_at`` per non-null key."""

    def join_mode(column: str, alias: str) -> str:
        return f"""LEFT JOIN (
            SELECT {key}, {column} AS {alias} FROM history WHERE {column} IS NOT NULL GROUP BY {key}, {column}
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column}) = 1) USING ({key})"""

    return f"""(
        WITH history AS (SELECT * FROM {history} WHERE {key} IS NOT NULL)
        SELECT {key}, avg_amount, common_country, preferred_category, avg_velocity, usual_card_present,
               history_size, last_seen_at
        FROM (SELECT {key}, round(sum({CENTS}) / count({CENTS})) / 100 AS avg_amount,
                     avg(velocity_24h) AS avg_velocity, count(*) AS history_size, max(ts) AS last_seen_at
              FROM history GROUP BY {key})
        {join_mode("merchant_country", "common_country")}
        {join_mode("merchant_category", "preferred_category")}
        {join_mode("card_present", "usual_card_present")})"""
