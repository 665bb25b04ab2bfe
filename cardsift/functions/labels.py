"""Risk labels, positive-class definitions and confusion matrix expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

# Ordered by increasing severity.
LABELS = ("LEGIT", "SUSPICIOUS", "FRAUD")

# Inclusive lower bounds of the two alerting bands, and the maximum score.
SUSPICIOUS_THRESHOLD = 30
FRAUD_THRESHOLD = 60
MAX_SCORE = 100

# Definitions of the positive class. The first two agree on clean labels and differ on null, 'legit' or 'FRAUD.'.
ALERT_POLICIES = {
    "flagged": "coalesce(upper({label}) IN ('FRAUD', 'SUSPICIOUS'), false)",
    "not_legit": "(NOT ({label} <=> 'LEGIT'))",
    "fraud_only": "({label} <=> 'FRAUD')",
}

# Outcome -> (ground truth is positive, prediction is positive).
OUTCOMES = {
    "tp": (True, True),
    "tn": (False, False),
    "fp": (False, True),
    "fn": (True, False),
}


def band(
    score: str,
    fraud_threshold: int = FRAUD_THRESHOLD,
    suspicious_threshold: int = SUSPICIOUS_THRESHOLD,
) -> Column:
    """Map a score to a label using only the thresholds."""
    return expr(
        f"CASE WHEN {score} >= {fraud_threshold} THEN 'FRAUD' "
        f"WHEN {score} >= {suspicious_threshold} THEN 'SUSPICIOUS' ELSE 'LEGIT' END"
    )


def label_to_severity(label: str) -> Column:
    """Return the index of the upper-cased label in ``LABELS``, or null for an unknown label."""
    cases = " ".join(
        f"WHEN '{name}' THEN {severity}" for severity, name in enumerate(LABELS)
    )
    return expr(f"CASE upper({label}) {cases} END")


def severity_to_label(severity: str, default: str | None = None) -> Column:
    """Invert ``label_to_severity``, returning ``default`` for a null or out-of-range severity."""
    return coalesce(expr(f"get(array{LABELS}, {severity})"), lit(default))


def is_positive(label: str, policy: str = "flagged") -> Column:
    """Check whether the label raises an alert under the policy. Never null."""
    return expr(ALERT_POLICIES[policy].format(label=label))


def outcome(true_label: str, predicted_label: str, policy: str = "flagged") -> Column:
    """Classify a prediction as 'TP', 'TN', 'FP' or 'FN' against the true label. Never null."""
    actual, predicted = (
        ALERT_POLICIES[policy].format(label=label)
        for label in (true_label, predicted_label)
    )
    return expr(
        f"if({actual}, if({predicted}, 'TP', 'FN'), if({predicted}, 'FP', 'TN'))"
    )


def confusion_counts(
    actual: str = "actual", predicted: str = "predicted", weight: str = "1"
) -> list[Column]:
    """Aggregate two boolean columns into ``tp``, ``tn``, ``fp`` and ``fn``, ignoring rows where either is null."""
    return [
        expr(
            f"coalesce(sum(if(({actual}) = {is_actual} AND ({predicted}) = {is_predicted}, {weight}, 0)), 0) AS {name}"
        )
        for name, (is_actual, is_predicted) in OUTCOMES.items()
    ]
