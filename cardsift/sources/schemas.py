"""Input table schemas and the allowed values of the categorical features."""

from collections.abc import Mapping
from typing import NamedTuple

# Transaction features supplied by the payment processor.
FEATURES = {
    "amount": "double",
    "merchant_risk": "string",
    "merchant_category": "string",
    "velocity_24h": "bigint",
    "merchant_country": "string",
    "ip_country": "string",
    "device_changed": "boolean",
    "card_present": "boolean",
    "customer_age_days": "bigint",
}

# Features that are compared with the customer profile.
BEHAVIORAL_FEATURES = (
    "amount",
    "merchant_country",
    "merchant_category",
    "velocity_24h",
    "merchant_risk",
    "device_changed",
)

# Fields describing a customer's baseline behaviour.
PROFILE_FIELDS = {
    "avg_amount": "double",
    "common_country": "string",
    "preferred_category": "string",
    "avg_velocity": "double",
    "usual_card_present": "boolean",
}

# Schema of the profile files delivered by an external system.
MEMORY_FILE_SCHEMA = {"customer_id": "bigint", **PROFILE_FIELDS}

# Schema of the transaction CSV files.
TRANSACTION_SCHEMA = {"transaction_id": "bigint", **FEATURES, "customer_id": "bigint"}

# Allowed values of the categorical features.
RISK_TIERS = ("LOW", "MEDIUM", "HIGH")
CATEGORIES = ("FOOD", "TECH", "TRAVEL", "GAMING")
COUNTRIES = ("BR", "US", "MX", "AR")
DOMAINS = {
    "merchant_risk": RISK_TIERS,
    "merchant_category": CATEGORIES,
    "merchant_country": COUNTRIES,
    "ip_country": COUNTRIES,
}

_TOKEN_FIELDS = {
    "input_tokens": "bigint",
    "output_tokens": "bigint",
    "total_tokens": "bigint",
}

# CSV schemas for the ground truth labels and for each classifier version's predictions.
TRUTH_FILE_SCHEMA = {"transaction_id": "bigint", "true_label": "string"}
PREDICTION_FILE_SCHEMAS = {
    "v1": {
        "transaction_id": "bigint",
        "classification": "string",
        **_TOKEN_FIELDS,
        "context_usage_pct": "double",
    },
    "v2": {
        "transaction_id": "bigint",
        "risk_score": "int",
        "classification": "string",
        "risk_factors": "string",
        **_TOKEN_FIELDS,
    },
    "v3": {
        "transaction_id": "bigint",
        "customer_id": "bigint",
        "behavioral_score": "int",
        "classification": "string",
        "risk_factors": "string",
        **_TOKEN_FIELDS,
    },
}

INPUT_SCHEMAS = {
    "card_transactions": {
        **TRANSACTION_SCHEMA,
        "merchant_id": "bigint",
        "ts": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "transaction_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "delivered_at": "timestamp_ntz",
        "raw_line": "string",
    },
    "auth_events": {
        "auth_id": "bigint",
        "customer_id": "bigint",
        "merchant_id": "bigint",
        "device_id": "string",
        "ip_country": "string",
        "amount": "double",
        "card_present": "boolean",
        "ts": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "customer_profiles": {
        "profile_id": "bigint",
        "customer_id": "bigint",
        **PROFILE_FIELDS,
        "updated_at": "timestamp_ntz",
    },
    "customer_accounts": {"customer_id": "bigint", "opened_on": "date"},
    "merchants": {
        "merchant_id": "bigint",
        "merchant_name": "string",
        "merchant_risk": "string",
        "merchant_category": "string",
        "merchant_country": "string",
    },
    "risk_rules": {
        "rule_id": "bigint",
        "rule_set": "string",
        "feature": "string",
        "comparison": "string",
        "number_value": "double",
        "text_value": "string",
        "weight": "int",
        "reason": "string",
    },
    "ground_truth": {
        "transaction_id": "bigint",
        "true_label": "string",
        "labeled_at": "timestamp_ntz",
    },
    "label_reviews": {
        "review_id": "bigint",
        "transaction_id": "bigint",
        "new_label": "string",
        "withdrawn": "boolean",
        "reviewed_at": "timestamp_ntz",
        "note": "string",
    },
    "recorded_predictions": {
        "prediction_id": "bigint",
        "transaction_id": "bigint",
        "model_version": "string",
        "classification": "string",
        "score": "int",
        "risk_factors": "string",
        **_TOKEN_FIELDS,
        "predicted_at": "timestamp_ntz",
    },
    "model_calls": {
        "call_id": "bigint",
        "transaction_id": "bigint",
        "model_version": "string",
        "called_at": "timestamp_ntz",
        "latency_ms": "int",
        "error_code": "string",
        "response": "string",
    },
}


class TableConstraints(NamedTuple):
    """Constraints that jobs rely on: non-null columns and a unique ``key``, optionally allowing exact duplicates."""

    key: str
    filled: tuple[str, ...] = ()
    allows_copies: bool = False

    @property
    def required(self) -> tuple[str, ...]:
        """The non-nullable columns, including the key."""
        return self.key, *self.filled


TABLE_CONSTRAINTS = {
    "card_transactions": TableConstraints(
        "transaction_id", ("ts", "received_at"), allows_copies=True
    ),
    "transaction_csv_lines": TableConstraints(
        "line_id", ("file_name", "line_no", "delivered_at")
    ),
    "auth_events": TableConstraints(
        "auth_id", ("ts", "received_at"), allows_copies=True
    ),
    "customer_profiles": TableConstraints("profile_id", ("customer_id", "updated_at")),
    "customer_accounts": TableConstraints("customer_id"),
    "merchants": TableConstraints("merchant_id"),
    "risk_rules": TableConstraints(
        "rule_id", ("rule_set", "feature", "comparison", "weight")
    ),
    "ground_truth": TableConstraints("transaction_id", ("labeled_at",)),
    "label_reviews": TableConstraints(
        "review_id", ("transaction_id", "withdrawn", "reviewed_at"), allows_copies=True
    ),
    "recorded_predictions": TableConstraints(
        "prediction_id",
        ("transaction_id", "model_version", "predicted_at"),
        allows_copies=True,
    ),
    "model_calls": TableConstraints(
        "call_id", ("transaction_id", "model_version", "called_at"), allows_copies=True
    ),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def require_columns(
    actual: Mapping[str, str], expected: Mapping[str, str], table_name: str
) -> None:
    """Raise a ``SchemaError`` listing every missing column and type mismatch. Extra columns are allowed."""
    errors = [
        f"{name} should be {sql_type} but is {actual.get(name, 'missing')}"
        for name, sql_type in expected.items()
        if actual.get(name) != sql_type
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
