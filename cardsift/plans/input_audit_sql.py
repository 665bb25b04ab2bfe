"""DuckDB reference query for the input audit, assuming that no file is missing a column."""

# Table name, set quantifier (DISTINCT counts exact duplicates once), and required columns with the key first.
_TABLES = (
    ("card_transactions", "DISTINCT", "transaction_id ts received_at"),
    ("transaction_csv_lines", "ALL", "line_id file_name line_no delivered_at"),
    ("auth_events", "DISTINCT", "auth_id ts received_at"),
    ("customer_profiles", "ALL", "profile_id customer_id updated_at"),
    ("customer_accounts", "ALL", "customer_id"),
    ("merchants", "ALL", "merchant_id"),
    ("risk_rules", "ALL", "rule_id rule_set feature comparison weight"),
    ("ground_truth", "ALL", "transaction_id labeled_at"),
    ("label_reviews", "DISTINCT", "review_id transaction_id withdrawn reviewed_at"),
    (
        "recorded_predictions",
        "DISTINCT",
        "prediction_id transaction_id model_version predicted_at",
    ),
    ("model_calls", "DISTINCT", "call_id transaction_id model_version called_at"),
)


def _build_audit_query(table: str, quantifier: str, required_columns: list[str]) -> str:
    key = required_columns[0]
    return f"""
        SELECT '{table}' AS table_name, column_name, table_rows, table_rows - filled AS null_rows,
               0::BIGINT AS absent_rows, if(column_name = '{key}', repeated, 0) AS broken_keys,
               CASE WHEN list_contains({required_columns}, column_name) AND null_rows > 0 THEN 'missing_value'
                    WHEN broken_keys > 0 THEN 'broken_key' END AS problem
        FROM (UNPIVOT (SELECT count(*) AS table_rows, count(COLUMNS(*)) FROM {table})
              ON COLUMNS(* EXCLUDE table_rows) INTO NAME column_name VALUE filled),
             (SELECT count({key}) AS repeated
              FROM (SELECT {key} FROM (SELECT {quantifier} * FROM {table}) GROUP BY {key} HAVING count(*) > 1))"""


COLUMN_AUDIT = " UNION ALL ".join(
    _build_audit_query(table, quantifier, required_columns.split())
    for table, quantifier, required_columns in _TABLES
)
