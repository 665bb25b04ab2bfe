"""DuckDB reference queries for the ingestion jobs."""

from cardsift.plans.shared_sql import AMOUNT, TRANSACTIONS

_VALUE_COLUMNS = (
    "amount,merchant_risk,merchant_category,velocity_24h,merchant_country,ip_country,"
    "device_changed,card_present,customer_age_days,customer_id"
)
_COLUMNS = ["transaction_id", *_VALUE_COLUMNS.split(",")]
_COLUMN_TYPES = "BIGINT DOUBLE VARCHAR VARCHAR BIGINT VARCHAR VARCHAR BOOLEAN BOOLEAN BIGINT BIGINT".split()
_FIELD_PATTERNS = {
    "BIGINT": r'(-?[0-9]+|"-?[0-9]+"|""|)',
    "DOUBLE": r'(-?[0-9]+(?:\.[0-9]+)?|"-?[0-9]+(?:\.[0-9]+)?"|""|)',
    "BOOLEAN": r'((?i:true|false|"true"|"false")|""|)',
    "VARCHAR": r'("(?:[^"]|"")*"|[^",\r\n]*)',
}
_LINE_PATTERN = (
    "^" + ",".join(_FIELD_PATTERNS[sql_type] for sql_type in _COLUMN_TYPES) + "$"
)
_UNQUOTED_COLUMNS = ", ".join(
    f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
    for name in _COLUMNS
)
_TYPED_COLUMNS = ", ".join(
    f"TRY_CAST({name} AS {sql_type}) AS {name}"
    for name, sql_type in zip(_COLUMNS, _COLUMN_TYPES, strict=True)
)
_ALL_CASTS_VALID = " AND ".join(
    f"({name} IS NULL OR TRY_CAST({name} AS {sql_type}) IS NOT NULL)"
    for name, sql_type in zip(_COLUMNS, _COLUMN_TYPES, strict=True)
)
_VALID_LINES = rf"""(
    WITH lines AS (SELECT *, regexp_replace(raw_line, '\r$', '') AS line FROM transaction_csv_lines),
    matched AS (
        SELECT *, regexp_extract(line, '{_LINE_PATTERN}', {_COLUMNS}) AS f FROM lines
        WHERE line_no <> 1 AND regexp_matches(line, '{_LINE_PATTERN}')
          AND file_name IN (SELECT file_name FROM lines WHERE line_no = 1 AND line = 'transaction_id,{_VALUE_COLUMNS}')),
    texts AS (SELECT file_name, line_id, delivered_at, {_UNQUOTED_COLUMNS} FROM matched)
    SELECT file_name, line_id, delivered_at, {_TYPED_COLUMNS} FROM texts WHERE transaction_id IS NOT NULL AND {_ALL_CASTS_VALID})"""

DELIVERED_TRANSACTIONS = (
    f"SELECT file_name, transaction_id, {_VALUE_COLUMNS} FROM {_VALID_LINES}"
)

CORRECTED_TRANSACTIONS = f"""
    WITH target AS (SELECT transaction_id, {_VALUE_COLUMNS} FROM {TRANSACTIONS}),
    winners AS (
        SELECT transaction_id, {_VALUE_COLUMNS} FROM {_VALID_LINES}
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivered_at DESC, line_id DESC) = 1),
    changed AS (FROM winners EXCEPT FROM target)
    SELECT *, if(transaction_id IN (SELECT transaction_id FROM target), 'updated', 'inserted') AS merge_action
    FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM target ANTI JOIN changed USING (transaction_id)"""

_VALIDATION_CHECKS = [
    *((name, "missing", f"{name} IS NULL") for name in _COLUMNS[1:]),
    ("amount", "missing", f"{AMOUNT} IS NULL"),
    ("amount", "out_of_domain", "isinf(amount) OR amount <= 0"),
    (
        "merchant_risk",
        "out_of_domain",
        "merchant_risk NOT IN ('LOW', 'MEDIUM', 'HIGH')",
    ),
    (
        "merchant_category",
        "out_of_domain",
        "merchant_category NOT IN ('FOOD', 'TECH', 'TRAVEL', 'GAMING')",
    ),
    (
        "merchant_country",
        "out_of_domain",
        "merchant_country NOT IN ('BR', 'US', 'MX', 'AR')",
    ),
    ("ip_country", "out_of_domain", "ip_country NOT IN ('BR', 'US', 'MX', 'AR')"),
    ("velocity_24h", "out_of_domain", "velocity_24h < 1"),
    ("customer_age_days", "out_of_domain", "customer_age_days < 0"),
    (
        "customer_id",
        "no_profile",
        "customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_profiles)",
    ),
    (
        "transaction_id",
        "repeated",
        "transaction_id IN (SELECT transaction_id FROM card_transactions GROUP BY 1 HAVING count(*) > 1)",
    ),
]
TRANSACTION_PROBLEMS = " UNION ".join(
    f"SELECT transaction_id, '{field}' AS field, '{problem}' AS problem FROM card_transactions WHERE {condition}"
    for field, problem, condition in _VALIDATION_CHECKS
)

ASSIGNED_CUSTOMERS = """
    SELECT transaction_id, 1 + ('0x' || md5('42:customer_id:' || transaction_id)[1:8])::BIGINT % 50 AS customer_id
    FROM card_transactions"""
