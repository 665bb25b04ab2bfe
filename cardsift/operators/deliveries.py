"""Strict line-by-line parsing of delivered CSV files.

Spark's CSV reader tolerates malformed quotes and accepts '1e3', 'NaN' or '+5' as numbers. Monetary corrections must not
be silently coerced, so lines are split using the RFC 4180 grammar and each field must match its declared type's format.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace

from cardsift.operators.skew import fits_broadcast, lookup_join
from cardsift.sources.schemas import TRANSACTION_SCHEMA
from cardsift.sources.scratch import materialize

# Matches one quoted or unquoted field and its trailing comma, anchored at the end of the previous match.
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'

_TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
    "boolean": r"(?i)\A(true|false)\z",
}

_LINEAGE_COLUMNS = ("file_name", "line_no", "line_id", "delivered_at")


def parse_lines(
    lines: DataFrame, schema: Mapping[str, str] = TRANSACTION_SCHEMA
) -> DataFrame:
    """Parse lines into lineage columns and the typed columns of ``schema``, skipping blank lines and valid headers.

    ``reason`` is null for a valid line. Otherwise it names the error, and ``raw_line`` keeps the original text. A file
    is accepted only if its header matches the schema's columns exactly. The first column is required in every row.
    """
    non_empty_lines = lines.withColumn(
        "line", regexp_replace("raw_line", r"\r\z", "")
    ).filter("line != ''")
    is_header = expr(f"line_no = 1 AND line = '{','.join(schema)}'")
    accepted_files = (
        non_empty_lines.filter(is_header)
        .selectExpr("file_name", "true AS accepted")
        .distinct()
    )
    if not fits_broadcast(accepted_files):
        # The size estimate derives from all lines. Materializing gives the true size, which usually avoids a shuffle.
        accepted_files = materialize(accepted_files)
    data_lines = lookup_join(
        non_empty_lines.filter(~is_header),
        accepted_files,
        ["file_name"],
        "line_id",
        lines,
    )

    split_lines = data_lines.withColumn(
        "fields", expr(f"regexp_extract_all(line || ',', r'{_CSV_FIELD_PATTERN}')")
    )
    unquoted = split_lines.selectExpr(
        "*",
        *(
            f"{_unquote_field_sql(index)} AS {name}_text"
            for index, name in enumerate(schema)
        ),
    )
    typed = unquoted.selectExpr(
        "*",
        *(
            f"{_strict_cast_sql(f'{name}_text', sql_type)} AS {name}"
            for name, sql_type in schema.items()
        ),
    )

    key_column = next(iter(schema))
    cast_error_cases = " ".join(
        f"WHEN {name} IS NULL AND {name}_text IS NOT NULL THEN 'bad_{name}'"
        for name in schema
    )
    reason_expr = f"""
        CASE WHEN accepted IS NULL OR line_no = 1 THEN 'bad_header'
             WHEN array_join(fields, ',') != line THEN 'bad_quoting'
             WHEN size(fields) != {len(schema)} THEN 'wrong_field_count'
             WHEN {key_column}_text IS NULL THEN 'missing_{key_column}'
             {cast_error_cases}
        END"""
    validated = typed.withColumn("reason", expr(reason_expr))
    return validated.selectExpr(
        *_LINEAGE_COLUMNS,
        *schema,
        "reason",
        "if(reason IS NULL, NULL, raw_line) AS raw_line",
    )


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_lines``, with their typed and lineage columns."""
    return parsed.filter("reason IS NULL").drop("reason", "raw_line")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rows from ``parse_lines`` to quarantine, with their lineage, raw text and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(
        *_LINEAGE_COLUMNS, "raw_line", "reason"
    )


def summarize_validation_by_file(parsed: DataFrame) -> DataFrame:
    """Count ``parse_lines`` rows per file and ``verdict`` ('valid' or a reason), with their ``share`` of the file."""
    counts = parsed.groupBy(
        "file_name", expr("coalesce(reason, 'valid') AS verdict")
    ).agg(expr("count(1) AS lines"), expr("min(line_no) AS first_line_no"))
    return counts.selectExpr(
        "*", "lines / sum(lines) OVER (PARTITION BY file_name) AS share"
    )


def _unquote_field_sql(index: int) -> str:
    field = f"get(fields, {index})"
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')"""


def _strict_cast_sql(text_column: str, sql_type: str) -> str:
    if sql_type == "string":
        return text_column
    return f"if({text_column} RLIKE r'{_TYPE_PATTERNS[sql_type]}', try_cast({text_column} AS {sql_type}), NULL)"
