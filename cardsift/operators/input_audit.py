"""Data quality checks for what all jobs assume about their inputs: no missing columns, missing values or duplicate keys."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, zeroifnull

from cardsift.functions.hashing import row_hash
from cardsift.operators.rows import create_small_df
from cardsift.sources.schemas import TABLE_CONSTRAINTS, INPUT_SCHEMAS

_METRIC_COLUMNS = ("table_rows", "null_rows", "absent_rows", "broken_keys")
_PROBLEM_SQL = """CASE WHEN absent_rows > 0 THEN 'missing_column'
                   WHEN is_required AND null_rows > 0 THEN 'missing_value'
                   WHEN broken_keys > 0 THEN 'broken_key' END"""


def broken_keys(df: DataFrame, table: str) -> DataFrame:
    """Return each duplicate ``key`` with its ``key_rows`` count, ignoring exact duplicates if the table allows them.

    Partial aggregation reduces each task's rows to a count and two hashes per key, so hot keys do not cause skew.
    """
    constraints = TABLE_CONSTRAINTS[table]
    content_hash = row_hash(*INPUT_SCHEMAS[table])
    by_key = df.filter(isnotnull(constraints.key)).groupBy(
        col(constraints.key).alias("key")
    )
    key_stats = by_key.agg(
        expr("count(1) AS key_rows"),
        (F.min(content_hash) != F.max(content_hash)).alias("rows_differ"),
    )
    violations = key_stats.filter(
        "rows_differ" if constraints.allows_copies else "key_rows > 1"
    )
    return violations.select(lit(constraints.key).alias("column_name"), "*")


def build_column_report(
    tables: Iterable[str],
    non_null_counts: DataFrame,
    missing_columns: DataFrame,
    key_violations: DataFrame,
) -> DataFrame:
    """Return one row per schema column, even for empty tables, with its most severe ``problem`` or null.

    The DataFrame arguments are the results of ``count_non_nulls``, ``find_missing_columns`` and ``broken_keys``, each
    with a ``table_name`` column.
    """
    columns = [
        (table, name, name in TABLE_CONSTRAINTS[table].required)
        for table in tables
        for name in INPUT_SCHEMAS[table]
    ]
    findings = create_small_df(
        non_null_counts.sparkSession,
        columns,
        "table_name string, column_name string, is_required boolean",
    )
    for df, metric_exprs in (
        (
            non_null_counts,
            ["file_rows AS table_rows", "file_rows - filled AS null_rows"],
        ),
        (missing_columns, ["file_rows AS absent_rows"]),
        (key_violations, ["1L AS broken_keys"]),
    ):
        metrics = df.selectExpr("table_name", "column_name", *metric_exprs)
        findings = findings.unionByName(metrics, allowMissingColumns=True)
    sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in _METRIC_COLUMNS)
    totals = findings.groupBy("table_name", "column_name").agg(
        *sum_exprs, expr("any(is_required) AS is_required")
    )
    return totals.withColumn("problem", expr(_PROBLEM_SQL)).drop("is_required")
