"""Data quality audit of the input tables that the other jobs read."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardsift.operators.input_audit import broken_keys, build_column_report
from cardsift.session import run_concurrently
from cardsift.sources.inputs import find_input, read_input
from cardsift.sources.outputs import Outputs
from cardsift.sources.presence import (
    find_missing_columns,
    count_non_nulls,
    scan_with_paths,
)
from cardsift.sources.schemas import INPUT_SCHEMAS, SchemaError, to_ddl
from cardsift.sources.scratch import materialize


def audit_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Check every input table for files with missing columns, nulls in required columns, and key violations.

    Returns one row per table and declared column. ``null_rows`` includes ``absent_rows``, the rows in files that lack
    the column. Those files are listed in the ``incomplete_files`` table, and key violations in ``broken_keys``. With
    ``strict``, any problem fails the job after both tables are written; a type mismatch always fails it. Tables that
    are not in the data directory are skipped.
    """
    outputs = Outputs(spark, output_dir)
    paths = {
        table: path
        for table in INPUT_SCHEMAS
        if (path := find_input(spark, data_dir, table))
    }
    if not paths:
        raise FileNotFoundError(f"{data_dir} holds none of the input tables")
    scans = {
        table: _scan(spark, data_dir, table, path) for table, path in paths.items()
    }
    missing_columns = {
        table: sorted(INPUT_SCHEMAS[table].keys() - set(df.columns))
        for table, df in scans.items()
    }

    def add_missing_columns(table: str) -> DataFrame:
        return scans[table].withColumns(
            {
                name: lit(None).cast(INPUT_SCHEMAS[table][name])
                for name in missing_columns[table]
            }
        )

    def union_across_tables(check: Callable[[str], DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union,
            (
                check(table).select(lit(table).alias("table_name"), "*")
                for table in paths
            ),
        )

    non_null_counts, key_violations = run_concurrently(
        spark,
        lambda: materialize(
            union_across_tables(
                lambda table: count_non_nulls(add_missing_columns(table))
            )
        ),
        lambda: outputs.store(
            "broken_keys",
            union_across_tables(
                lambda table: broken_keys(add_missing_columns(table), table)
            ),
        ),
    )

    def find_incomplete_files(table: str) -> DataFrame:
        table_counts = non_null_counts.filter(col("table_name") == table)
        if paths[table].endswith(".parquet"):
            table_counts = find_missing_columns(
                table_counts, paths[table], INPUT_SCHEMAS[table]
            )
        else:
            table_counts = table_counts.filter(
                col("column_name").isin(missing_columns[table])
            )
        return table_counts.select("column_name", "file_path", "file_rows")

    report = build_column_report(
        paths,
        non_null_counts,
        outputs.store("incomplete_files", union_across_tables(find_incomplete_files)),
        key_violations,
    )
    if strict and (
        problem_rows := sorted(report.filter("problem IS NOT NULL").collect())
    ):
        problem_summary = "; ".join(
            f"{row.table_name}.{row.column_name}: {row.problem}" for row in problem_rows
        )
        raise SchemaError(f"{problem_summary}. See the tables in {outputs.folder}")
    return report


def _scan(spark: SparkSession, data_dir: str, table: str, path: str) -> DataFrame:
    """Read a table with a ``file_path`` column.

    Only Parquet files can have different columns within a table, so any other format is treated as a single file.
    """
    if path.endswith(".parquet"):
        return scan_with_paths(spark, path, to_ddl(INPUT_SCHEMAS[table]))
    return read_input(spark, data_dir, table).withColumn("file_path", lit(path))
