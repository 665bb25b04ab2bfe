"""Helpers for distinguishing missing columns from all-null columns across any number of Parquet files.

Spark reads both as null, but applies a default value only to missing columns. Columns that are all-null in any file
are therefore reread with defaults, which avoids opening each file on the driver.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructField, StructType

from cardsift.sources.schemas import to_ddl

# Any non-null default works. Types not listed here default to zero.
_DEFAULTS_BY_TYPE = {
    "string": "''",
    "boolean": "true",
    "date": "DATE'1970'",
    "timestamp_ntz": "TIMESTAMP_NTZ'1970'",
}


def scan_with_paths(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files and add a ``file_path`` column."""
    return spark.read.schema(schema).parquet(path).select("*", "_metadata.file_path")


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return the row count (``file_rows``) and non-null count (``filled``) per ``file_path`` and ``column_name``."""
    columns = df.drop("file_path").columns
    counts = expr("count(1) AS file_rows"), *(
        count(name).alias(name) for name in columns
    )
    return (
        df.groupBy("file_path")
        .agg(*counts)
        .unpivot(["file_path", "file_rows"], columns, "column_name", "filled")
    )


def find_missing_columns(
    counts: DataFrame, path: str, dtypes: Mapping[str, str]
) -> DataFrame:
    """Filter the ``count_non_nulls`` output for the Parquet files at ``path`` to columns missing from their file."""
    all_null = counts.filter("filled = 0")
    candidates = {
        name: dtypes[name]
        for (name,) in all_null.select("column_name").distinct().collect()
    }
    if not candidates:
        return all_null.limit(0)
    schema = StructType(
        [_with_default(field) for field in StructType.fromDDL(to_ddl(candidates))]
    )
    defaulted = count_non_nulls(
        scan_with_paths(counts.sparkSession, path, schema)
    ).filter("filled > 0")
    return all_null.join(defaulted, ["file_path", "column_name"], "left_semi").select(
        counts.columns
    )


def _with_default(field: StructField) -> StructField:
    sql_type = field.dataType.simpleString()
    default = _DEFAULTS_BY_TYPE.get(sql_type, f"CAST(0 AS {sql_type})")
    return StructField(field.name, field.dataType, metadata={"EXISTS_DEFAULT": default})
