"""Readers that load input tables from a data directory using their declared schemas.

A table ``name`` resolves to the first of these that exists: a table ``name`` written there by a job, ``name.parquet``
or ``name.csv`` (each a file or a directory), or the same table in the directory referenced by ``inputs_from.json``.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardsift.session import run_concurrently
from cardsift.sources import files
from cardsift.sources.readers import parquet_columns, read_table
from cardsift.sources.schemas import INPUT_SCHEMAS, to_ddl, require_columns
from cardsift.sources.tables import open_table

# Name of the report that links an output directory to the upstream data directory holding the unchanged tables.
INPUTS_FROM = "inputs_from"


def read_input(
    spark: SparkSession, data_dir: str, name: str, needed: Iterable[str] = ()
) -> DataFrame:
    """Read an input table, falling back to stored ``baseline_labels`` if investigators provided no ``ground_truth``.

    Only declared columns that exist in the source are returned, so a job that references any other column fails at
    analysis time. All missing or mistyped ``needed`` columns are reported in a single ``SchemaError``.
    """
    path = find_input(spark, data_dir, name)
    schema = INPUT_SCHEMAS[name]
    if path is None:
        raise FileNotFoundError(
            f"{data_dir} holds no {name}, {name}.parquet or {name}.csv"
        )
    if path.endswith((".parquet", ".csv")):
        # profile_id is the row number across the files, so raw files may omit the column.
        position_col = "profile_id" if "profile_id" in schema else None
        return read_table(
            spark, path, path.rpartition(".")[2], schema, needed, position_col
        )
    stored = open_table(spark, path).read()
    require_columns(
        dict(stored.dtypes), {column: schema[column] for column in needed}, path
    )
    df = stored.select(*(column for column in stored.columns if column in schema))
    # Duplicate transactions produce duplicate baseline labels, but ground truth has one row per transaction.
    return df.distinct() if path.endswith("/baseline_labels") else df


def find_input(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path that ``read_input`` would use for a table, or None if it is not found."""
    for table_name in (name, "baseline_labels") if name == "ground_truth" else (name,):
        search_dirs = [data_dir]
        for folder in search_dirs:
            for suffix, marker in (("", "/_commits"), (".parquet", ""), (".csv", "")):
                if files.exists(spark, f"{folder}/{table_name}{suffix}{marker}"):
                    return f"{folder}/{table_name}{suffix}"
            link_path = f"{folder}/{INPUTS_FROM}.json"
            if (
                files.exists(spark, link_path)
                and (linked_dir := files.read_json(spark, link_path)) not in search_dirs
            ):
                search_dirs.append(linked_dir)
    return None


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables concurrently and return them in the order given."""
    return run_concurrently(
        spark, *(partial(read_input, spark, data_dir, name) for name in names)
    )


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch-read all files currently available to ``stream_input``."""
    return read_table(
        spark, f"{data_dir}/{name}.parquet", "parquet", INPUT_SCHEMAS[name]
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``name.parquet`` as a file stream, oldest files first."""
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    # By default, Spark skips files modified more than a week before the newest file.
    reader = spark.readStream.schema(
        to_ddl(parquet_columns(spark, path, INPUT_SCHEMAS[name]))
    ).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        path if files.is_folder(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )
