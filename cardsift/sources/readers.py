"""Parallel CSV and Parquet readers that apply declared types without null-filling missing columns."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv, lit, struct

from cardsift.sources.delivered_files import (
    POSITION_COLUMNS,
    with_row_numbers,
    with_file_positions,
)
from cardsift.sources.files import is_file
from cardsift.sources.presence import (
    find_missing_columns,
    count_non_nulls,
    scan_with_paths,
)
from cardsift.sources.quoted_lines import reassemble_records
from cardsift.sources.schemas import to_ddl, require_columns

# CSV files up to this size in bytes are read by a single task and need no check for multiline records.
SPLIT_THRESHOLD_SETTING = "spark.cardsift.csv.splitFromBytes"
DEFAULT_SPLIT_THRESHOLD_BYTES = 4 << 20
# Multiline files above this size in bytes are reassembled. If unset, ``select_files_to_reassemble`` picks the files.
REASSEMBLY_THRESHOLD_SETTING = "spark.cardsift.csv.stitchFromBytes"

_BYTES_PER_TASK = 128 << 20
# Approximate cost of reassembly (sorting, materializing and rereading lines) relative to a single-pass parse.
_REASSEMBLY_COST_FACTOR = 32

# Matches a line of complete fields (quoted, unquoted or empty). Any other line starts or continues a multiline record.
_COMPLETE_RECORD_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+(?:,|\z))*+\z'


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: Mapping[str, str],
    needed: Iterable[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Read the columns of ``schema`` that exist in the files at ``path``.

    Missing columns are omitted rather than null-filled, so referencing one fails. A missing ``needed`` column raises
    ``SchemaError`` immediately, even if only one file in a directory lacks it; for Parquet, this check scans those
    columns. CSV rows are ordered, so the column named by ``position`` is derived from row order if it is absent.
    """
    required = {name: schema[name] for name in needed}
    if file_format == "parquet":
        df = spark.read.schema(
            to_ddl(parquet_columns(spark, path, schema, required))
        ).parquet(path)
        if required and not is_file(spark, path):
            _require_in_every_file(spark, path, required)
        return df
    if file_format != "csv":
        raise ValueError(f"Expected csv or parquet, not {file_format!r}")
    header = spark.read.csv(path, header=True, escape='"').columns
    dtypes = {name: schema.get(name, "string") for name in header}
    require_columns(dtypes, required, path)
    df = read_csv(spark, path, dtypes, None if position in header else position)
    return df.select(
        *(name for name in df.columns if name in schema or name == position)
    )


def parquet_columns(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    required: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Return the ``schema`` columns present in the table, inferred from one file, or all of them if it has no files."""
    try:
        inferred = {
            name.lower(): sql_type for name, sql_type in spark.read.parquet(path).dtypes
        }
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return dict(schema)
    require_columns(inferred, required or {}, path)
    return {name: sql_type for name, sql_type in schema.items() if name in inferred}


def _require_in_every_file(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> None:
    counts = count_non_nulls(scan_with_paths(spark, path, to_ddl(columns)))
    if missing := find_missing_columns(counts, path, columns).first():
        parquet_columns(spark, unquote(missing.file_path), columns, columns)


def read_csv(
    spark: SparkSession,
    path: str,
    dtypes: Mapping[str, str],
    position: str | None = None,
) -> DataFrame:
    """Read CSV files with a header and RFC 4180 quoting, allowing multiline records and reading empty strings as null.

    The job fails if a value can't be parsed as its type or a header doesn't exactly match the columns of ``dtypes``.
    ``position`` optionally names an extra column of 1-based row numbers, ordered by file path and then by row.

    Only a reader that starts at the beginning of a file can distinguish a quoted newline from a record delimiter. Large
    files are therefore first checked for quoted newlines in parallel, and those without any are split across tasks.
    Multiline files large enough to cause stragglers are read as lines in parallel and reassembled into records.
    """
    # The CSV reader accepts only one spelling each of NaN and infinity. A cast also accepts 'nan' and 'inf',
    # which other tools write.
    double_cols = [name for name, sql_type in dtypes.items() if sql_type == "double"]
    cast_template = "coalesce(try_cast({0} AS DOUBLE), nvl2({0}, raise_error('{0} is not a number: ' || {0}), NULL))"
    records = reduce(
        DataFrame.union,
        _read_csv_parts(spark, path, dtypes | dict.fromkeys(double_cols, "string")),
    )
    if position:
        df = with_row_numbers(records).selectExpr(
            "record.*", f"row_overall AS {position}"
        )
    else:
        df = records.select("record.*")
    return df.withColumns(
        {name: expr(cast_template.format(name)) for name in double_cols}
    )


def select_files_to_reassemble(sizes: Mapping[str, int], cores: int) -> set[str]:
    """Select the largest files for reassembly, choosing the number that minimizes estimated runtime.

    The estimate assumes reassembly uses all cores and each remaining file is read by a single task.
    """
    paths = sorted(sizes, key=sizes.get, reverse=True)
    sorted_sizes = [sizes[path] for path in paths]
    costs = [
        _REASSEMBLY_COST_FACTOR * reassembled_bytes / cores
        + max(max_unsplit_bytes, _BYTES_PER_TASK)
        for reassembled_bytes, max_unsplit_bytes in zip(
            accumulate(sorted_sizes, initial=0), [*sorted_sizes, 0], strict=True
        )
    ]
    return set(paths[: costs.index(min(costs))])


def _read_csv_parts(
    spark: SparkSession, path: str, dtypes: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``record`` and position columns per read strategy: split, reassembled and unsplit."""
    csv_options = {"escape": '"', "mode": "FAILFAST"}
    file_path = col("_metadata.file_path")

    def scan(file_filter: Column, multiline: bool) -> DataFrame:
        reader = spark.read.options(
            **csv_options, multiLine=multiline, columnPruning=False, enforceSchema=False
        )
        df = reader.csv(path, to_ddl(dtypes), header=True).filter(file_filter)
        return with_file_positions(df.select(struct("*").alias("record")))

    def get_reassembly_paths(sizes: Mapping[str, int]) -> set[str]:
        if (threshold := spark.conf.get(REASSEMBLY_THRESHOLD_SETTING, None)) is None:
            return select_files_to_reassemble(
                sizes, spark.sparkContext.defaultParallelism
            )
        return {name for name, size in sizes.items() if size > int(threshold)}

    file_size = col("_metadata.file_size")
    is_large = file_size > int(
        spark.conf.get(SPLIT_THRESHOLD_SETTING, str(DEFAULT_SPLIT_THRESHOLD_BYTES))
    )
    is_unsplit = lit(True)
    lines = spark.read.text(path).filter(is_large)
    if not lines.isEmpty():
        partial_records = lines.filter(
            col("value").contains('"') & ~col("value").rlike(_COMPLETE_RECORD_PATTERN)
        )
        sizes = dict(partial_records.select(file_path, file_size).distinct().collect())
        is_unsplit = ~is_large | file_path.isin(*sizes)
        yield scan(~is_unsplit, multiline=False)
        if reassembly_paths := get_reassembly_paths(sizes):
            records, skipped_paths = reassemble_records(
                spark.read.text(path, lineSep="\n").filter(
                    file_path.isin(reassembly_paths)
                ),
                dtypes,
            )
            is_unsplit &= ~file_path.isin(reassembly_paths.difference(skipped_paths))
            yield records.select(
                from_csv("value", to_ddl(dtypes), csv_options).alias("record"),
                *POSITION_COLUMNS,
            )
    yield scan(is_unsplit, multiline=True)
