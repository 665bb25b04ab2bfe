"""Helpers for numbering rows in file order and reading delivered text files as a table of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.clock import EPOCH
from cardsift.sources.scratch import materialize

POSITION_COLUMNS = {
    "file_path": "_metadata.file_path",
    "file_name": "_metadata.file_name",
    "modified": "unix_millis(_metadata.file_modification_time)",
    "block": "_metadata.file_block_start",
    "position": "monotonically_increasing_id()",
}


def with_file_positions(df: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMNS`` to a DataFrame read directly from files. ``position`` is consecutive within a block."""
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in POSITION_COLUMNS.items())
    )


def with_row_numbers(placed: DataFrame) -> DataFrame:
    """Replace the columns from ``with_file_positions`` with ``file_name``, ``modified`` and two 1-based row numbers.

    ``row_in_file`` restarts in each file, and ``row_overall`` continues across files in path order. Large files are
    read in multiple blocks. Rows are numbered within their block and offset by the row counts of the preceding blocks,
    which avoids processing a whole file in a single task.
    """
    df = materialize(placed)
    offset_template = "sum(size) OVER ({}) - size + 1 - first_position"
    block_offsets = (
        df.groupBy("file_path", "block")
        .agg(F.expr("count(1) AS size"), F.expr("min(position) AS first_position"))
        .withColumn(
            "shift_in_file",
            F.expr(offset_template.format("PARTITION BY file_path ORDER BY block")),
        )
        .withColumn(
            "shift_overall", F.expr(offset_template.format("ORDER BY file_path, block"))
        )
    )
    return df.join(block_offsets, ["file_path", "block"]).selectExpr(
        *(f"`{name}`" for name in placed.columns if name not in POSITION_COLUMNS),
        "file_name",
        f"{EPOCH} + modified * INTERVAL 1 MILLISECOND AS modified",
        "position + shift_in_file AS row_in_file",
        "position + shift_overall AS row_overall",
    )


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files into the ``transaction_csv_lines`` schema, using modification time as the delivery time."""
    return with_row_numbers(
        with_file_positions(spark.read.text(folder, lineSep="\n"))
    ).selectExpr(
        "shiftleft(bigint(hash(file_name)), 32) + row_in_file AS line_id",
        "file_name",
        "int(row_in_file) AS line_no",
        "modified AS delivered_at",
        "value AS raw_line",
    )
