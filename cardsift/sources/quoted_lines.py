"""Parallel reassembly of multiline records in very large CSV files with newlines in quoted fields.

Under RFC 4180, a line continues a record if and only if an odd number of quotes precede it in the file. Quotes are
counted per block and accumulated across blocks, so only the lines of multiline records need to be grouped together.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    lit,
    replace,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from cardsift.sources.delivered_files import with_file_positions
from cardsift.sources.scratch import materialize

# Matches a sequence of complete fields. Only quoted fields may contain quotes or carriage returns.
_STRICT_RECORD_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|[^",\r]*+)(?:,|\z))*+\z'
_FILE_COLUMNS = ("file_path", "file_name", "modified")


def reassemble_records(
    lines: DataFrame, header: Iterable[str]
) -> tuple[DataFrame, list[str]]:
    """Reassemble CSV records from text split on line feeds.

    Returns the records (``value`` and position columns) and the paths of skipped files. A file is skipped if its
    header doesn't match or if malformed quoting makes the quote count unreliable.
    """
    marked = _mark_record_boundaries(lines)
    balanced_line = expr("""if(continues, '"', '') || value || if(is_open, '"', '')""")
    is_header = expr("block = 0 AND line = 1")
    is_invalid = ~balanced_line.rlike(_STRICT_RECORD_PATTERN) | is_header & (
        replace("value", lit('"')) != ",".join(header)
    )
    invalid_files = (
        marked.filter(is_invalid | col("never_closes")).select("file_path").distinct()
    )
    skipped_paths = [path for (path,) in invalid_files.collect()]

    valid_lines = marked.filter(~is_header & ~col("file_path").isin(skipped_paths))
    single_line = valid_lines.filter(
        "NOT continues AND NOT is_open AND value != ''"
    ).select(*_FILE_COLUMNS, "first", "value")
    record_text = array_join(
        sort_array(collect_list(struct("block", "line", "value")))["value"], "\n"
    )
    multiline = (
        valid_lines.filter("continues OR is_open")
        .groupBy(*_FILE_COLUMNS, "first")
        .agg(record_text)
    )
    position = row_number().over(
        Window.partitionBy("file_path", "first.block").orderBy("first.line")
    )
    return (
        single_line.union(multiline).select(
            "value", *_FILE_COLUMNS, "first.block", position.alias("position")
        ),
        skipped_paths,
    )


def _mark_record_boundaries(lines: DataFrame) -> DataFrame:
    """Flag lines that start (``continues``) or end (``is_open``) inside quotes, and add the record's ``first`` line."""
    block_window = Window.partitionBy("file_path", "block").orderBy("position")
    odd_quote_line = expr("if(is_odd, struct(block, line), NULL)")
    line_stats = materialize(
        with_file_positions(lines)
        .withColumn(
            "is_odd",
            expr(
                """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
            ),
        )
        .withColumn("line", row_number().over(block_window))
        .withColumn(
            "odd_lines",
            count(odd_quote_line).over(
                block_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "last_odd",
            F.max(odd_quote_line).over(
                block_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )

    block_stats = line_stats.groupBy("file_path", "block").agg(
        count(odd_quote_line).alias("odd_lines"),
        F.max(odd_quote_line).alias("last_odd"),
        expr(
            r"bool_or(block = 0 AND line = 1 AND endswith(value, '\r')) AS has_returns"
        ),
    )
    file_window = Window.partitionBy("file_path")
    preceding_blocks = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_stats = block_stats.select(
        "file_path",
        "block",
        zeroifnull(F.sum("odd_lines").over(preceding_blocks)).alias(
            "earlier_odd_lines"
        ),
        F.max("last_odd").over(preceding_blocks).alias("earlier_odd"),
        bool_or("has_returns").over(file_window).alias("has_returns"),
        (F.sum("odd_lines").over(file_window) % 2 == 1).alias("never_closes"),
    )
    return (
        line_stats.join(cumulative_stats, ["file_path", "block"])
        .withColumn(
            "value", expr(r"if(has_returns, regexp_replace(value, r'\r\z', ''), value)")
        )
        .withColumn("continues", expr("(earlier_odd_lines + odd_lines) % 2 = 1"))
        .withColumn("is_open", expr("continues != is_odd"))
        .withColumn(
            "first",
            expr("if(continues, coalesce(last_odd, earlier_odd), struct(block, line))"),
        )
    )
