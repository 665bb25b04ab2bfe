"""Readers for the Parquet tables in a corpus directory.

The tables are ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``blocklist`` (url). A job requires only the tables it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, crc32, xxhash64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def files_checksum(table: DataFrame) -> int | None:
    """Return a checksum of the paths, sizes and modification times of a table's non-empty files. No data column is read."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return (
        table.select(file_hash.alias("file"))
        .distinct()
        .select(bit_xor("file"))
        .first()[0]
    )


def is_held_out() -> Column:
    """Return a predicate that is true for the third of ids whose labels are held out to evaluate the classifier."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not held out."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter((col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )
