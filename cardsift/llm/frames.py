"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64
from pyspark.sql.types import StructType

from cardsift.llm import bloom
from cardsift.operators.skew import lookup_join, use_all_cores

# Tables of fixed-width rows whose hash table fits within this size are broadcast, to avoid shuffling the texts.
BROADCAST_BYTES_SETTING = "spark.cardsift.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
_HASH_ENTRY_BYTES = 48
# Above this many keys, a Bloom filter eliminates too few rows to justify a second scan.
MAX_SIFTED_KEYS = 4 * bloom.MAX_KEYS

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20

# Maximum bytes of text sent to a Python worker per batch.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to ``BATCH_BYTES`` for actions in this context, unless the session already sets a size.

    Text batches reach Spark's 64 MB default, and each is copied several times in memory outside the heap limit.
    """
    if is_unset := spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_BATCH_BYTES_SETTING)


def cache_per_worker(
    spark: SparkSession, make: Callable[..., object], *arguments: object
) -> Callable[[], object]:
    """Broadcast ``arguments`` and return a getter for tasks that computes ``make(*arguments)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_create() -> object:
        # Workers cache broadcast values across tasks.
        if "made" not in broadcast.value:
            broadcast.value["made"] = make(*broadcast.value["arguments"])
        return broadcast.value["made"]

    return get_or_create


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small to have enough splits; otherwise return it unchanged."""
    return use_all_cores(rows, _MIN_SPLIT_BYTES)


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(text, lit(""))


def document_key(
    doc_id: Column | str = "doc_id", text: Column | str = "text"
) -> Column:
    """Build a non-null, fixed-width join key that distinguishes different texts with the same id."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return struct(
        doc_id.cast("bigint").alias("doc_id"), xxhash64(text).alias("text_hash")
    )


def wrap_rows(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct, so their names cannot collide, and select ``extra_cols`` alongside."""
    return rows.select(struct("*").alias("row"), *extra_cols)


def unwrap_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by ``wrap_rows`` and append ``result_cols``, replacing any of the same name."""
    input_cols = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return rows.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether a materialized table of fixed-width rows is small enough to broadcast. Each entry stores its key twice."""
    max_bytes = int(
        stored.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    return (
        stored.count() * (_HASH_ENTRY_BYTES + 2 * _estimate_row_bytes(stored.schema))
        <= max_bytes
    )


def _estimate_row_bytes(schema: StructType) -> int:
    nested_structs = (
        field.dataType for field in schema if isinstance(field.dataType, StructType)
    )
    return 8 * (len(schema) + 1) + sum(map(_estimate_row_bytes, nested_structs))


def join_lookup(
    rows: DataFrame, stored: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Left join to ``stored``, a materialized lookup table with one fixed-width row per key.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, with hot keys salted by ``salt_col``.
    """
    return (
        rows.join(F.broadcast(stored), key, "left")
        if is_broadcastable(stored)
        else lookup_join(rows, stored, [key], salt_col)
    )


def join_findings(
    rows: DataFrame, findings: DataFrame, key: str = "document"
) -> DataFrame:
    """Left join full documents, keyed by ``document``, to materialized ``findings`` that cover a minority of them.

    If the findings are too large to broadcast, a Bloom filter prefilters the documents so that few non-matching texts
    are shuffled.
    """
    if is_broadcastable(findings):
        return rows.join(F.broadcast(findings), key, "left")
    if findings.count() <= MAX_SIFTED_KEYS:
        return bloom.bloom_left_join(rows, findings, key, "document")
    return lookup_join(rows, findings, [key], "document")
