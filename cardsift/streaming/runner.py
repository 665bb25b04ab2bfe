"""Run streaming queries that write to tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardsift.sources.tables import KeyedTable, Table


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval for a long-running query, such as ``"1 minute"``. By default the job
            processes all available input and returns, which suits scheduled runs.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    on_batch: Callable[[DataFrame, int], None],
    config: Pace,
) -> None:
    """Call ``on_batch`` with each micro-batch and its ID. An interrupted batch is replayed on restart."""
    _run_query(stream_df.writeStream.foreachBatch(on_batch), checkpoint_dir, config)


def append_to_files(
    stream_df: DataFrame, output_path: str, checkpoint_dir: str, config: Pace
) -> DataFrame:
    """Write a stream to Spark's built-in Parquet sink and return the sink's full contents.

    The sink logs each committed batch's files in ``_spark_metadata``, and Spark's readers ignore all other files.
    """
    _run_query(
        stream_df.writeStream.format("parquet").option("path", output_path),
        checkpoint_dir,
        config,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(output_path)


def _run_query(writer: DataStreamWriter, checkpoint_dir: str, config: Pace) -> None:
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_batch_committed(table: Table, batch: int) -> bool:
    """Return whether the batch has already been committed to the table."""
    return table.notes.get("batch", -1) >= batch


def store_batch(table: Table, rows: DataFrame, batch: int, **notes: object) -> None:
    """Idempotently append a batch, or upsert it into a keyed table. The batch ID is committed with the rows."""
    if is_batch_committed(table, batch):
        return
    if isinstance(table, KeyedTable):
        table.upsert(rows, batch=batch, **notes)
    else:
        table.append(rows, batch=batch, **notes)
        table.merge_appends()
