"""Concurrent processing of requests in chunks, to limit the work lost when a run is interrupted."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cardsift.inference.service import ModelService
from cardsift.session import run_concurrently

MAX_CONCURRENT_CHUNKS = 4
# Oversubscribe the cores so they stay busy while a chunk is being committed.
_TASKS_PER_CORE = 2


def rows_per_file(model_shares: Sequence[ModelService], cores: int) -> int:
    """Return the rows per queued file that give a chunk's scan enough tasks.

    A model with limits needs only one file per chunk, because its input is repartitioned anyway.
    """
    files_per_chunk = (
        1
        if model_shares[0].is_limited
        else math.ceil(_TASKS_PER_CORE * cores / len(model_shares))
    )
    return max(model_shares[0].requests_per_commit // files_per_chunk, 1)


def iter_chunks(queued_df: DataFrame, max_rows: int) -> Iterator[DataFrame]:
    """Group Parquet files into chunks of at most ``max_rows`` rows. No single file may exceed that size.

    The file list is fetched to the driver incrementally.
    """
    reader = queued_df.sparkSession.read.schema(queued_df.schema)
    paths = []
    chunk_rows = 0
    for path, file_rows in (
        queued_df.groupBy("_metadata.file_path").count().toLocalIterator()
    ):
        if chunk_rows + file_rows > max_rows:
            yield reader.parquet(*paths)
            paths, chunk_rows = [], 0
        paths.append(unquote(path))
        chunk_rows += file_rows
    if paths:
        yield reader.parquet(*paths)


def process_chunks(
    spark: SparkSession,
    chunks: Iterator[DataFrame],
    model_shares: Sequence[ModelService],
    process_fn: Callable[[DataFrame, ModelService], int],
) -> int:
    """Apply ``process_fn`` to every chunk, with one concurrent worker per model share, and sum the results.

    Each worker takes the next chunk as soon as it finishes its current one, so a straggler task blocks no other chunk.
    After a failure no new chunk is started, but in-flight chunks run to completion since their calls are already billed.
    """
    lock, failed = threading.Lock(), threading.Event()

    def get_next_chunk() -> DataFrame | None:
        with lock:
            return None if failed.is_set() else next(chunks, None)

    def run_worker(model_share: ModelService) -> int:
        try:
            return sum(
                process_fn(chunk, model_share) for chunk in iter(get_next_chunk, None)
            )
        except BaseException:
            failed.set()
            raise

    return sum(
        run_concurrently(
            spark, *(partial(run_worker, model_share) for model_share in model_shares)
        )
    )
