"""Table-backed streaming state that persists across micro-batches.

A watermark would drop late rows, making results depend on file arrival order. Streaming deduplication would also send
all duplicates of a row to one task. State is kept in tables instead, so an out-of-order row requires a longer lookback
but is never dropped.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardsift.functions.clock import epoch_micros
from cardsift.operators.rows import build_range_filter
from cardsift.sources.tables import Table
from cardsift.streaming.runner import is_batch_committed, store_batch

log = logging.getLogger(__name__)

_MIN_MICROS = -(1 << 62)


class DeduplicationState:
    """Tracks all processed row IDs. Duplicates share a timestamp, so a batch reads state only for its own time range."""

    def __init__(self, table: Table, id_col: str, time_col: str):
        self._table = table
        self._row_id = id_col
        self._micros = epoch_micros(time_col).alias("micros")

    def new_in(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch and drop rows seen in earlier batches."""
        if not self._table.exists:
            return batch_df.distinct()
        seen_ids_df = self._table.read(
            build_range_filter(batch_df.select(self._micros), "micros")
        )
        return batch_df.distinct().join(seen_ids_df, self._row_id, "left_anti")

    def add(self, rows: DataFrame, batch: int) -> None:
        """Mark the rows as processed. This must be the batch's last write, so a replay sees the same new rows."""
        store_batch(self._table, rows.select(self._row_id, self._micros), batch)


class RecentRowsState:
    """Retains rows with ``micros`` at or after a retention horizon, which advances by at least ``step_micros``."""

    def __init__(self, table: Table, step_micros: int):
        self.table, self._step = table, step_micros

    @property
    def horizon(self) -> int:
        """The retention cutoff in epoch microseconds. Earlier rows have expired."""
        return self.table.notes.get("horizon", _MIN_MICROS)

    def read(self, predicate: Column) -> DataFrame:
        """Read unexpired rows matching a predicate on the table's sort column."""
        return self.table.read(predicate & (col("micros") >= self.horizon))

    def since(
        self, start_micros: int, predicate: Column, read_feed: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read earlier batches' rows from ``start_micros`` onward that match a key predicate. May return extra rows.

        Expired rows are reread from the stream's source files, with the predicate pushed down to that scan too.
        """
        if start_micros >= self.horizon:
            return self.read(predicate)
        log.warning(
            "Rows came far out of order: the feed is read again to make up for %s",
            self.table.path,
        )
        expired_df = read_feed().filter(
            predicate & col("micros").between(start_micros, self.horizon - 1)
        )
        return self.read(predicate).unionByName(expired_df)

    def add(
        self, rows: DataFrame, batch: int, cutoff_micros: int | None, **notes: object
    ) -> None:
        """Add rows to the state. Rows before ``cutoff_micros`` may expire, as no future in-order row needs them."""
        if cutoff_micros is None or cutoff_micros - self.horizon < self._step:
            store_batch(
                self.table, rows.filter(col("micros") >= self.horizon), batch, **notes
            )
        elif not is_batch_committed(self.table, batch):
            is_live = col("micros") >= cutoff_micros
            self.table.append_and_expire(
                rows.filter(is_live),
                is_live,
                batch=batch,
                horizon=cutoff_micros,
                **notes
            )


def accumulate_totals(
    rows: DataFrame, stored_df: DataFrame | None, key_cols: Sequence[str]
) -> DataFrame:
    """Sum the non-key columns for each key in the batch and add that key's running totals from ``stored_df``."""
    sum_exprs = [
        F.sum(name).alias(name) for name in rows.columns if name not in key_cols
    ]
    totals_df = rows.groupBy(*key_cols).agg(*sum_exprs)
    if stored_df is None:
        return totals_df
    return (
        totals_df.union(
            stored_df.join(totals_df, list(key_cols), "left_semi").select(
                totals_df.columns
            )
        )
        .groupBy(*key_cols)
        .agg(*sum_exprs)
    )
