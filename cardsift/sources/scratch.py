"""Scratch storage in the cluster's shared checkpoint folder, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session falls back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cardsift-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession) -> str:
    """Return a unique path under the scratch folder."""
    return f"{get_scratch_folder(spark)}/cardsift-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to the scratch folder and read it back, so it is computed only once.

    This truncates the lineage and, unlike ``checkpoint()``, gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = fresh_folder(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``materialize``, with one bucket per shuffle partition so joins on ``keys`` don't shuffle these rows."""
    spark = rows.sparkSession
    table_name = f"cardsift_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        rows.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, "parquet", path=fresh_folder(spark))
    bucketed_df = spark.table(table_name)
    # Bucketing requires a catalog table. The DataFrame stays valid after the drop, and an external table's files remain.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist the DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
