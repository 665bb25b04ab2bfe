"""Storage for the tables and reports produced by a job run."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cardsift.sources import files
from cardsift.sources.scratch import fresh_folder
from cardsift.sources.tables import KeyedTable, Table

log = logging.getLogger(__name__)


class Outputs:
    """Named tables and reports stored under ``folder``, which defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else fresh_folder(spark)
        log.info("Output folder: %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the output directory."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        sort_by: str | None = None,
        compression: str | None = None,
    ) -> Table:
        """Return a table that supports overwrites and appends."""
        return Table(
            self.spark, self.path(name), file_format, partition_by, sort_by, compression
        )

    def keyed_table(
        self, name: str, *key_columns: str, sort_by: str | None = None
    ) -> KeyedTable:
        """Return a table that supports upserts on ``key_columns``."""
        return KeyedTable(self.spark, self.path(name), key_columns, sort_by)

    def store(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table and read it back, so downstream actions don't recompute ``df``."""
        table = self.table(name, file_format)
        table.replace(df)
        return table.read()

    def store_split(
        self,
        name: str,
        df: DataFrame,
        destination: Column,
        columns: Mapping[str, list[str]],
    ) -> None:
        """Write ``df`` once to ``name``, partitioned by ``destination``, and replace each target with its partition.

        ``columns`` maps each target table name to its columns.
        """
        combined_table = self.table(name, partition_by=["destination"])
        combined_table.replace(df.withColumn("destination", destination))
        (revision_dir,) = (
            folder.removeprefix(f"{self.folder}/") for folder in combined_table.folders
        )
        for table_name, column_names in columns.items():
            partition_dir = f"{revision_dir}/destination={table_name}"
            data_dirs = (
                [f"../{partition_dir}"]
                if files.exists(self.spark, self.path(partition_dir))
                else []
            )
            self.table(table_name).adopt(data_dirs, df.select(*column_names).schema)

    def has(self, name: str) -> bool:
        """Return whether ``save`` or ``report`` has written a value under ``name``."""
        return files.exists(self.spark, self.path(f"{name}.json"))

    def save(self, name: str, value: object) -> None:
        """Save a small value, such as a trained model, as ``<name>.json``."""
        files.write_json(self.spark, self.path(f"{name}.json"), value, replace=True)

    def load(self, name: str):
        """Load a value written by ``save`` or ``report``."""
        return files.read_json(self.spark, self.path(f"{name}.json"))

    def report(self, name: str, summary: object) -> None:
        """Log a small summary and save it as JSON."""
        log.info("%s: %s", name, summary)
        self.save(name, summary)
