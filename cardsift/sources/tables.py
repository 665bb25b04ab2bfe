"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Spark's overwrite mode deletes the old rows before writing the new ones, and cannot overwrite a table it is reading.
Here each write goes to its own folder, and a small commit file then lists the folders that make up the table::

    labels/revision-00000001-5f0c2a9e/part-*.csv
    labels/revision-00000002-b71d03c4/part-*.csv
    labels/_commits/00000002.json
    labels/_manifest.json

External tools find a CSV table's current files through its manifest. The folders are not named like partitions, so
reading the table path directly cannot mix old and new rows.

Nothing is ever deleted; ``Table.unused_folders`` lists what a retention job may remove. A table supports one writer at
a time: a concurrent writer fails on commit.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from cardsift.operators.rows import get_latest_records, create_small_df
from cardsift.sources import files

MANIFEST_NAME = "_manifest.json"

# File format settings written to the manifest for the downstream loader.
UPLOAD_SETTINGS = {"format": "CSV", "delimiter": ",", "containsHeader": "true"}

# RFC 4180 quoting, with whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Multiline CSV and gzipped JSON are not splittable, so cap each file at a size that suits one task.
_WRITE_OPTIONS = {
    "csv": {**CSV_DIALECT, "maxRecordsPerFile": 2_000_000},
    "json": {"maxRecordsPerFile": 2_000_000},
}
# Parquet skips data at page granularity, so use small pages for sorted tables.
_SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": 1_000}
# With a null sentinel that never occurs in the data, an unquoted empty field reads as null and a quoted one as ''.
_READ_OPTIONS = {"csv": {**CSV_READ_OPTIONS, "nullValue": "\uffff"}}


class Table:
    """A file-backed table with atomic commits. Metadata in ``notes`` is committed together with the rows.

    ``sort_by`` sorts each file by that column, enabling data skipping for filters on it.
    ``compression`` overrides the format's default codec for new files.
    """

    # Compact small folders once there are more than this many, to keep reads cheap.
    MAX_FOLDERS = 32
    # A staged folder with at least this many rows is efficient to read without compaction.
    LARGE_FOLDER_ROWS = 100_000

    key: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        sort_by: str | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.partition_by = list(partition_by)
        self.sort_by = sort_by
        self.compression = compression
        self._commit = {"number": 0, "key": [], "folders": [], "notes": {}}
        if commit_number := self._last_commit_number():
            self._commit = files.read_json(spark, self._commit_path(commit_number))

    @property
    def revision(self) -> int:
        """The number of committed writes."""
        return self._commit["number"]

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.revision > 0

    @property
    def notes(self) -> dict:
        """Commit metadata recorded by writers, such as the loads or batches already processed."""
        return self._commit["notes"]

    @property
    def folders(self) -> list[str]:
        """The current snapshot's folders: compacted and large ones, followed by the rest, oldest first."""
        return [f"{self.path}/{name}" for name in self._commit["folders"]]

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by ``predicate``. Later writes don't affect the result."""
        return self._rows(self._commit["folders"], predicate)

    def create_once(
        self, build_df: Callable[[], DataFrame], **expected_notes: object
    ) -> DataFrame:
        """Read the table, building it first if it is missing or its notes don't match ``expected_notes``."""
        if not self.exists or any(
            self.notes.get(name) != value for name, value in expected_notes.items()
        ):
            self.replace(build_df(), **expected_notes)
        return self.read()

    def replace(self, rows: DataFrame, **notes: object) -> None:
        """Overwrite the table with ``rows``, which may be derived from ``read()``."""
        self._write(rows, [], {**notes, "merged_folders": 1})

    def append(self, rows: DataFrame, **notes: object) -> None:
        """Append ``rows`` without rewriting existing files."""
        self._write(rows, self._commit["folders"], notes)

    def append_and_expire(
        self, rows: DataFrame, is_live: Column, **notes: object
    ) -> None:
        """Append ``rows`` and drop folders with no live rows from the snapshot. No files are rewritten."""
        folder_col = expr("element_at(split(_metadata.file_path, '/'), -2)")
        live_folders = (
            {
                name
                for (name,) in self.read(is_live)
                .select(folder_col)
                .distinct()
                .collect()
            }
            if self.folders
            else set()
        )
        retained_folders = [
            name for name in self._commit["folders"] if name in live_folders
        ]
        num_merged = len(
            live_folders.intersection(
                self._commit["folders"][: self.notes.get("merged_folders", 0)]
            )
        )
        self._write(rows, retained_folders, {**notes, "merged_folders": num_merged})

    def stage(self, rows: DataFrame) -> str:
        """Write rows to a new, uncommitted folder and return its name. Safe to call from multiple threads."""
        folder = f"revision-{self.revision + 1:08d}-{uuid.uuid4().hex[:8]}"
        output_df = (
            rows.withColumn("revision", lit(self.revision + 1)) if self.key else rows
        )
        options = _WRITE_OPTIONS.get(self.file_format, {})
        if self.compression:
            options = options | {"compression": self.compression}
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(self.sort_by)
            options = options | _SORTED_WRITE_OPTIONS
        output_df.write.save(
            f"{self.path}/{folder}",
            self.file_format,
            partitionBy=self.partition_by,
            **options,
        )
        return folder

    def append_staged(
        self, folder: str, schema: StructType, row_count: int = 0, **notes: object
    ) -> None:
        """Commit a folder written by ``stage``. Large folders skip compaction unless the table is keyed."""
        self._require_schema(schema)
        names = self._commit["folders"]
        num_merged = self.notes.get("merged_folders", 0)
        if row_count >= self.LARGE_FOLDER_ROWS and not self.key:
            self._record(
                [*names[:num_merged], folder, *names[num_merged:]],
                schema,
                {**notes, "merged_folders": num_merged + 1},
            )
        else:
            self._record([*names, folder], schema, notes)

    def adopt(
        self, folders: Sequence[str], schema: StructType, **notes: object
    ) -> None:
        """Replace the table contents with the ``schema`` columns of existing ``folders``, relative to the table path."""
        self._record(list(folders), schema, {**notes, "merged_folders": len(folders)})

    def merge_appends(self) -> None:
        """Compact the folders appended since the last compaction into one if there are more than ``MAX_FOLDERS``."""
        names = self._commit["folders"]
        num_merged = self.notes.get("merged_folders", 0)
        if len(names) - num_merged > self.MAX_FOLDERS:
            self._write(
                self._rows(names[num_merged:]),
                names[:num_merged],
                {"merged_folders": num_merged + 1},
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by overwritten, expired or uncommitted writes."""
        names = (
            name
            for name in files.list_folder(self.spark, self.path)
            if name.startswith("revision-")
        )
        return [
            f"{self.path}/{name}"
            for name in names
            if name not in self._commit["folders"]
        ]

    def write_manifest(self) -> None:
        """Write the current file list to a fixed path. It is replaced atomically and never lists a partial file."""
        uris = sorted(self.read().inputFiles())
        manifest = {
            "fileLocations": [{"URIs": uris}],
            "globalUploadSettings": UPLOAD_SETTINGS,
        }
        files.write_json(
            self.spark, f"{self.path}/{MANIFEST_NAME}", manifest, replace=True
        )

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{commit_number:08d}.json"

    def _last_commit_number(self) -> int:
        """Binary search the contiguous commit numbers for the latest, to avoid listing a long commit log."""

        def is_missing(commit_number: int) -> bool:
            return not files.exists(self.spark, self._commit_path(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _write(self, rows: DataFrame, retained_folders: list[str], notes: dict) -> None:
        if retained_folders:
            self._require_schema(rows.schema)
        self._record([*retained_folders, self.stage(rows)], rows.schema, notes)

    def _require_schema(self, schema: StructType) -> None:
        if self.exists and schema.simpleString() != self._schema().simpleString():
            raise ValueError(
                f"{self.path} holds {self._schema().simpleString()}, not {schema.simpleString()}"
            )

    def _record(self, folders: list[str], schema: StructType, notes: dict) -> None:
        commit = {
            "number": self.revision + 1,
            "format": self.file_format,
            "key": self.key,
            "partitioned": bool(self.partition_by),
            "folders": folders,
            "notes": {**self.notes, **notes},
            "schema": schema.jsonValue(),
        }
        files.write_json(
            self.spark, self._commit_path(commit["number"]), commit, replace=False
        )
        self._commit = commit
        if self.file_format == "csv":
            self.write_manifest()

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return StructType.fromJson(self._commit["schema"])

    def _rows(
        self, folder_names: list[str], predicate: Column | None = None
    ) -> DataFrame:
        return self._scan(folder_names, self._schema(), predicate)

    def _scan(
        self, folder_names: list[str], schema: StructType, predicate: Column | None
    ) -> DataFrame:
        if not folder_names:
            return create_small_df(self.spark, [], schema.toDDL())
        stored_format = self._commit["format"]
        paths = [f"{self.path}/{name}" for name in folder_names]
        reader = self.spark.read.options(**_READ_OPTIONS.get(stored_format, {}))
        # Partition discovery supports only one root path per read.
        path_groups = (
            [[path] for path in paths] if self._commit["partitioned"] else [paths]
        )
        df = reduce(
            DataFrame.unionByName,
            (reader.load(group, stored_format, schema) for group in path_groups),
        )
        return (df if predicate is None else df.filter(predicate)).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key. An upsert writes only the changed rows, which supersede older ones.

    A predicate passed to ``read`` is applied before the merge, so it must reference only key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        sort_by: str | None = None,
    ):
        super().__init__(spark, path, sort_by=sort_by)
        self.key = list(key)

    def upsert(self, updates_df: DataFrame, **notes: object) -> None:
        """Insert or replace rows, which must be unique by key. Compacts periodically to keep reads cheap."""
        self.append(updates_df, **notes)
        self.merge_appends()
        if self.notes.get("merged_folders", 0) > self.MAX_FOLDERS:
            self.replace(self.read())

    def _rows(
        self, folder_names: list[str], predicate: Column | None = None
    ) -> DataFrame:
        base_df = self._scan(folder_names[:1], self._schema(), predicate)
        update_folders = folder_names[1:]
        if not update_folders:
            return base_df
        updates_df = self._scan(
            update_folders, self._schema().add("revision", "integer"), predicate
        )
        if len(update_folders) > 1:
            updates_df = get_latest_records(updates_df, self.key, "revision")
        join_condition = [
            base_df[name].eqNullSafe(updates_df[name]) for name in self.key
        ]
        return updates_df.select(base_df.columns).unionByName(
            base_df.join(updates_df, join_condition, "left_anti")
        )


def open_table(spark: SparkSession, path: str) -> Table:
    """Open a table for reading, as a ``KeyedTable`` if its latest commit defines a key."""
    table = Table(spark, path)
    key = table._commit["key"]
    return KeyedTable(spark, path, key) if key else table
