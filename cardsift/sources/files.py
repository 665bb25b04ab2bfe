"""I/O helpers for small control files (commits, manifests, reports) on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str):
    """Read and parse a JSON file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: object, *, replace: bool) -> None:
    """Write a JSON file atomically. Raises ``FileExistsError`` if it exists and ``replace`` is false."""
    folder, _, name = path.rpartition("/")
    fs, target_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(value, indent=2, default=str).encode())
    finally:
        stream.close()

    if not fs.exists(target_path) and fs.rename(temp_path, target_path):
        return
    if not replace:
        raise FileExistsError(f"{path} already exists")
    rename_enum = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context = _get_java_class(spark, "org.apache.hadoop.fs.FileContext")
    file_context.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, target_path, rename_options
    )
