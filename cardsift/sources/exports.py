"""CSV exports with a manifest, for dashboard tools that load a list of files from a shared directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsift.sources import files
from cardsift.sources.tables import CSV_READ_OPTIONS, MANIFEST_NAME, Table


def publish(df: DataFrame, folder: str) -> str:
    """Export ``df`` as CSV, replacing any previous export, and return the manifest's stable path.

    The manifest is replaced last and old files are retained, so it never references a missing or partial file.
    """
    Table(df.sparkSession, folder, "csv").replace(df)
    return f"{folder}/{MANIFEST_NAME}"


def read_published(
    spark: SparkSession, manifest_path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the files listed in a manifest as a downstream consumer would, treating empty strings as null.

    Without a ``schema``, column names come from the header and all columns are strings.
    """
    manifest = files.read_json(spark, manifest_path)
    paths = [
        unquote(uri)
        for location in manifest["fileLocations"]
        for uri in location["URIs"]
    ]
    settings = manifest["globalUploadSettings"]
    reader = spark.read.options(**CSV_READ_OPTIONS)
    return reader.csv(
        paths, schema, sep=settings["delimiter"], header=settings["containsHeader"]
    )
