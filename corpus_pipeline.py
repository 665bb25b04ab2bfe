"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and ``sf_dir`` is the
data directory containing the ``labels`` and ``benchmark`` tables. Every stage except the last preserves the columns
of ``docs``, including any extra columns regardless of name.

All stages process texts without truncation, handle null IDs like any other row, and return empty output for empty
input.
"""

import hashlib
import itertools
import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardsift.llm import (
    decontamination,
    jobs,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
)
from cardsift.llm.inputs import files_checksum, read_corpus_table, read_trusted_ids
from cardsift.llm.tokenizer import tokenizer_path
from cardsift.sources import files
from cardsift.sources.outputs import Outputs

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_predicted_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the trusted documents and all of ``docs``.

    Null text is scored as an empty string, and identical texts get the same decision. If there are no trusted
    documents, all rows are kept.
    """
    model, features = quality_classifier.fit_quality_model(
        docs, read_trusted_ids(spark, sf_dir)
    )
    return quality_classifier.drop_low_quality(docs, model, features)


def keep_typical(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers within their language.

    Null and empty texts are dropped. The word comparison is skipped when the language is missing. Duplicate rows get
    the same decision.
    """
    return quality_rules.drop_divergent(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact and near duplicates.

    Null IDs sort last, a text hash breaks ties on ID, and identical rows collapse to one. Texts that are null or
    contain no words are never treated as duplicates of another document.
    """
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item.

    Null and empty texts are kept, and identical texts get the same decision.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a packed sequence.

    Null or empty text yields a single chunk containing only the EOS token. Duplicate rows are chunked separately.
    """
    chunks = packing.split_into_chunks(
        docs, tokenizer_path(jobs.PACKING_TOKENIZER), jobs.SEQUENCE_LENGTH
    )
    return packing.pack_chunks(chunks, jobs.SEQUENCE_LENGTH).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_predicted_good),
    ("quality_rules", keep_typical),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as plain Parquet under the stage's name.

    A rerun with the same ``output_dir`` resumes after the last completed stage, or starts over if any file in
    ``INPUT_TABLES`` has changed. ``stage_rows.json`` records the input and per-stage row counts, and
    ``stage_folders.json`` records each stage's output directory.
    """
    outputs = Outputs(spark, output_dir)
    input_checksums = {
        name: files_checksum(read_corpus_table(spark, sf_dir, name))
        for name in INPUT_TABLES
    }
    docs = read_corpus_table(spark, sf_dir, "documents")
    row_counts = {"documents": docs.count()}
    stage_dirs = {}
    for name, stage in STAGES:
        fingerprint = hashlib.sha256(
            json.dumps([input_checksums, stage_dirs]).encode()
        ).hexdigest()[:16]
        stage_dirs[name] = _write_once(
            outputs, f"{name}/{fingerprint}", partial(stage, spark, docs, sf_dir)
        )
        docs = spark.read.parquet(outputs.path(stage_dirs[name]))
        row_counts[name] = docs.count()
    outputs.report("stage_rows", row_counts)
    outputs.save("stage_folders", stage_dirs)
    return docs


def _write_once(
    outputs: Outputs, prefix: str, build_df: Callable[[], DataFrame]
) -> str:
    """Return the directory of the first successful attempt, writing the output if there is none.

    Incomplete attempts are skipped, not overwritten.
    """
    for attempt in itertools.count(1):
        attempt_dir = f"{prefix}-{attempt}"
        if files.exists(outputs.spark, outputs.path(f"{attempt_dir}/_SUCCESS")):
            return attempt_dir
        if not files.exists(outputs.spark, outputs.path(attempt_dir)):
            build_df().write.parquet(outputs.path(attempt_dir))
            return attempt_dir
