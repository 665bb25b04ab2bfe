"""Job entry points that run each corpus operator on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, xxhash64

from cardsift.llm import (
    alignment,
    byte_bpe,
    decontamination,
    licenses,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    site_style,
    source_divergence,
    token_store,
    url_filter,
)
from cardsift.llm.frames import text_or_empty
from cardsift.llm.inputs import is_held_out, read_corpus_table, read_trusted_ids
from cardsift.llm.tokenizer import ID_DTYPE, tokenizer_path
from cardsift.sources.outputs import Outputs

STORE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_LENGTH = 2_048

# Storage overhead per record, excluding its text.
RECORD_OVERHEAD_BYTES = 16


def token_blocks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, then read back each document's location and checksum."""
    path = Outputs(spark, output_dir).path("tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    token_store.write_token_store(
        documents, path, tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    )
    return _replace_ids_with_checksum(token_store.read_documents(spark, path))


def quality_scores(
    spark: SparkSession, data_dir: str, *, sample_rows: int = 20_000
) -> DataFrame:
    """Score each document with a quality classifier trained on positive labels only (the trusted documents)."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model, features = quality_classifier.fit_quality_model(
        documents, read_trusted_ids(spark, data_dir), sample_rows
    )
    scored = quality_classifier.with_scores(features, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def blocked_urls(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """Allow or block each page using ``rules`` (verdict, host, path), falling back to the ``blocklist`` table."""
    pages, blocklist = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "blocklist")
    )
    return url_filter.classify_urls(
        pages.select("page_id", "url"),
        blocklist,
        [url_filter.UrlRule(*rule) for rule in rules],
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, percent: int = 75
) -> DataFrame:
    """Group near-duplicate documents by five-word shingle similarity and flag one document per group to keep."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(
        documents, near_duplicates.SimilarityConfig(percent)
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license family of each document that contains a license notice."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(
        documents, licenses.fit_license_model(documents)
    ).drop("text")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing site boilerplate."""
    return site_style.extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's position and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.split_into_chunks(
        documents, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), sequence_length
    )
    return packing.pack_chunks(_replace_ids_with_checksum(chunks), sequence_length)


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = 40,
) -> DataFrame:
    """Write all documents to shards of nearly equal byte size, then read back each document's location.

    The sort key is a hash of the text, which interleaves sources and languages and keeps identical texts adjacent.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    text = text_or_empty()
    size = octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES
    assigned = sharding.assign_shards(
        documents, xxhash64(text), size, col("doc_id"), sharding.ShardLayout(shards)
    )
    return sharding.write_shards(
        assigned, Outputs(spark, output_dir).path("shards")
    ).select(
        "doc_id",
        size.alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near-exact match of a passage from a benchmark item."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(
        documents.select("doc_id", "text"), benchmark
    ).drop("text")


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's length, repetition and divergence from other documents in its language."""
    return quality_rules.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents")
    )


def source_divergences(
    spark: SparkSession, data_dir: str, *, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Compute vocabulary divergence between sources in the same language, with the top contributing terms."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return source_divergence.audit_sources(documents, min_documents, top_terms)


def token_alignments(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report the corpus-wide frequency of its links."""
    tokenizers = (
        tokenizer_path(name, tokenizer_dir)
        for name in (STORE_TOKENIZER, PIECE_TOKENIZER)
    )
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = alignment.align_tokens(documents, *tokenizers)
    summary_cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    hashed = aligned.selectExpr(
        *summary_cols,
        "links",
        "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
    )
    return alignment.with_link_support(hashed).select(
        *summary_cols, "n_best", "count_sum", "groups_sha256"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the BPE transducer and return digests of its ids and decoded bytes."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(
        documents, tokenizer_path(RANK_FILE, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        f"octet_length(ids) DIV {ID_DTYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _replace_ids_with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", crc32("ids")).drop("ids")
