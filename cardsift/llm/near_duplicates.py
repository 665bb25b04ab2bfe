"""Near-duplicate detection: group documents into connected components by the Jaccard similarity of their word shingles.

1. Compute a HyperMinHash sketch of each text. Identical shingle sets collapse into one node, so exact duplicates add
   no further cost.
2. Split the registers into LSH bands. Nodes that match in a band share a bucket and become candidates.
3. Partition candidates into small blocks by their highest-degree neighbour. Each task compares one block: pairs that
   share a band and have a high enough estimated similarity are verified on their full sets, giving a spanning forest.
4. Resolve buckets that still span several components exactly, one pair of blocks at a time.

A candidate pair is skipped only if its nodes are already connected or provably too dissimilar, and pairs are never
materialized as rows. Work is linear for a near-duplicate group of any size, and for documents that only share a passage
(see ``crowds``). Only documents made up of other documents' shingles without matching them are compared with all of them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from cardsift.llm.crowds import split_hot_buckets, prune_bucket_members
from cardsift.llm.frames import (
    is_broadcastable,
    join_lookup,
    join_findings,
    document_key,
    small_batches,
    repartition_if_small,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from cardsift.llm.hyperminhash import (
    BUCKETS,
    REGISTER,
    SHINGLE,
    band_width,
    estimate_jaccard,
    shingle_set,
    sketch,
)
from cardsift.operators.components import connected_components
from cardsift.operators.skew import lookup_join
from cardsift.session import run_concurrently
from cardsift.sources.scratch import materialize

# Target block size in nodes. A block holds fewer if their combined shingle count exceeds the shingle limit.
NODES_PER_BLOCK = 128
SHINGLES_PER_BLOCK = 1 << 20
BLOCKS_PER_LANE = 64
LINKS_PER_TASK = 1_000_000

# About five standard errors of the Jaccard estimate, so the prefilter almost never rejects a true match.
ESTIMATE_MARGIN = 0.17


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if the Jaccard similarity of their shingles is at least ``percent``.

    LSH bands are as wide as possible while keeping the false negative rate at the threshold to about ``miss_rate``.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_rate: float = 2e-6
    block_nodes: int = NODES_PER_BLOCK

    @property
    def band_registers(self) -> int:
        """Number of registers per LSH band."""
        return band_width(self.percent / 100, self.miss_rate)


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's near-duplicate group, and ``kept`` is true if the row has that id.

    Texts are compared in full. A text that is null or has no words matches nothing. Rows with null or duplicate ids are
    grouped by their own text like any other row; ``component_id`` is null only if no member has an id. Other columns
    are ignored, and empty input returns no rows.
    """
    return _assign_groups(documents, similarity).selectExpr(
        "document.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "document.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each group found by ``group_near_duplicates``.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_counts = (
        _assign_groups(documents, similarity)
        .groupBy("document", expr("document = first").alias("stays"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )
    rows = join_findings(
        wrap_rows(documents, document_key().alias("document")), duplicate_keys
    )
    return unwrap_rows(
        rows.filter("stays IS NULL").unionByName(
            rows.filter("stays").dropDuplicates(["document"])
        )
    )


def _assign_groups(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and the key of its group's representative (``first``)."""
    texts = documents.select(
        document_key().alias("document"), text_or_empty().cast("binary").alias("text")
    )
    with_node_ids = _compute_sketches(
        repartition_if_small(texts), similarity
    ).withColumn("node", monotonically_increasing_id())
    with small_batches(documents.sparkSession):
        sketches = materialize(with_node_ids)
    non_empty = sketches.filter("n_shingles > 0")
    distinct_sets = non_empty.groupBy("fingerprint", "n_shingles").agg(
        F.min("node").alias("node"),
        count("*").alias("copies"),
        _min_document_key("document"),
    )
    nodes, candidate_buckets = run_concurrently(
        documents.sparkSession,
        lambda: materialize(distinct_sets),
        lambda: _find_candidate_buckets(non_empty, similarity),
    )

    members = join_lookup(
        _explode_lsh_bands(non_empty, similarity).drop("fingerprint"),
        candidate_buckets,
        "bucket",
        "node",
    ).filter("size > 1")
    degree = F.sum("size").over(Window.partitionBy("node")).alias("degree")
    # Use an inner join: a semi join would be pushed below the bucket join and shuffle the bands of all documents.
    members = materialize(
        members.join(nodes.select("node"), "node").select("bucket", "node", degree)
    )
    with_components = nodes.join(
        _find_components(members, nodes, texts, similarity), "node", "left"
    )

    representatives = materialize(
        with_components.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(_min_document_key("first"))
    )
    groups = with_components.filter(
        "component IS NOT NULL OR copies > 1"
    ).withColumnRenamed("first", "first_copy")
    groups = join_lookup(groups, representatives, "component", "node").selectExpr(
        "fingerprint", "nvl(first, first_copy) AS first"
    )
    rows = join_lookup(
        sketches.drop("registers"), materialize(groups), "fingerprint", "node"
    )
    return rows.selectExpr("document", "n_shingles", "nvl(first, document) AS first")


def _min_document_key(key: str) -> Column:
    return expr(f"min_by({key}, struct({key}.doc_id IS NULL, {key})) AS first")


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, *, with_shingles: bool = False
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, the set's 128-bit ``fingerprint``, ``registers`` and optionally ``shingles``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                shingle_set(text.as_py(), similarity.shingle_words)
                for text in batch["text"]
            ]
            columns = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            columns["n_shingles"] = [len(shingles) for shingles in shingle_sets]
            columns["fingerprint"] = [
                xxh3_128_digest(shingles) for shingles in shingle_sets
            ]
            columns["registers"] = [
                sketch(shingles).tobytes() for shingles in shingle_sets
            ]
            if with_shingles:
                columns["shingles"] = [shingles.tobytes() for shingles in shingle_sets]
            yield pa.record_batch(columns)

    sketch_schema = "n_shingles bigint, fingerprint binary, registers binary" + (
        ", shingles binary" if with_shingles else ""
    )
    return texts.mapInArrow(
        sketch_batches, f"{texts.drop('text').schema.toDDL()}, {sketch_schema}"
    )


def _explode_lsh_bands(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per band of each sketch, with the band hashed to a ``bucket``."""
    band_bytes = similarity.band_registers * REGISTER.itemsize
    bands = sketches.withColumn(
        "band", explode(lit(list(range(BUCKETS // similarity.band_registers))))
    )
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    return bands.select(bucket.alias("bucket"), "node", "fingerprint")


def _find_candidate_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``bucket`` and ``size`` for buckets that contain more than one distinct shingle set."""
    has_multiple_sets = expr(
        "min(xxhash64(fingerprint)) != max(xxhash64(fingerprint)) AS mixed"
    )
    buckets = (
        _explode_lsh_bands(sketches, similarity)
        .groupBy("bucket")
        .agg(count("*").alias("size"), has_multiple_sets)
    )
    return materialize(buckets.filter("mixed").drop("mixed"))


def _find_components(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of every candidate ``node``."""
    bucket_hubs = materialize(
        members.groupBy("bucket").agg(F.max(struct("degree", "node")).alias("hub"))
    )
    node_hubs = (
        join_lookup(members, bucket_hubs, "bucket", "node")
        .groupBy("node")
        .agg(F.max("hub")["node"].alias("home"))
    )
    load = greatest(
        col("n_shingles"), lit(SHINGLES_PER_BLOCK // similarity.block_nodes)
    ).alias("load")
    candidates = materialize(
        node_hubs.join(nodes, "node").select(
            "node", "home", load, col("first").alias("document")
        )
    )

    # Build full shingle sets for candidates only; storing them for every document would take more space than the corpus.
    candidate_texts = join_findings(
        texts, candidates.select("document", "node")
    ).filter("node IS NOT NULL")
    shingle_sets = _compute_sketches(
        candidate_texts.select("node", "text").distinct(),
        similarity,
        with_shingles=True,
    )
    with small_batches(texts.sparkSession):
        shingle_sets = materialize(shingle_sets.select("node", "registers", "shingles"))

    # A hub's nodes that span several blocks are partitioned twice, with different seeds, so that the components found
    # in each block get merged. No node is replicated more than twice, so half-full blocks add no cost here.
    singletons = candidates.drop("document").withColumn("component", col("node"))
    with_block_counts = _with_block_count(
        singletons, col("home"), SHINGLES_PER_BLOCK // 2
    )
    block_ids = when(col("blocks") > 1, array(_block_id(0), _block_id(1))).otherwise(
        array(_block_id(0))
    )
    jobs = with_block_counts.select(
        "node", "component", explode(block_ids).alias("block")
    ).withColumn("job", col("block"))
    placed = _merge_components(
        with_block_counts.withColumn("met_in", _block_id(0)).drop("team", "blocks"),
        jobs,
        shingle_sets,
        similarity,
    )

    # Process hot buckets last: the more nodes are already connected, the fewer of their shingles count as shared.
    regular_members, hot_members = split_hot_buckets(
        _get_unresolved_members(members, placed, similarity), similarity.block_nodes
    )
    placed = _merge_components(
        placed, _build_comparison_jobs(regular_members), shingle_sets, similarity
    )
    if hot_members is not None:
        placed = _merge_components(
            placed,
            _build_comparison_jobs(
                prune_bucket_members(
                    hot_members, placed, shingle_sets, similarity.percent
                )
            ),
            shingle_sets,
            similarity,
        )
    return placed.select("node", "component")


def _with_block_count(
    nodes: DataFrame, group_key: Column, capacity: int = SHINGLES_PER_BLOCK
) -> DataFrame:
    """Add ``group_key`` as ``team``, and the number of ``blocks`` needed to hold each group's nodes."""
    keyed = nodes.withColumn("team", group_key)
    large_groups = (
        keyed.groupBy("team")
        .agg(ceil(F.sum("load") / capacity).alias("blocks"))
        .filter("blocks > 1")
    )
    return join_lookup(keyed, materialize(large_groups), "team", "node").fillna(
        1, ["blocks"]
    )


def _block_id(seed: int) -> Column:
    return xxhash64("team", lit(seed), pmod(xxhash64("node", lit(seed)), "blocks"))


def _get_unresolved_members(
    members: DataFrame, placed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets that still span several components.

    ``visits`` marks the probe side: members outside the bucket's largest component, which are compared with the rest.
    """
    with_component_blocks = _with_block_count(
        placed, col("component")
    ).withColumnRenamed("blocks", "component_blocks")
    # A large component gets its own blocks, which need not be compared with each other.
    with_block_counts = _with_block_count(
        with_component_blocks,
        xxhash64("home", when(col("component_blocks") > 1, col("component"))),
    )
    nodes = materialize(
        with_block_counts.select(
            "node",
            "component",
            "component_blocks",
            "met_in",
            _block_id(2).alias("block"),
        )
    )

    member_blocks = join_lookup(members.drop("degree"), nodes, "node", "bucket")
    buckets = member_blocks.groupBy("bucket").agg(
        expr(
            "min(component) != max(component) AND min(met_in) != max(met_in) AS unsettled"
        ),
        expr("max_by(component, component_blocks) AS largest"),
        ceil(count("*") / (similarity.block_nodes * BLOCKS_PER_LANE)).alias("n_lanes"),
    )
    unresolved = join_lookup(
        member_blocks, materialize(buckets.filter("unsettled")), "bucket", "node"
    ).filter("unsettled")
    is_probe = expr("component != largest AS visits")
    return materialize(
        unresolved.select("bucket", "n_lanes", "block", "node", "component", is_probe)
    )


def _build_comparison_jobs(unresolved: DataFrame) -> DataFrame:
    """Build a job for each pair of blocks where one probes the other in some bucket, with only those buckets' nodes."""
    bucket_blocks = unresolved.groupBy("bucket", "n_lanes", "block").agg(
        collect_list(struct("node", "component", "block")).alias("nodes"),
        bool_or("visits").alias("visits"),
    )
    explode_salts = "explode(sequence(0, n_lanes - 1)) AS lane"
    probe_blocks = bucket_blocks.filter("visits").selectExpr(
        "bucket", "block AS visitor", "nodes AS visiting", explode_salts
    )
    block_pairs = bucket_blocks.withColumn("lane", pmod("block", "n_lanes")).join(
        probe_blocks, ["bucket", "lane"]
    )
    job_id = xxhash64(least("block", "visitor"), greatest("block", "visitor")).alias(
        "job"
    )
    jobs = block_pairs.filter("NOT visits OR visitor <= block").groupBy(job_id)
    job_nodes = jobs.agg(
        array_distinct(flatten(collect_list(concat("nodes", "visiting")))).alias(
            "nodes"
        )
    )
    return job_nodes.select("job", inline("nodes"))


def _merge_components(
    nodes: DataFrame,
    jobs: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Run the comparison jobs and merge the components they connect, updating each node's ``component``."""

    def find_edges(job: pa.Table) -> pa.Table:
        a, b = (
            np.array(list(_find_spanning_edges(job, similarity)), np.int64)
            .reshape(-1, 2)
            .T
        )
        return pa.table({"a": a, "b": b})

    jobs = materialize(jobs)
    if jobs.isEmpty():
        return nodes
    job_inputs = (
        shingle_sets.join(broadcast(jobs), "node")
        if is_broadcastable(jobs)
        else lookup_join(jobs, shingle_sets, ["node"], "job")
    )
    edges = materialize(
        job_inputs.groupBy("job").applyInArrow(find_edges, "a bigint, b bigint")
    )
    leaders = connected_components(
        edges.coalesce(max(math.ceil(edges.count() / LINKS_PER_TASK), 1))
    )
    with_leaders = join_lookup(
        nodes, leaders.withColumnRenamed("node", "component"), "component", "node"
    )
    return materialize(
        with_leaders.withColumn("component", coalesce("leader", "component")).drop(
            "leader"
        )
    )


def _find_spanning_edges(
    job: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges between components within one block or across two, skipping those implied by earlier edges."""
    shingle_sets = [
        np.frombuffer(shingles.as_buffer(), SHINGLE) for shingles in job["shingles"]
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    registers = np.frombuffer(b"".join(job["registers"].to_pylist()), REGISTER).reshape(
        len(shingle_sets), BUCKETS
    )
    width = similarity.band_registers
    band_values = np.ascontiguousarray(registers[:, : BUCKETS - BUCKETS % width]).view(
        f"V{width * REGISTER.itemsize}"
    )
    band_ids = np.unique(band_values, return_inverse=True)[1].reshape(
        len(shingle_sets), -1
    )
    blocks = job["block"].to_numpy()
    components = job["component"].to_numpy().copy()
    is_single_block = (blocks == blocks[0]).all()

    for node in range(1, len(shingle_sets)):
        needs_comparison = (components[:node] != components[node]) & (
            is_single_block | (blocks[:node] != blocks[node])
        )
        candidates = np.flatnonzero(
            needs_comparison & (band_ids[:node] == band_ids[node]).any(axis=1)
        )
        estimates = estimate_jaccard(
            registers[node], sizes[node], registers[candidates], sizes[candidates]
        )
        for other in candidates[
            estimates >= similarity.percent / 100 - ESTIMATE_MARGIN
        ]:
            if components[other] != components[node] and _meets_jaccard_threshold(
                shingle_sets[node], shingle_sets[other], similarity.percent
            ):
                yield components[node], components[other]
                components[components == components[node]] = components[other]


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    intersection_size = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * intersection_size >= percent * (
        len(left) + len(right) - intersection_size
    )
