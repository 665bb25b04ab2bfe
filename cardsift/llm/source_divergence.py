"""Compute vocabulary divergence between the sources of a language, and each source's most distinctive terms.

A *group* is one source's documents in one language. For each of the V terms in the language's vocabulary, the group has
the smoothed fixed-point frequency ``p = 1 + floor(SCALE * (count + 2) / (N + 2 V))``, where N is its total count over
the vocabulary. Two frequencies are compared by the triangular discrimination ``floor((p - q)**2 / (p + q))``. All
calculations use exact integer arithmetic.

Most terms are absent from most groups, and all absent terms of a group have the same frequency. Each pair of groups
therefore starts from a baseline in which neither contains any term. The baseline is corrected for each group's own
terms using a histogram of its frequencies, and then for shared terms in a streaming pass. The dense group-by-term
matrix is never materialized.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, desc, expr, row_number

from cardsift.llm.frames import join_lookup, text_or_empty
from cardsift.llm.term_index import IndexMemoryLimits, compute_term_frequencies
from cardsift.operators.rows import top_n_per_group
from cardsift.sources.scratch import materialize

FIXED_POINT_SCALE = 1_000_000_000
SMOOTHING = 2

_GROUP_KEY_SQL = "xxhash64(lang, source)"


def audit_sources(
    documents: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    memory: IndexMemoryLimits = IndexMemoryLimits(),
) -> DataFrame:
    """Return a divergence report with columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its documents. Where ``part`` is
    ``pair``, the items are the language's other sources, scored by the discrimination summed over the vocabulary.
    Where it is ``term``, they are the group's ``top_terms`` most discriminative terms, among those that occur in the
    group and are more frequent there than in the language overall. Rank 1 is the highest value; ties are broken by the
    items' UTF-8 byte order.

    A null text, language or source is treated as empty, and a group with no terms is compared like any other. Texts
    are not truncated, duplicate rows all count, ids and other columns are ignored, and empty input returns no rows.
    """
    non_null_docs = documents.select(
        *(text_or_empty(name).alias(name) for name in ("text", "lang", "source"))
    )
    frequencies = compute_term_frequencies(
        non_null_docs, expr(_GROUP_KEY_SQL), min_documents, memory
    )
    postings = frequencies.selectExpr(
        "lang", "term", "total", "inline(arrays_zip(groups, counts)) AS (group, count)"
    )
    groups = _groups(non_null_docs, frequencies)
    group_sizes = groups.select("group", "size", "lang_size", "absent")
    scaled_freqs = join_lookup(postings, group_sizes, "group", "term").withColumn(
        "p", expr(_scaled_share_sql("count", "size"))
    )

    term_scores = scaled_freqs.withColumn(
        "q", expr(_scaled_share_sql("total", "lang_size"))
    ).filter("p > q")
    term_scores = term_scores.selectExpr(
        "group",
        "'term' AS part",
        "term AS item",
        f"{_chi_square_term_sql('p', 'q')} AS value",
    )
    sort_order = [desc("value"), asc("item")]
    ranked_terms = top_n_per_group(
        term_scores, ["group"], sort_order, top_terms, "rank"
    )
    rank = row_number().over(Window.partitionBy("group").orderBy(sort_order))
    ranked_pairs = _compute_pairwise_divergence(groups, scaled_freqs).withColumn(
        "rank", rank
    )
    report = ranked_pairs.unionByName(ranked_terms).join(
        groups.select("group", "lang", "source"), "group"
    )
    return report.select("lang", "source", "part", "item", "value", "rank")


def _groups(documents: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Materialize one row of statistics per group.

    ``size`` is N + 2 V, ``lang_size`` is the same for the whole language, ``terms`` is V, and ``absent`` is the
    smoothed frequency of a term that does not occur in the group.
    """
    group_keys = (
        documents.select("lang", "source")
        .distinct()
        .selectExpr("*", f"{_GROUP_KEY_SQL} AS group")
    )
    term_counts = frequencies.selectExpr(
        "inline(arrays_zip(groups, counts)) AS (group, count)"
    )
    group_totals = term_counts.groupBy("group").agg(expr("sum(count) AS count"))
    lang_totals = frequencies.groupBy("lang").agg(
        expr("count(1) AS terms"), expr("sum(total) AS total")
    )
    collision_error_sql = (
        "raise_error('Two sources have the same hash; rename ' || source)"
    )
    group_stats = (
        group_keys.join(lang_totals, "lang", "left")
        .join(group_totals, "group", "left")
        .fillna(0)
        .selectExpr(
            "lang",
            "source",
            f"if(count(1) OVER (PARTITION BY group) = 1, group, {collision_error_sql}) AS group",
            "terms",
            f"greatest(count + {SMOOTHING} * terms, 1) AS size",
            f"total + {SMOOTHING} * terms AS lang_size",
        )
    )
    return materialize(
        group_stats.withColumn("absent", expr(_scaled_share_sql("0L", "size")))
    )


def _compute_pairwise_divergence(
    groups: DataFrame, scaled_freqs: DataFrame
) -> DataFrame:
    other_groups = groups.selectExpr(
        "lang", "source AS item", "group AS other", "absent AS other_absent"
    )
    pairs = groups.join(other_groups, "lang").filter("group != other")
    pair_key = ["least(group, other) AS low", "greatest(group, other) AS high"]
    baseline_sql = _chi_square_term_sql("absent", "other_absent")

    histograms = scaled_freqs.groupBy("group", "p").agg(expr("count(1) AS times"))
    per_group_corrections = histograms.join(pairs, "group").selectExpr(
        *pair_key,
        f"times * ({_chi_square_term_sql('p', 'other_absent')} - {baseline_sql}) AS correction",
    )
    posting_lists = scaled_freqs.groupBy("lang", "term").agg(
        expr("collect_list(struct(group, p, absent)) AS holders")
    )
    shared_term_corrections = (
        posting_lists.selectExpr("holders", "posexplode(holders) AS (place, holder)")
        .selectExpr(
            "holder.*", "inline(slice(holders, 1, place)) AS (other, q, other_absent)"
        )
        .selectExpr(
            *pair_key,
            f"{_chi_square_term_sql('p', 'q')} - {_chi_square_term_sql('p', 'other_absent')} - {_chi_square_term_sql('absent', 'q')} + {baseline_sql}",
        )
    )
    corrections = (
        per_group_corrections.union(shared_term_corrections)
        .groupBy("low", "high")
        .agg(expr("sum(correction) AS correction"))
    )
    return (
        pairs.selectExpr("*", *pair_key)
        .join(corrections, ["low", "high"], "left")
        .selectExpr(
            "group",
            "'pair' AS part",
            "item",
            f"terms * {baseline_sql} + coalesce(correction, 0) AS value",
        )
    )


def _scaled_share_sql(count: str, size: str) -> str:
    """Build SQL for the smoothed fixed-point frequency, using slower decimals if the product would overflow 64 bits."""
    smoothed = f"({count} + {SMOOTHING})"
    quotients = (
        f"{operand} * {FIXED_POINT_SCALE}L DIV {size}"
        for operand in (smoothed, f"CAST({smoothed} AS DECIMAL(19, 0))")
    )
    return f"1 + if({smoothed} < {2**63 // FIXED_POINT_SCALE}L, {', '.join(quotients)})"


def _chi_square_term_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV ({p} + {q}))"
