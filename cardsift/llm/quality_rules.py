"""Filter out documents that are repetitive or whose character and word distributions are outliers for their language.

Each language has two reference distributions, built from all its documents: one over character classes and one over its
most frequent words. Documents are compared with them by Jensen-Shannon distance, from 0 (identical) to 1 (disjoint).
Short texts deviate from any reference by chance, so the thresholds are widened by the expected sampling noise, and very
short texts are not compared.

Character distributions are only compared within a script. A language's distribution is smoothed toward that of all
texts in the same script, which acts as a prior worth ``prior_words`` words. Low-resource languages therefore rely on
the script and high-resource languages on their own data, with no hard cutoff. Likewise, the word distance is
down-weighted for languages with little data.

When building a reference, each group of exact or near duplicates has about the weight of one document, so heavily
duplicated text cannot skew it. Every row is still evaluated.

Implemented entirely with DataFrame expressions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    expr,
    get,
    lit,
    log2,
    percentile,
    rint,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cardsift.llm.common_words import (
    select_top_words,
    compute_duplicate_weights,
    build_shortlists,
)
from cardsift.llm.frames import (
    join_lookup,
    join_findings,
    document_key,
    repartition_if_small,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from cardsift.llm.text_measures import (
    CHARACTER_CLASSES,
    NO_SCRIPT,
    with_text_metrics,
    with_word_counts,
    word_hash_bounds,
)
from cardsift.operators.rows import with_columns_evaluated_once
from cardsift.operators.skew import lookup_join
from cardsift.sources.scratch import materialize

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRIC_COLUMNS = (
    "document",
    "lang",
    "script",
    *BASE_COLUMNS,
    "n_chars",
    "class_counts",
    "word_counts",
)

# Size of the bottom-k sketch used to detect near duplicates: the smallest hashes of a text's five-word shingles.
SKETCH_WINDOWS = 16

# Percentiles require integer weights; this is the scaled weight of a text with no duplicates.
_FULL_WEIGHT = 1 << 28


@dataclass(frozen=True)
class QualityRules:
    """Rejection thresholds, minimum lengths for comparison, and settings for the reference distributions."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.2
    max_word_distance: float = 0.22
    compare_from_characters: int = 100
    compare_from_words: int = 50
    common_words: int = 24
    prior_words: int = 1_000


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the id, ``BASE_COLUMNS`` and rule results for each row of ``doc_id``, ``text`` and ``lang``.

    ``base_failed`` means too few words or too many repeated words. ``reason`` names the first rule that failed, and is
    null for a ``kept`` document. ``character_distance`` and ``word_distance`` are null, and never cause a rejection,
    if the document is below their minimum length or has no reference. If ``lang`` is null or missing, characters are
    compared with the script's reference and words are not compared. A text with no letters is compared with the most
    common script.

    Texts are not truncated, and a null text is treated as empty and fails. Null ids and duplicate rows are preserved.
    Other columns are ignored, and empty input returns no rows.
    """
    result_columns = (
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
        "reason",
    )
    return _apply_quality_rules(documents, rules).select(
        "document.doc_id", *BASE_COLUMNS, *result_columns
    )


def drop_divergent(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    rejected = materialize(
        _apply_quality_rules(documents, rules)
        .filter("NOT kept")
        .select("document", "kept")
        .distinct()
    )
    return unwrap_rows(
        join_findings(wrap_rows(documents, _document_key(documents)), rejected).filter(
            "kept IS NULL"
        )
    )


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two arrays of probabilities."""

    def half_kl_term(x: Column, y: Column) -> Column:
        return when(x > 0, x * log2(2 * x / (x + y)) / 2).otherwise(0.0)

    return sqrt(
        F.abs(
            _array_sum(
                zip_with(p, q, lambda a, b: half_kl_term(a, b) + half_kl_term(b, a))
            )
        )
    )


def _language_column(documents: DataFrame) -> Column:
    return expr(
        "lang"
        if "lang" in map(str.lower, documents.columns)
        else "string(NULL) AS lang"
    )


def _document_key(documents: DataFrame) -> Column:
    """Build a document key that includes the language, since the result depends on it."""
    return document_key(
        text=struct(text_or_empty(), _language_column(documents))
    ).alias("document")


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    histograms = with_columns_evaluated_once(
        _compute_document_metrics(documents, rules),
        character_shares=_to_distribution(
            "class_counts", "n_chars", rules.compare_from_characters
        ),
        word_shares=_to_distribution(
            "word_counts", "n_words", rules.compare_from_words
        ),
    )
    references = materialize(_build_reference_distributions(histograms, rules))
    joined = lookup_join(
        histograms.withColumn("writing", _language_script_key()),
        references,
        ["writing"],
        "document",
    )
    distances = with_columns_evaluated_once(
        joined,
        character_distance=jensen_shannon_distance(
            col("character_shares"), col("usual_characters")
        ),
        word_distance=jensen_shannon_distance(col("word_shares"), col("usual_words")),
    )

    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    weighted_distance = col("word_distance") * col("trust")
    # Sampling noise explains uneven common-word counts but not their complete absence, so allow no noise margin here.
    no_common_words = (array_max("word_counts") == 0) & (
        weighted_distance > rules.max_word_distance
    )
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(
            _exceeds_divergence_limit(
                col("character_distance"),
                rules.max_character_distance,
                "usual_characters",
            ),
            "characters",
        )
        .when(
            no_common_words
            | _exceeds_divergence_limit(
                weighted_distance, rules.max_word_distance, "usual_words"
            ),
            "common_words",
        )
    )
    return distances.withColumns(
        {
            "base_failed": too_short | repetitive,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def _compute_document_metrics(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each row's metrics, ``word_counts`` for its language's common words, and ``weight`` in the references.

    This takes two scans: one for the candidate word shortlists and one for all metrics. A language's texts are only
    materialized and recounted, using their weights, if duplicates displaced the true common words from its shortlist.
    """
    texts = repartition_if_small(documents).select(
        _document_key(documents),
        _language_column(documents),
        text_or_empty().alias("text"),
    )
    texts = texts.select("*", "document.text_hash")
    shortlists = build_shortlists(
        texts.withColumn("weight", lit(1.0)), rules.common_words
    )
    sketch = F.slice(array_distinct(sort_array("windows")), 1, SKETCH_WINDOWS).alias(
        "sketch"
    )
    sketches = materialize(
        _count_candidate_words(texts, shortlists).select(
            *_METRIC_COLUMNS, "text_hash", sketch
        )
    )
    weights = compute_duplicate_weights(sketches)
    weighted = join_lookup(sketches, weights, "text_hash", "document").fillna(
        {"weight": 1.0}
    )
    metrics = materialize(weighted.select(*_METRIC_COLUMNS, "weight"))
    top_words = select_top_words(metrics, shortlists, rules.common_words)
    first_pass = _select_common_word_counts(metrics, top_words, rules)
    retry_langs = top_words.filter("NOT proven")
    if retry_langs.isEmpty():
        return first_pass

    retry_texts = lookup_join(
        texts, retry_langs.select("lang", "proven"), ["lang"], "document"
    ).filter("NOT proven")
    retry_texts = repartition_if_small(
        materialize(
            join_findings(retry_texts, weights, "text_hash").fillna({"weight": 1.0}),
            "zstd",
        )
    )
    shortlists = build_shortlists(retry_texts, rules.common_words)
    retry_metrics = materialize(
        _count_candidate_words(retry_texts, shortlists).select(metrics.columns)
    )
    second_pass = _select_common_word_counts(
        retry_metrics,
        select_top_words(retry_metrics, shortlists, rules.common_words),
        rules,
    )
    return first_pass.filter("proven IS NOT false").union(second_pass)


def _count_candidate_words(texts: DataFrame, shortlists: DataFrame) -> DataFrame:
    hash_bounds = shortlists.select(
        "lang", word_hash_bounds(col("shortlist")).alias("fences")
    )
    return with_word_counts(
        with_text_metrics(lookup_join(texts, hash_bounds, ["lang"], "document"))
    )


def _select_common_word_counts(
    metrics: DataFrame, top_words: DataFrame, rules: QualityRules
) -> DataFrame:
    counts_sql = f"transform(sequence(0, {rules.common_words - 1}), rank -> zeroifnull(word_counts[get(places, rank)]))"
    return lookup_join(metrics, top_words, ["lang"], "document").withColumn(
        "word_counts", expr(counts_sql)
    )


def _language_script_key() -> Column:
    """Return a non-null join key for a (language, script) pair."""
    return xxhash64("lang", "script").alias("writing")


def _build_reference_distributions(
    histograms: DataFrame, rules: QualityRules
) -> DataFrame:
    """Build the reference distributions for each (language, script) key ``writing``.

    ``usual_characters`` is the character distribution, ``usual_words`` the language's word distribution, and ``trust``
    the confidence weight of the latter.

    Character classes use the weighted median frequency, so low-quality documents do not skew the reference. Words use
    the weighted mean: most short texts lack the rarer common words, so their median would be zero.
    """
    weight = ceil(col("weight") * _FULL_WEIGHT)

    def weighted_median(freq: Column) -> Column:
        # Rounding limits the number of distinct values, which bounds the memory used by an exact median.
        return percentile(rint(freq * 1_000) / 1_000, 0.5, weight)

    def weighted_mean(freq: Column) -> Column:
        return F.round(F.sum(freq * weight) / F.sum(when(freq.isNotNull(), weight)), 6)

    def aggregate_distribution(
        column: str, n_bins: int, agg_fn: Callable[[Column], Column]
    ) -> Column:
        averages = array_compact(
            array(*(agg_fn(get(column, i)) for i in range(n_bins + 1)))
        )
        return transform(averages, lambda freq: try_divide(freq, _array_sum(averages)))

    def interpolate(lang_freq: Column, script_freq: Column) -> Column:
        return script_freq + coalesce(
            col("own_part") * (lang_freq - script_freq), lit(0.0)
        )

    total_words = expr("round(sum(n_words * weight))")
    char_distribution = aggregate_distribution(
        "character_shares", len(CHARACTER_CLASSES), weighted_median
    )
    lang_scripts = histograms.groupBy("lang", "script").agg(
        total_words.alias("own_size"), char_distribution.alias("own")
    )
    scripts = histograms.filter(col("script") != NO_SCRIPT).groupBy("script")
    scripts = scripts.agg(
        total_words.alias("size"), char_distribution.alias("of_script")
    )
    scripts = scripts.union(
        scripts.selectExpr(
            str(NO_SCRIPT), "0", "max_by(of_script, struct(size, script))"
        )
    )
    languages = histograms.groupBy("lang").agg(
        total_words.alias("lang_size"),
        aggregate_distribution("word_shares", rules.common_words, weighted_mean).alias(
            "usual_words"
        ),
    )
    size_with_prior = col("lang_size") + rules.prior_words
    lang_weight = when(
        col("script") != NO_SCRIPT, try_divide("own_size", size_with_prior)
    )
    joined = (
        lang_scripts.join(scripts, "script")
        .join(languages, "lang", "left")
        .withColumn("own_part", lang_weight)
    )
    smoothed = when(
        size("of_script") > 0, zip_with("own", "of_script", interpolate)
    ).alias("usual_characters")
    return joined.select(
        _language_script_key(),
        smoothed,
        "usual_words",
        try_divide("lang_size", size_with_prior).alias("trust"),
    )


def _to_distribution(counts_col: str, total_col: str, min_total: int) -> Column:
    """Normalize counts by the total, appending a bin for the remainder. Return null if the total is too small."""
    all_counts = array_append(
        col(counts_col).cast("array<double>"),
        col(total_col) - _array_sum(col(counts_col)),
    )
    return when(
        col(total_col) >= max(min_total, 1),
        transform(all_counts, lambda count: count / col(total_col)),
    )


def _exceeds_divergence_limit(
    distance: Column, limit: float, reference_col: str
) -> Column:
    """Check whether the distance exceeds the limit after allowing for sampling noise.

    A sample of n draws from the reference diverges from it by about (bins - 1) / (8 n ln 2). Each word is one draw.
    """
    sampling_noise = try_divide(
        size(reference_col) - 1, 8 * math.log(2) * col("n_words")
    )
    return distance**2 > limit**2 + sampling_noise


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
