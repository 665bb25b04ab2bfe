"""Detect benchmark passages in training documents, tolerating a few word substitutions.

Words are lowercased runs of letters and digits; in scripts without spaces, each character is a word. A document
overlaps an item if some alignment matches 13 out of 16 consecutive words. A shorter item must match in the same
fraction of all its words, and a very short one must match exactly.

A spaced seed hashes the words at the ``#`` positions of a mask and skips those at ``-``. For any placement of an
overlap's substitutions, one of the default masks avoids them all, so joining on seeds has no false negatives (Kucherov,
Noé and Roytberg, "Multiseed lossless filtration", 2005). Each hit is then verified against the surrounding words.

The seeds of a small benchmark are broadcast. For a large one, a Bloom filter prefilters the corpus seeds and only those
that pass are shuffled for the join, so the corpus itself is not shuffled. Only DataFrame expressions are used.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    least,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    size,
    transform,
    when,
    xxhash64,
)

from cardsift.llm import bloom
from cardsift.llm.frames import (
    join_findings,
    document_key,
    bind_once,
    repartition_if_small,
    unwrap_rows,
    wrap_rows,
)
from cardsift.operators.rows import with_columns_evaluated_once
from cardsift.operators.skew import lookup_join
from cardsift.sources.scratch import materialize

# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and CJK ideographs.
_UNSPACED_SCRIPT_RANGES = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"
WORD_PATTERN = rf"[a-z[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{N}}]"

# Each benchmark word takes about 600 bytes in the seed table, so this caps the broadcast at about 120 MB.
MAX_BROADCAST_WORDS = 200_000


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Items with fewer than ``whole_below`` words are too short to fit a mask around a mismatch, so they must match
    exactly. Changing any of these three values requires different masks. Every item with at least one word is searched
    for; raise ``min_item_words`` to avoid flagging texts that contain a trivial answer such as "yes".
    """

    masks: tuple[str, ...] = ("##-###", "##-#--##")
    window: int = 16
    substitutions: int = 3
    whole_below: int = 8
    min_item_words: int = 1


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    seeds_per_pass: int = bloom.MAX_KEYS,
) -> DataFrame:
    """Return one row per alignment at which a document overlaps an item of ``benchmark`` (``item_id``, ``text``).

    ``document`` is the ``document_key``. ``first_word`` and ``last_word`` are the zero-based bounds of the verified
    windows, and ``item_start`` is the document position aligned with the item's first word.

    If the benchmark has more than ``broadcast_words`` words, the corpus is scanned once per ``seeds_per_pass`` seeds
    (by default, the seeds of 16 million words). Neither setting affects the result.
    """
    items = benchmark.select("item_id", _word_hashes("text").alias("words")).distinct()
    items = materialize(items.filter(size("words") >= max(rule.min_item_words, 1)))
    item_length = size("words")
    min_mask_length = min(map(len, rule.masks))
    n_words, short_lengths = items.select(
        F.sum(item_length),
        collect_set(when(item_length < min_mask_length, item_length)),
    ).first()
    # An item shorter than every mask is hashed whole as a single seed.
    rule = replace(
        rule, masks=(*rule.masks, *("#" * length for length in sorted(short_lengths)))
    )

    window_length = least(item_length, lit(rule.window))
    max_mismatches = when(item_length < rule.whole_below, 0).otherwise(
        floor(window_length * rule.substitutions / rule.window)
    )
    item_seeds = _generate_seeds(items, rule, whole_below=min_mask_length).select(
        "seed",
        "item_id",
        col("at").alias("item_at"),
        _seed_context(rule).alias("item_context"),
        (window_length - max_mismatches).alias("needed"),
    )
    texts = repartition_if_small(documents).select(
        document_key().alias("document"), _word_hashes("text").alias("words")
    )
    if (n_words or 0) <= broadcast_words:
        hits = with_columns_evaluated_once(
            _generate_seeds(texts, rule).join(broadcast(item_seeds), "seed"),
            context=_seed_context(rule),
        )
    else:
        hits = reduce(
            DataFrame.unionByName,
            _iter_seed_hits(texts, item_seeds, rule, seeds_per_pass),
        )
    return materialize(_verify_hits(hits, rule))


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add or replace the columns ``contaminated``, ``n_items`` (items overlapped) and ``longest_overlap`` (in words).

    Texts are searched in full. Null and empty texts are clean, as are all texts if the benchmark is empty. Rows with
    null or duplicate ids are preserved, and each is evaluated on its own text. Duplicate items count once, and all items
    with a null id count as one.
    """
    return unwrap_rows(
        _add_contamination_flags(documents, benchmark, rule),
        "contaminated",
        "n_items",
        "longest_overlap",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows that ``flag_contamination`` considers clean, with only the input columns."""
    return unwrap_rows(
        _add_contamination_flags(documents, benchmark, rule).filter("NOT contaminated")
    )


def _add_contamination_flags(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    per_item = find_overlaps(documents, benchmark, rule).groupBy("document", "item_id")
    spans = per_item.agg(
        F.max(col("last_word") - col("first_word") + 1).cast("bigint").alias("span")
    )
    overlap_stats = spans.groupBy("document").agg(
        count("*").alias("n_items"), F.max("span").alias("longest_overlap")
    )
    joined = join_findings(
        wrap_rows(documents, document_key().alias("document")),
        materialize(overlap_stats),
    )
    return joined.fillna(0, ["n_items", "longest_overlap"]).withColumn(
        "contaminated", col("n_items") > 0
    )


def _word_hashes(text_col: str) -> Column:
    return transform(
        regexp_extract_all(lower(text_col), lit(WORD_PATTERN), 0),
        lambda word: xxhash64(word),
    )


def _generate_seeds(
    texts: DataFrame, rule: OverlapRule, whole_below: int = 0
) -> DataFrame:
    """Return one row per mask and word position ``at``. Codegen streams these rows without copying ``words``.

    A mask shorter than ``whole_below`` produces a seed only if it covers the entire text.
    """

    def hash_seed(mask: str) -> Column:
        words = (
            get("words", col("at") + offset)
            for offset, symbol in enumerate(mask)
            if symbol == "#"
        )
        mask_fits = col("at") + len(mask) <= size("words")
        if len(mask) < whole_below:
            mask_fits &= size("words") == len(mask)
        return when(mask_fits, xxhash64(lit(rule.masks.index(mask)), *words))

    positions = texts.select("*", posexplode_outer("words").alias("at", "word"))
    return positions.withColumn("seed", explode(array(*map(hash_seed, rule.masks))))


def _max_lookback(rule: OverlapRule) -> int:
    """Return the maximum number of words that can precede a seed in a window containing it."""
    return rule.window - min(map(len, rule.masks))


def _seed_context(rule: OverlapRule) -> Column:
    """Return the words of all windows containing the seed, left-padded with nulls to preserve alignment."""
    lookback = least(col("at"), lit(_max_lookback(rule)))
    padding = array_repeat(lit(None).cast("bigint"), _max_lookback(rule) - lookback)
    return concat(
        padding, F.slice("words", col("at") - lookback + 1, lookback + rule.window)
    )


def _iter_seed_hits(
    texts: DataFrame, item_seeds: DataFrame, rule: OverlapRule, seeds_per_pass: int
) -> Iterator[DataFrame]:
    """Yield the seed hits of each pass over the corpus. Seeds shared by many documents are salted to avoid join skew."""
    item_seeds = materialize(item_seeds.dropna(subset="seed"))
    n_passes = max(math.ceil(item_seeds.count() / seeds_per_pass), 1)
    for pass_index in range(n_passes):
        in_pass = pmod("seed", lit(n_passes)) == pass_index
        pass_seeds = item_seeds.filter(in_pass)
        probed = bloom.BlockedBloomFilter.build(pass_seeds, "seed").probe(
            _generate_seeds(texts, rule).filter(in_pass), "seed"
        )
        candidates = with_columns_evaluated_once(
            probed.filter("maybe"), context=_seed_context(rule)
        )
        candidates = materialize(candidates.select("seed", "document", "at", "context"))
        yield lookup_join(candidates, pass_seeds, ["seed"], "document").filter(
            "item_at IS NOT NULL"
        )


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Verify each hit against its context and return one overlap row per alignment."""

    def find_window_bounds(match_positions: Column) -> Column:
        """Return the first and last matching position of every window with enough matches."""
        bounds = transform(
            match_positions,
            lambda first, index: array(
                first, get(match_positions, index + col("needed") - 1)
            ),
        )
        return flatten(F.filter(bounds, lambda pair: pair[1] - pair[0] < rule.window))

    context_start = col("at") - _max_lookback(rule)
    match_positions = transform(
        "context",
        lambda word, index: when(
            word == get("item_context", index), context_start + index
        ),
    )
    hits = with_columns_evaluated_once(
        hits, ends=bind_once(array_compact(match_positions), find_window_bounds)
    ).filter(size("ends") > 0)
    span_exprs = (
        "at - item_at AS item_start",
        "array_min(ends) AS first_word",
        "array_max(ends) AS last_word",
    )
    alignments = hits.selectExpr("document", "item_id", *span_exprs).groupBy(
        "document", "item_id", "item_start"
    )
    return alignments.agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")
    )
