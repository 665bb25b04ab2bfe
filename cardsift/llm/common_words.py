"""Find the most frequent words per language, weighting each group of duplicates roughly as one document.

Duplicates are known only after all texts are measured, but measuring requires the list of words to count. A first scan
therefore builds an oversized shortlist, every shortlisted word is counted in each text, and the top words are selected
by weighted count. Weights can only lower a count, so the selection is provably exact if its last word still outranks
the unweighted count of every word outside the shortlist.

Alphabetic words rank before all others; frequency ties are broken in lexicographic order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
)

from cardsift.llm.frames import join_lookup
from cardsift.llm.text_measures import split_on_whitespace, word_hash
from cardsift.operators.rows import top_n_per_group
from cardsift.operators.skew import lookup_join
from cardsift.sources.scratch import materialize

# Shortlist size as a multiple of the number of requested words.
SHORTLIST_FACTOR = 3
# Longer words have high cardinality and are rarely frequent, so they are first counted in this many hash buckets (pools).
SHORT_WORD_BYTES = 5
LONG_WORD_POOLS = 4_096

# Ascending sort key: the most frequent word has the smallest ``standing``.
_SORT_KEY_SQL = r"struct(word NOT RLIKE r'^[\p{L}\p{M}]+$' AS has_signs, -count AS rarity, word) AS standing"


def compute_duplicate_weights(sketches: DataFrame) -> DataFrame:
    """Materialize a ``weight`` of 1 / group size for each ``text_hash`` that has duplicates within its ``lang``.

    Exact duplicates share their text's weight. The near-duplicate count is the lowest document frequency among the most
    frequent third of the text's ``sketch``, so a few edits do not hide a duplicate and a common line does not create
    one. No pairwise comparison is needed.
    """
    texts = materialize(sketches.groupBy("text_hash", "lang", "sketch").count())
    windows = texts.select("*", explode_outer("sketch").alias("window"))
    fingerprints = windows.selectExpr(
        "text_hash", "count", "xxhash64(lang, coalesce(window, text_hash)) AS mark"
    )
    shared_fingerprints = materialize(
        fingerprints.groupBy("mark")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    per_text = (
        join_lookup(fingerprints, shared_fingerprints, "mark", "text_hash")
        .groupBy("text_hash")
        .agg(
            expr("max(count) AS count"),
            expr("sort_array(collect_list(coalesce(holders, 1)), false) AS holders"),
        )
    )
    weights = per_text.selectExpr(
        "text_hash", "1 / count / holders[size(holders) DIV 3] AS weight"
    )
    return materialize(weights.filter("weight < 1"))


def build_shortlists(texts: DataFrame, top_n: int) -> DataFrame:
    """Materialize one row per ``lang``: a ``shortlist`` sorted by ``word_hash`` and a ``bound`` on all other sort keys.

    Counts are weighted by each text's ``weight``. A pool's count is an upper bound for its words, so a language is
    rescanned only if a long word could be in the ``top_n``. All pools that could reach its shortlist are then expanded
    into per-word counts.
    """
    shortlist_size = SHORTLIST_FACTOR * top_n
    weighted_count = F.round(F.sum("weight"), 3).alias("count")
    exact_word = expr("if(pool IS NULL, word, NULL) AS word")
    pooled_counts = materialize(
        _explode_words(texts).groupBy("lang", "pool", exact_word).agg(weighted_count)
    )

    def rank_top_words(counts: DataFrame) -> DataFrame:
        with_sort_key = counts.selectExpr("lang", "word", "count", _SORT_KEY_SQL)
        return materialize(
            top_n_per_group(
                with_sort_key, ["lang"], ["standing"], shortlist_size + 1, "rank"
            )
        )

    short_words = rank_top_words(pooled_counts.filter("pool IS NULL"))
    cutoff_ranks = {"least_wanted": top_n, "least_listed": shortlist_size}
    cutoff_exprs = (
        expr(f"max(if(rank = {rank}, count, 0)) AS {name}")
        for name, rank in cutoff_ranks.items()
    )
    cutoffs = (
        short_words.filter("NOT standing.has_signs").groupBy("lang").agg(*cutoff_exprs)
    )
    should_expand = expr(
        "count >= least_listed AND max(count) OVER (PARTITION BY lang) >= least_wanted"
    )
    pools = (
        pooled_counts.filter("pool IS NOT NULL")
        .join(cutoffs, "lang", "left")
        .fillna(0)
        .withColumn("is_opened", should_expand)
    )
    words = short_words
    expanded_pools = pools.filter("is_opened").select("lang", "pool")
    if not expanded_pools.isEmpty():
        expanded_pools = materialize(expanded_pools)
        texts_to_rescan = lookup_join(
            texts, expanded_pools.groupBy("lang").count(), ["lang"], "text"
        ).filter("count > 0")
        long_words = (
            _explode_words(texts_to_rescan)
            .join(expanded_pools, ["lang", "pool"], "left_semi")
            .groupBy("lang", "word")
            .agg(weighted_count)
        )
        words = rank_top_words(
            long_words.unionByName(short_words.select(long_words.columns))
        )

    pool_bounds = pools.filter("NOT is_opened").selectExpr(
        "lang", "struct(false, -count, '')", "false"
    )
    entries = words.selectExpr(
        "lang", "standing", f"rank <= {shortlist_size} AS is_listed"
    ).union(pool_bounds)
    shortlist_entry = when(
        col("is_listed"), struct(word_hash(col("standing.word")), "standing.word")
    )
    shortlist = sort_array(collect_list(shortlist_entry))["word"].alias("shortlist")
    return materialize(
        entries.groupBy("lang").agg(
            shortlist, expr("min(if(is_listed, NULL, standing)) AS bound")
        )
    )


def select_top_words(
    text_counts: DataFrame, shortlists: DataFrame, top_n: int
) -> DataFrame:
    """Materialize one row per ``lang``: its top words' shortlist indices (``places``) and whether they are ``proven`` exact.

    Each row of ``text_counts`` has a ``weight`` and the ``word_counts`` for the whole shortlist.
    """
    occurrences = text_counts.select(
        "lang", "weight", posexplode("word_counts").alias("place", "count")
    )
    totals = occurrences.groupBy("lang", "place").agg(
        expr("round(sum(weight * count), 3) AS count")
    )
    words = shortlists.selectExpr(
        "lang", "bound", "posexplode(shortlist) AS (place, word)"
    )
    top_words_expr = expr(
        f"slice(sort_array(collect_list(struct({_SORT_KEY_SQL}, place))), 1, {top_n}) AS chosen"
    )
    top_words = (
        words.join(totals, ["lang", "place"])
        .groupBy("lang", "bound")
        .agg(top_words_expr)
    )
    is_proven = "bound IS NULL OR element_at(chosen, -1).standing < bound AS proven"
    return materialize(
        top_words.selectExpr("lang", "chosen.place AS places", is_proven)
    )


def _explode_words(texts: DataFrame) -> DataFrame:
    words = texts.select(
        "lang", "weight", explode(split_on_whitespace(col("text"))).alias("word")
    )
    pool = when(
        octet_length("word") > SHORT_WORD_BYTES, pmod(F.hash("word"), LONG_WORD_POOLS)
    )
    return words.filter("lang IS NOT NULL AND word != ''").withColumn("pool", pool)
