"""Detect license notices in documents and classify them by family.

A paragraph is a line of text, merged with the following lines as long as a template bigram spans the line break. It is
a notice if the classifier predicts a known family with high enough probability and it also matches one of that family's
templates. A paragraph that matches several families is also classified once per family, with the other families' words
masked. The model is a broadcast table of n-gram weights, so the scan uses only DataFrame expressions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exp,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cardsift.functions.literals import literal_array, sql_text
from cardsift.llm.frames import (
    join_findings,
    document_key,
    bind_once,
    repartition_if_small,
    unwrap_rows,
    wrap_rows,
)
from cardsift.llm.license_model import (
    EXCERPT_WORDS,
    UNKNOWN,
    WORD_PATTERN,
    LicenseModel,
    Templates,
    train_license_model,
    build_vocabulary,
    word_pairs,
    tokenize_words,
)
from cardsift.llm.license_templates import RESTRICTIONS, TEMPLATES
from cardsift.operators.rows import (
    with_columns_evaluated_once,
    create_literal_df,
    sample_by_hash,
)
from cardsift.sources.scratch import materialize

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.75

_MIN_EXCERPT_BIGRAMS = math.ceil(MIN_SIMILARITY * (EXCERPT_WORDS - 1))


def fit_license_model(
    documents: DataFrame, templates: Templates = TEMPLATES, sample_rows: int = 500
) -> LicenseModel:
    """Train on the templates plus one background paragraph from each of up to ``sample_rows`` documents."""
    lines = split("text", "\n")
    middle_line = lower(lines[floor(size(lines) / 2)]).alias("line")
    sample = _with_words(
        sample_by_hash(documents.select("text"), sample_rows, "text")
        .dropna()
        .select(middle_line)
    )
    vocab_ngrams = array_intersect(
        concat("words", "pairs"),
        split(lit("|".join(build_vocabulary(templates))), r"\|"),
    )
    background = _with_bigrams(sample.filter(~_template_prefilter(templates))).select(
        vocab_ngrams
    )
    return train_license_model(
        templates, sorted(ngrams for (ngrams,) in background.collect())
    )


def classify_paragraphs(
    documents: DataFrame, model: LicenseModel, everything: bool = False
) -> DataFrame:
    """Return one row per ``document`` (document key), ``paragraph`` (zero-based first line) and predicted family.

    ``family`` is the most probable class for a variant of the paragraph, with its ``probability``. ``similarity`` is
    the fraction of the bigrams in that family's closest template that the paragraph contains, or vice versa for an
    excerpt of a long template; it is 0 if the paragraph contains one of the family's ``RESTRICTIONS``. Unless
    ``everything`` is set, paragraphs that cannot be ``confirmed`` by any template are filtered out.
    """
    keyed_docs = repartition_if_small(documents).select(
        document_key().alias("document"), "text"
    )
    paragraphs = _split_paragraphs(keyed_docs, model.templates)
    if not everything:
        paragraphs = paragraphs.filter(_template_prefilter(model.templates))
    variants = _expand_by_family(
        _with_excerpts(paragraphs, model.templates), model.templates
    )
    ngrams = _with_bigrams(
        with_columns_evaluated_once(variants.distinct(), reading=xxhash64("words"))
    ).select(
        "document",
        "paragraph",
        "reading",
        "ruled_out",
        size("pairs").alias("n_pairs"),
        explode(array_union("words", "pairs")).alias("gram"),
    )

    templates = _template_bigrams(model.templates)
    weight_rows = (
        (
            ngram,
            weights,
            [index for index, (_, bigrams) in enumerate(templates) if ngram in bigrams],
        )
        for ngram, weights in model.weights.items()
    )
    weights_df = create_literal_df(
        documents.sparkSession,
        weight_rows,
        "gram string, weights array<double>, templates array<int>",
    )
    logits = (
        coalesce(F.sum(col("weights")[index]), lit(0.0)) + bias
        for index, bias in enumerate(model.biases)
    )
    logits_df = (
        ngrams.join(broadcast(weights_df), "gram", "left")
        .groupBy("document", "paragraph", "reading", "ruled_out", "n_pairs")
        .agg(
            array(*logits).alias("logits"),
            flatten(collect_list("templates")).alias("shared"),
        )
    )

    max_logit = array_max("logits")
    predictions = with_columns_evaluated_once(
        logits_df,
        family=lit(model.classes)[array_position("logits", max_logit) - 1],
        probability=F.round(
            1
            / aggregate(
                "logits", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
            ),
            6,
        ),
    )
    template_sizes = literal_array(
        ((family, len(bigrams)) for family, bigrams in templates),
        "family string, size int",
    )
    max_similarity = when(
        ~array_contains("ruled_out", col("family")),
        array_max(transform(template_sizes, _similarity)),
    )
    similarity = coalesce(max_similarity, lit(0.0))
    scored = predictions.select(
        "document", "paragraph", "family", "probability", similarity.alias("similarity")
    )
    confirmed = expr(
        f"probability >= {MIN_PROBABILITY} AND similarity >= {MIN_SIMILARITY}"
    ).alias("confirmed")
    best_prediction = F.max(struct(confirmed, "probability", "similarity")).alias(
        "surest"
    )
    findings = scored.groupBy("document", "paragraph", "family").agg(best_prediction)
    return findings.select(
        "*", "surest.probability", "surest.similarity", "surest.confirmed"
    ).drop("surest")


def scan_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Add ``license``, ``probability``, ``families`` and ``n_notices``, replacing existing columns with those names.

    ``license`` is the family of the most probable notice, with ties going to the earliest. A named license takes
    precedence over a proprietary rights reservation, which many licenses also include. ``families`` is a sorted,
    comma-separated list of all detected families. Documents without a notice, including null or empty texts, get
    ``unknown`` and a null probability. Texts are not truncated. Rows with null or duplicate ids are preserved and
    classified by their own text, and empty input produces empty output.
    """
    notices = classify_paragraphs(documents, model).filter("confirmed")
    doc_licenses = notices.groupBy("document").agg(
        expr(
            "max_by(family, struct(family != 'proprietary', probability, -paragraph, family)) AS license"
        ),
        F.max("probability").alias("probability"),
        array_join(sort_array(collect_set("family")), ",").alias("families"),
        count("*").alias("n_notices"),
    )
    joined = join_findings(
        wrap_rows(documents, document_key().alias("document")),
        materialize(doc_licenses),
    )
    joined = joined.fillna({"license": UNKNOWN, "families": "", "n_notices": 0})
    return unwrap_rows(joined, "license", "probability", "families", "n_notices")


def _template_bigrams(templates: Templates) -> list[tuple[str, set[str]]]:
    return [
        (family, word_pairs(tokenize_words(text)))
        for family, texts in templates.items()
        for text in texts
    ]


def _to_sql_list(values: set[str]) -> str:
    return ", ".join(map(sql_text, sorted(values))) or "NULL"


def _split_paragraphs(keyed_docs: DataFrame, templates: Templates) -> DataFrame:
    """Return one row per ``paragraph``, with its tokens both flattened (``words``) and grouped by line (``lines``)."""
    bigrams_sql = _to_sql_list(
        {bigram for _, bigrams in _template_bigrams(templates) for bigram in bigrams}
    )
    lines = transform(
        split(lower("text"), "\n"),
        lambda line: regexp_extract_all(line, lit(WORD_PATTERN), 0),
    )
    boundary_bigram = (
        "try_element_at(get(lines, at - 1), -1) || ' ' || get(lines[at], 0)"
    )
    starts = expr(
        f"filter(sequence(0, size(lines) - 1), at -> NOT coalesce({boundary_bigram} IN ({bigrams_sql}), false))"
    )
    tokenized = with_columns_evaluated_once(
        keyed_docs.dropna(subset="text"), lines=lines
    ).drop("text")
    paragraphs = with_columns_evaluated_once(tokenized, starts=starts).selectExpr(
        "document",
        """inline(transform(starts, (at, index) -> struct(
               at AS paragraph, slice(lines, at + 1, coalesce(get(starts, index + 1), size(lines)) - at) AS lines)))""",
    )
    return paragraphs.withColumn("words", flatten("lines"))


def _with_excerpts(paragraphs: DataFrame, templates: Templates) -> DataFrame:
    """Add a row for each line that may be an excerpt of a long template, since adjacent lines would lower its score."""
    long_template_bigrams = {
        bigram
        for _, bigrams in _template_bigrams(templates)
        if len(bigrams) >= EXCERPT_WORDS
        for bigram in bigrams
    }
    overlap_count = f"size(filter(line, (word, at) -> word || ' ' || get(line, at + 1) IN ({_to_sql_list(long_template_bigrams)})))"
    excerpts = f"filter(lines, line -> size(lines) > 1 AND {overlap_count} >= {_MIN_EXCERPT_BIGRAMS})"
    return paragraphs.selectExpr(
        "document", "paragraph", f"explode(concat(array(words), {excerpts})) AS words"
    )


def _expand_by_family(paragraphs: DataFrame, templates: Templates) -> DataFrame:
    """Add a row for each family with a matching template, masking the ``words`` matched only by other families.

    A match that overlaps a better or longer one, such as CC BY within CC BY-SA, is not a separate notice. ``ruled_out``
    lists the families excluded by a ``RESTRICTIONS`` term anywhere in the unmasked paragraph.
    """
    template_rows = (
        (family, sorted(bigrams)) for family, bigrams in _template_bigrams(templates)
    )
    template_array = literal_array(template_rows, "family string, pairs array<string>")

    def match_template(template: Column) -> Column:
        overlap = array_intersect(template["pairs"], "pairs")
        denominator = least(
            size(template["pairs"]), greatest(size("pairs"), lit(EXCERPT_WORDS - 1))
        )
        similarity = try_divide(size(overlap), denominator)
        return struct(
            template["family"].alias("family"),
            overlap.alias("found"),
            similarity.alias("share"),
        )

    def matched_words_sql(condition: str) -> str:
        return f"split(array_join(flatten(filter(notices, other -> {condition}).found), ' '), ' ')"

    excluded_families = (
        when(arrays_overlap(concat("words", "pairs"), lit(list(terms))), family)
        for family, terms in RESTRICTIONS.items()
    )
    derived_columns = {
        "ruled_out": array_compact(array(*excluded_families)),
        "matches": F.filter(
            transform(template_array, match_template),
            lambda match: match["share"] >= MIN_SIMILARITY,
        ),
        "notices": expr(
            """filter(matches, one -> NOT exists(matches, other -> other.family != one.family AND (
            other.share > one.share AND 3 * size(array_intersect(one.found, other.found)) >= size(one.found)
            OR other.share = one.share AND size(other.found) > size(one.found)
                AND size(array_except(one.found, other.found)) = 0)))"""
        ),
        "blanks": expr(
            f"""transform(array_distinct(notices.family), own -> array_except(
            {matched_words_sql("other.family != own")}, {matched_words_sql("other.family = own")}))"""
        ),
    }
    df = _with_bigrams(paragraphs)
    for name, column in derived_columns.items():
        df = with_columns_evaluated_once(df, **{name: column})
    masked_words = "transform(blanks, blank -> transform(words, word -> if(array_contains(blank, word), '', word)))"
    return df.selectExpr(
        "document",
        "paragraph",
        "ruled_out",
        f"explode(concat(array(words), {masked_words})) AS words",
    )


def _with_words(paragraphs: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        paragraphs, words=regexp_extract_all("line", lit(WORD_PATTERN), 0)
    )


def _with_bigrams(paragraphs: DataFrame) -> DataFrame:
    bigrams_sql = "transform(words, (word, at) -> word || ' ' || get(words, at + 1))"
    return with_columns_evaluated_once(
        paragraphs, pairs=array_distinct(array_compact(expr(bigrams_sql)))
    )


def _template_prefilter(templates: Templates) -> Column:
    """Build a filter requiring at least one bigram of a short template, or enough bigrams for most of an excerpt."""
    bigram_sets = [
        word_pairs(tokenize_words(text))
        for texts in templates.values()
        for text in texts
    ]
    short_template_bigrams = {
        bigram
        for bigrams in bigram_sets
        if len(bigrams) < EXCERPT_WORDS - 1
        for bigram in bigrams
    }
    all_bigrams = set().union(*bigram_sets)
    first_words = _to_sql_list({bigram.split()[0] for bigram in all_bigrams})
    candidates_sql = f"transform(words, (word, at) -> if(word IN ({first_words}), word || ' ' || get(words, at + 1), NULL))"
    short_template_array = expr(f"array({_to_sql_list(short_template_bigrams)})")
    matched_bigrams = expr(
        f"filter({candidates_sql}, pair -> pair IN ({_to_sql_list(all_bigrams)}))"
    )
    return bind_once(
        matched_bigrams,
        lambda matched: (size(matched) >= _MIN_EXCERPT_BIGRAMS)
        | arrays_overlap(matched, short_template_array),
    )


def _similarity(template: Column, number: Column) -> Column:
    overlap_count = size(
        F.filter("shared", lambda template_index: template_index == number)
    )
    denominator = least(template["size"], greatest("n_pairs", lit(EXCERPT_WORDS - 1)))
    return when(
        template["family"] == col("family"), try_divide(overlap_count, denominator)
    )
