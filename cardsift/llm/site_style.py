"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, KDD 2003).

The DOM outlines of a host's pages are merged into one tree, stored as a table with one row per node. Content repeated
across a site is treated as template:

- A node's content importance is one minus the entropy of its text blocks' distribution across pages.
- Its presentation importance is the entropy of its styles (sequences of child nodes) across pages.

Both scores are combined bottom-up, and low-importance branches are pruned from each page. Entropy cannot detect ads and
comments, which differ on every page, or anything on a single-page host. Link text is therefore also considered
unimportant, as is anything the markup labels as boilerplate, unless enough unique, unlinked text outweighs the label.
Article markup is only a prior: the content around it is still scored.

The tree is built with aggregations and pruned once per page layout, so no task ever holds a whole host.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    inline,
    length,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardsift.llm.frames import (
    small_batches,
    repartition_if_small,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from cardsift.llm.html_outline import ARTICLE, FURNITURE, UNNAMED, OutlineParser
from cardsift.llm.pruning import PRIOR_PSEUDO_PAGES, StyleNode, prune
from cardsift.llm.urls import extract_host
from cardsift.operators.rows import with_columns_evaluated_once
from cardsift.operators.skew import lookup_join
from cardsift.sources.scratch import materialize

_OUTLINE_SCHEMA = (
    "paths array<bigint>, parents array<int>, roles array<int>, callings array<int>, headings array<int>, "
    "styles array<bigint>, "
    "blocks array<struct<node: int, text: string, link_chars: int, is_repeat: boolean, element: bigint>>"
)


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.25, trust_markup: bool = True
) -> DataFrame:
    """Replace ``html`` with ``text`` (the retained blocks in page order, one per line) and ``n_chars``.

    Pages are not truncated, and a null or empty page yields empty text. Pages whose ``url`` has no host are treated as
    one site. Duplicate articles count once in their site's tree, so duplicate rows are preserved without affecting the
    result. Other columns pass through, unless they share a name with an output column. Empty input returns no rows.
    """
    parsed = wrap_rows(
        repartition_if_small(pages),
        _parse_outline(text_or_empty("html"), extract_host("url")).alias("outline"),
    )
    parsed = parsed.select(col("row").dropFields("html").alias("row"), "outline.*")
    if not trust_markup:
        parsed = parsed.withColumn("roles", array_repeat(lit(UNNAMED), size("roles")))
    with small_batches(pages.sparkSession):
        outlines = materialize(
            parsed.withColumn("layout", xxhash64("paths", "roles", "callings")), "zstd"
        )

    node_columns = ("paths", "parents", "roles", "callings", "headings")
    exploded_nodes = posexplode(arrays_zip(*node_columns)).alias("node", "described")
    nodes = (
        outlines.select("layout", *node_columns)
        .distinct()
        .select("layout", exploded_nodes)
        .select("*", "described.*")
    )
    nodes = nodes.drop("described").withColumnsRenamed(
        {name: name.removesuffix("s") for name in node_columns}
    )
    unique_pages = materialize(deduplicate_pages(outlines), "zstd")
    node_stats = lookup_join(
        nodes, materialize(build_style_tree(unique_pages)), ["path"], "layout"
    )
    node_struct = struct(*node_stats.drop("layout", "path").columns)
    site = min_by("path", "node").alias("site")
    trees = node_stats.groupBy("layout").agg(
        sort_array(collect_list(node_struct)).alias("nodes"), site
    )
    keep_masks = trees.select(
        "layout", "site", _prune_nodes("nodes", min_importance).alias("stays")
    )
    templates = materialize(_detect_templates(unique_pages, min_importance))
    roots = nodes.where("node = 0")
    layout_filters = materialize(
        lookup_join(
            keep_masks, templates, ["site"], "layout", roots.selectExpr("path AS site")
        )
    )

    main_blocks = F.filter("blocks", lambda block: col("stays")[block["node"]])
    filtered = with_columns_evaluated_once(
        lookup_join(outlines, layout_filters, ["layout"], "row.url"), main=main_blocks
    )
    non_template_blocks = expr(
        "filter(main, block -> array_contains(template, block.element) IS NOT true)"
    )
    filtered = with_columns_evaluated_once(filtered, own=non_template_blocks)
    # Fall back to all main blocks if none remain: on a site of near duplicates, even the article looks like template.
    texts = filtered.withColumn(
        "text", array_join(expr("if(size(own) > 0, own, main).text"), "\n")
    )
    return unwrap_rows(
        texts.withColumn("n_chars", length("text").cast("bigint")), "text", "n_chars"
    )


def deduplicate_pages(outlines: DataFrame) -> DataFrame:
    """Return one row per site and distinct article, with ``paths``, ``styles``, ``elements`` and hashed ``blocks``."""

    def summarize_block(block: Column) -> Column:
        return struct(
            col("paths")[block["node"]].alias("path"),
            xxhash64(block["text"]).alias("wording"),
            length(block["text"]).alias("chars"),
            block["link_chars"].alias("link_chars"),
        )

    # If the markup declares no article, blocks labeled as boilerplate may be the main content.
    is_candidate_sql = f"roles[block.node] != {FURNITURE} OR NOT is_declared"
    article_hash = expr(
        f"xxhash64(paths[0], filter(blocks, block -> {is_candidate_sql}))"
    )
    distinct_blocks = F.filter("blocks", lambda block: ~block["is_repeat"])
    elements = array_remove(array_distinct("blocks.element"), 0).alias("elements")
    page = struct(
        "paths",
        "styles",
        elements,
        transform(distinct_blocks, summarize_block).alias("blocks"),
    )
    by_article = with_columns_evaluated_once(
        outlines, is_declared=array_contains("roles", ARTICLE)
    ).groupBy(article_hash)
    return by_article.agg(F.min(page).alias("page")).select("page.*")


def build_style_tree(unique_pages: DataFrame) -> DataFrame:
    """Compute ``pages``, ``n_styles``, both entropies, ``chars`` per page and the ``linked`` ratio for each ``path``.

    Entropies use the page count as the log base, so they lie between 0 and 1.
    """
    styles = unique_pages.selectExpr(
        "inline(arrays_zip(paths, styles)) AS (path, style)"
    ).groupBy("path", "style")
    presentation = (
        styles.count()
        .groupBy("path")
        .agg(
            F.sum("count").alias("pages"),
            count("*").alias("n_styles"),
            expr("sum(count * ln(count)) AS style_mass"),
        )
    )
    blocks_by_text = unique_pages.select(inline("blocks")).groupBy("path", "wording")
    char_sums = (F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"))
    content = blocks_by_text.agg(count("*").alias("count"), *char_sums).groupBy("path")
    content = content.agg(*char_sums, expr("sum(chars * ln(count)) AS text_mass"))
    return presentation.join(content, "path", "left").selectExpr(
        "path",
        "pages",
        "n_styles",
        "round(coalesce(1 - try_divide(style_mass, pages * ln(pages)), 1), 9) AS style_entropy",
        "round(coalesce(try_divide(text_mass, chars * ln(pages)), 0), 9) AS text_entropy",
        "coalesce(chars / pages, 0) AS chars",
        "coalesce(link_chars / chars, 0) AS linked",
    )


def _detect_templates(unique_pages: DataFrame, min_importance: float) -> DataFrame:
    """Return each ``site``'s ``template``: the text hashes of elements that are unimportant based on entropy alone.

    The list is short, since each such element appears on most pages of a small site or very many pages of a large one.
    """
    site_elements = unique_pages.selectExpr("paths[0] AS site", "elements")
    page_counts = materialize(
        site_elements.groupBy("site").agg(expr("count(1) AS pages"))
    )
    element_counts = (
        site_elements.selectExpr("site", "explode(elements) AS element")
        .groupBy("site", "element")
        .count()
    )
    importance_sql = f"1 - (pages - 1) / (pages - 1 + {PRIOR_PSEUDO_PAGES[ARTICLE]}) * log(pages, count)"
    repeated_elements = lookup_join(
        element_counts.where("count > 1"),
        page_counts,
        ["site"],
        "element",
        site_elements,
    )
    template_elements = repeated_elements.where(expr(importance_sql) < min_importance)
    return template_elements.groupBy("site").agg(
        collect_list("element").alias("template")
    )


def _parse_outline(page: Column, site: Column) -> Column:
    schema = StructType.fromDDL(_OUTLINE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def parse(pages: pa.Array, sites: pa.Array) -> pa.Array:
        parser = OutlineParser()
        return pa.array(
            [
                parser.parse(page.as_py(), site.as_py())
                for page, site in zip(pages, sites)
            ],
            arrow_type,
        )

    return parse(page, site)


def _prune_nodes(nodes_col: str, min_importance: float) -> Column:
    @arrow_udf("array<boolean>")
    def prune_layouts(layouts: pa.Array) -> pa.Array:
        trees = ([StyleNode(**node) for node in layout.as_py()] for layout in layouts)
        return pa.array(
            [prune(tree, min_importance) for tree in trees], pa.list_(pa.bool_())
        )

    return prune_layouts(nodes_col)
