"""Tests for HTML outline parsing and the site style tree, using synthetic sites and pages."""

import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, regexp_replace

from cardsift.llm import site_style
from cardsift.llm.html_outline import FURNITURE, OutlineParser
from cardsift.llm.site_style import extract_main_text
from cardsift.operators.rows import create_small_df
from tests.llm.corpus import prose


def line(seed: int, n_words: int = 40) -> str:
    return " ".join(prose(seed, n_words).split())


def pages(spark, rows):
    return create_small_df(spark, rows, "page_id bigint, url string, html string")


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a\n <b>b</b>c &amp;lt; &#233;<p>1 < 2<br>d</P></i></div>",
            ["a bc &lt; é", "1 < 2", "d"],
        ),
        (
            '<title>t</title><script>x="</p><!--"</script><!-- <p>c --><p title="a>b">kept<style>p{}',
            ["kept"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><svg/>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
        (
            '<nav>n</nav><div class="has-sidebar">a<div id=cookieBar>c</div><p hidden>h</div><form>f</form>',
            ["a"],
        ),
        (
            "<form><p>x<article><header><h1>t</h1></header>a<article>reply</article><footer>f</article>",
            ["x", "t", "a"],
        ),
        (
            "<header><h1>site</h1></header><aside><article>teaser</article></aside><p>x<main>a</main>",
            ["x", "a"],
        ),
        ("<div>" * 5_000 + "deep&#" + "9" * 5_000 + "</p>" * 5_000, ["deep\ufffd"]),
    ],
    ids=["inline", "unseen", "implied ends", "named", "article", "main", "deep"],
)
def test_parser_extracts_non_boilerplate_blocks(page, blocks):
    outline = OutlineParser().parse(page, "site")
    assert [
        text for node, text, *_ in outline.blocks if outline.roles[node] != FURNITURE
    ] == blocks


@given(
    st.lists(
        st.sampled_from(
            "< > </ p div article a main h1 script <!-- --> = ' \" &# ; x é".split()
            + [" "]
        )
    )
)
def test_malformed_html_parses_to_valid_tree(fragments):
    outline = OutlineParser().parse("".join(fragments), "")
    assert all(parent < max(node, 1) for node, parent in enumerate(outline.parents))


@pytest.mark.usefixtures("as_if_huge")
def test_removes_site_boilerplate_without_semantic_markup(spark):
    def build_page(page_id: int) -> str:
        article = f"<h2>{line(page_id, 5)}</h2><p>{line(100 + page_id)}<p>{line(page_id % 2 * (200 + page_id))}"
        return f"<div>{line(-1)}</div><div>{article}</div><div><p>{line(-2)}</p><h6>Visit {page_id}</h6></div>"

    rows = [
        (page_id, f"http://a.example/{page_id}", build_page(page_id))
        for page_id in range(30)
    ]
    rows += [
        (30, "http://B.example/", build_page(30)),
        *[(31, "http://b.example/copy", build_page(30))] * 20,
    ]
    texts = dict(
        extract_main_text(pages(spark, rows), trust_markup=False)
        .select("page_id", "text")
        .collect()
    )

    for page_id in range(30):
        assert (
            texts[page_id]
            == f"{line(page_id, 5)}\n{line(100 + page_id)}\n{line(page_id % 2 * (200 + page_id))}"
        )
    assert (
        texts[30] == texts[31]
        and texts[30].startswith(line(-1))
        and texts[30].endswith("Visit 30")
    )


def test_detects_untagged_article_by_title_or_length(spark):
    advert = f"<div class=a1>{line(1, 8)}</div>"
    reply = f"<div class=b2><p>{line(2, 60)}</div>"
    body = f"<div><p>{line(3, 90)}<ul><li>short</ul></div>"
    rows = [
        (1, "http://a.example", f"{advert}<div><h1>Title</h1>{body}</div>{reply}"),
        (2, None, advert + body),
    ]
    result_df = extract_main_text(pages(spark, rows)).select("page_id", "text")
    assert dict(result_df.collect()) == {
        1: f"Title\n{line(3, 90)}\nshort",
        2: f"{line(3, 90)}\nshort",
    }


def test_removes_static_notice_inside_articles_and_dynamic_ads_outside(spark):
    def build_page(page_id: int) -> str:
        article = f"<article><p>{line(page_id)}</p><div class=x>Support our work</div></article>"
        return f"<div>{line(100 + page_id, 90)}</div>{article}<ol class=comments><li>{line(200 + page_id, 90)}</ol>"

    result_df = extract_main_text(
        pages(spark, [(i, "http://a.example", build_page(i)) for i in range(30)])
    )
    assert dict(result_df.select("page_id", "text").collect()) == {
        i: line(i) for i in range(30)
    }


def test_keeps_content_outside_teaser_article_and_removes_site_boilerplate(spark):
    def build_page(page_id: int) -> str:
        return f"<div>{line(-1)}</div><div><p>{line(page_id, 200)}</div><article>{line(100 + page_id, 8)}</article>"

    rows = [(page_id, "http://a.example", build_page(page_id)) for page_id in range(10)]
    rows.append(
        (
            10,
            "http://b.example",
            "<main><h1>T</h1><p>story</p><article>teaser</article></main>",
        )
    )
    rows.append(
        (
            11,
            "http://c.example",
            "<h1>T</h1><p>story</p><div><article>teaser</article></div>",
        )
    )
    assert dict(
        extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    ) == {
        **{
            page_id: f"{line(page_id, 200)}\n{line(100 + page_id, 8)}"
            for page_id in range(10)
        },
        **dict.fromkeys([10, 11], "T\nstory\nteaser"),
    }


def test_keeps_long_unique_text_despite_boilerplate_like_markup(spark):
    story = line(1)
    extra_text = line(2)
    menu = "<nav><a href=/>Home</a></nav>"
    expected = {
        f'{menu}<div class="post tag-social-media"><h2>T</h2><p>{story}</div>': f"T\n{story}",
        f'{menu}<article class="post category-cookies"><h2>T</h2><p>{story}</article>': f"T\n{story}",
        f"<form>{menu}<div><h2>T</h2><p>{story}</div><div class=comments>{extra_text}</div></form>": f"T\n{story}",
        f'<article><p>{story}<section id="social-impact"><p>{extra_text}</section></article>': f"{story}\n{extra_text}",
        f'<article><h2 id="related-work">T</h2><p>{story}<div class=share-this>Share</div></article>': f"T\n{story}",
        f"<main><header><h1>T</h1></header><p>{story}</main>": f"T\n{story}",
        f"<article></article><footer>{story}</footer>": "",
    }
    rows = [
        (page_id, f"http://{page_id}.example", page)
        for page_id, page in enumerate(expected)
    ]
    assert [
        row.text for row in sorted(extract_main_text(pages(spark, rows)).collect())
    ] == list(expected.values())


def test_keeps_repeated_subheadings_and_removes_repeated_footer_at_any_position(spark):
    rows, expected = [], {}
    for i in range(40):
        parts = [line(i, 4), "Ingredients", line(100 + i, 9), "Method", line(200 + i)]
        recipe = "<h1>{}</h1><h2>{}</h2><ul><li>{}</ul><h2>{}</h2><p>{}</p>".format(
            *parts
        )
        rows += [(i, "http://a.example", f"<article>{recipe}</article>")]
        rows += [
            (100 + i, "http://b.example", f"<h2>Our motto</h2><div>{recipe}</div>")
        ]
        paragraphs = [line(1_000 * i + position) for position in range(4 + i % 9)]
        rows += [
            (
                200 + i,
                "http://c.example",
                "".join(f"<div>{text}</div>" for text in [*paragraphs, line(-99)]),
            )
        ]
        expected |= {
            i: "\n".join(parts),
            100 + i: "\n".join(parts),
            200 + i: "\n".join(paragraphs),
        }
    assert (
        dict(extract_main_text(pages(spark, rows)).select("page_id", "text").collect())
        == expected
    )


def test_style_tree_entropies_match_reference_implementation(spark):
    site = [
        f"<div>{line(n % 3, 5)}</div><div><p>{line(n)}{'<ul><li>x</ul>' * (n % 4 == 0)}</div>"
        for n in range(12)
    ]
    styles = defaultdict(Counter)
    texts = defaultdict(Counter)
    for outline in (OutlineParser().parse(page, "") for page in site):
        for path, style in zip(outline.paths, outline.styles, strict=True):
            styles[path][style] += 1
        for node, text, *_ in outline.blocks:
            texts[outline.paths[node]][text] += 1

    outlines_df = pages(spark, [(0, "", page) for page in site * 2]).select(
        site_style._parse_outline("html", "url").alias("o")
    )
    tree = site_style.build_style_tree(
        site_style.deduplicate_pages(outlines_df.select("o.*"))
    ).collect()
    assert {node.path for node in tree} == set(styles)
    for node in tree:
        total, chars = styles[node.path].total(), {
            text: len(text) * n for text, n in texts[node.path].items()
        }
        weighted_entropy = sum(
            size * math.log(texts[node.path][text], total)
            for text, size in chars.items()
        )
        style_entropy = -sum(
            n / total * math.log(n / total, total) for n in styles[node.path].values()
        )
        assert (node.style_entropy, node.text_entropy) == pytest.approx(
            (style_entropy, weighted_entropy / (sum(chars.values()) or 1))
        )


def test_preserves_rows_and_columns_for_edge_case_pages(spark):
    long_text = "\n".join([line(1, 50_000), *map(str, range(100_000))])
    long_page = (3, "http://a.example", "<p>" + long_text.replace("\n", "<p>"))
    rows = [(1, None, None), (2, "", ""), (None, None, "<p>😀 é"), long_page, long_page]
    result_df = extract_main_text(
        pages(spark, rows).selectExpr("*", "1 AS layout", "2 AS Text")
    )
    assert result_df.columns == ["page_id", "url", "layout", "text", "n_chars"]
    actual = sorted((row.n_chars, row.text) for row in result_df.collect())
    assert actual == [(0, ""), (0, ""), (3, "😀 é"), *[(len(long_text), long_text)] * 2]
    assert extract_main_text(pages(spark, [])).collect() == []


def test_style_tree_alone_matches_markup_based_extraction_on_sample_pages(
    spark, samples
):
    sample_df = spark.read.parquet(f"{samples}/sf0.1/pages.parquet")
    expected, actual = (
        set(extract_main_text(sample_df, trust_markup=trust).collect())
        for trust in (True, False)
    )
    assert len(expected & actual) >= 0.98 * len(expected)


def test_footer_removal_relies_on_site_repetition_without_semantic_tags(spark, samples):
    sample_df = generic_df = spark.read.parquet(f"{samples}/sf0.1/pages.parquet")
    for tags, replacement in {
        "nav|article|footer|div": "<$1div>",
        "h1": "<$1p>",
        "a": "",
    }.items():
        generic_df = generic_df.withColumn(
            "html", regexp_replace("html", rf"<(/?)(?:{tags})\b[^>]*>", replacement)
        )
    assert set(extract_main_text(generic_df).collect()) == set(
        extract_main_text(sample_df).collect()
    )

    single_page_sites_df = generic_df.withColumn(
        "url", format_string("http://%d.example/", "page_id")
    )
    assert (
        extract_main_text(single_page_sites_df)
        .filter(col("text").contains("©"))
        .count()
        > 100
    )
