"""All pages in this file are synthetic and share no text with the labelled training data."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.functions import vector_to_array

from tillcast.llm import queries
from tillcast.llm.example_pages import generate_example_pages
from tillcast.llm.html_blocks import extract_blocks
from tillcast.llm.main_text import (
    FEATURES,
    extract_main_text,
    fit_block_tree,
    build_labelled_blocks,
    tree_to_sql,
)

TITLE = "Comet seen from the lighthouse"
FIRST_PARAGRAPH = "The keeper noticed a smudge low in the west on Friday, and by the weekend its tail covered a hand's breadth."
LAST_PARAGRAPH = "Astronomers expect it to fade within a month, and it will not return for another six thousand years or so."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<p>It was <a href='/c'>quite</a> green.</p><h2>Later</h2><p>{LAST_PARAGRAPH}</p>"
ARTICLE_TEXT = "\n\n".join(
    [TITLE, FIRST_PARAGRAPH, "It was quite green.", "Later", LAST_PARAGRAPH]
)
NAV_LINKS_HTML = "<ul><li><a href='/'>Sky</a><li><a href='/s'>Sea and shore</a></ul>"
COMMENT_HTML = "<p>I stood outside for three hours in the cold and saw nothing at all, so I doubt it was there.</p>"
LAYOUTS = [
    f"<header>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article><aside>{COMMENT_HTML}</aside></main><footer>Bye</footer>",
    f"<div class=nav>{NAV_LINKS_HTML}</div><div class=post>{ARTICLE_HTML}</div><div id=comments>{COMMENT_HTML * 9}</div>",
    f"<div>{NAV_LINKS_HTML}</div><div>{COMMENT_HTML}</div><div>{ARTICLE_HTML}</div><div><div><p>ann</p>{COMMENT_HTML}</div></div><div>Bye</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy a telescope</table>",
    f"<form><div class='with-sidebar'><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></div></form>",
    f"<article>{ARTICLE_HTML}<div class='ad'>Buy</div><form>Your name</form><section class=comments>{COMMENT_HTML}</section>",
    f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer>Bye</footer>",
    f"<header><h1>Night Sky</h1>{NAV_LINKS_HTML}</header><div>{ARTICLE_HTML}<div>Lenses on sale, <a href=/>order one</a></div></div>",
    f"{NAV_LINKS_HTML}<div>{ARTICLE_HTML.replace('</h1>', '</h1><div>').replace('<h2>', '</div><div><h2>')}</div></div><div>Bye</div>",
    ARTICLE_HTML,
]
H2_ARTICLE_HTML = ARTICLE_HTML.replace("h2>", "h3>").replace("h1>", "h2>")
MISLEADING_LAYOUTS = [
    f"<nav>{NAV_LINKS_HTML}</nav><article class='post tag-social'>{H2_ARTICLE_HTML}</article><footer>Bye</footer>",
    f"<div class='page has-sidebar'><nav>{NAV_LINKS_HTML}</nav><article>{H2_ARTICLE_HTML}</article><aside>{NAV_LINKS_HTML}</aside></div>",
    f"<form><nav>{NAV_LINKS_HTML}</nav><article>{H2_ARTICLE_HTML}</article><footer>Bye</footer></form>",
    f"<div class=has-sidebar><div>{NAV_LINKS_HTML}</div><div>{H2_ARTICLE_HTML}</div></div>",
    f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML.replace('</h1>', '</h1><div class="article-body no-ads">')}</div><footer>Bye</footer>",
    f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML.replace('</h1>', '</h1><div class=no-ads>')}</div><footer>Bye</footer>",
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div id=kommentare>{COMMENT_HTML * 6}</div>",
    f"<nav>{NAV_LINKS_HTML}</nav><div>{H2_ARTICLE_HTML}</div><div id=kommentare>{f'<div>{COMMENT_HTML}</div>' * 6}</div>",
    f"<article>{ARTICLE_HTML}<div class=cookieBanner>{COMMENT_HTML}</div><div id=userComments>{COMMENT_HTML * 2}</div></article>",
]
UNUSUAL_CONTENT = {
    "<h2><a href='#tail'>About the tail</a></h2>": "About the tail",
    "<p>See <a href=/a>the observatory's bulletin</a> and <a href=/b>its chart of the sky</a>.</p>": (
        "See the observatory's bulletin and its chart of the sky."
    ),
    "<div>T = 2 pi sqrt(a^3 / GM)</div>": "T = 2 pi sqrt(a^3 / GM)",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_example_pages(spark))


@pytest.fixture(scope="module")
def extract(tree, frame):
    def extract_texts(*pages):
        df = frame(
            "page_id bigint, url string, html string, text int",
            *((None, None, page, 1) for page in pages),
        )
        return [row.text for row in extract_main_text(df, tree).collect()]

    return extract_texts


def test_extract_blocks_decodes_text_and_computes_metrics():
    page = """<title>t</title><script>a = "<p>"</script><!-- <p>c --><P title="a > b">x&amp;y&nbsp; <b>z</b>z<br>1 < 2
              <p hidden>no<p><a href=/>ab</a> cd &#x41;&lt;<svg><text>no</text></svg><style>p {}"""
    assert [block[:3] for block in extract_blocks(page)] == [
        ("x&y zz 1 < 2", 5, 0),
        ("ab cd A<", 3, 1 / 3),
    ]


@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <a href=x> </a> <div </div> <li> <td> <!-- <svg/> " = < &# ; 9 a'.split()
        )
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text, *_ in extract_blocks(" ".join(fragments))
    )


def test_extracts_article_from_all_layouts(extract):
    assert extract(*LAYOUTS) == [ARTICLE_TEXT] * len(LAYOUTS)


def test_extracts_article_despite_misleading_or_unknown_element_names(extract):
    assert extract(*MISLEADING_LAYOUTS) == [ARTICLE_TEXT] * len(MISLEADING_LAYOUTS)


def test_keeps_links_and_formulas_between_paragraphs(extract):
    pages = (
        f"<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>{fragment}<p>{LAST_PARAGRAPH}"
        for fragment in UNUSUAL_CONTENT
    )
    assert extract(*pages) == [
        "\n\n".join([TITLE, FIRST_PARAGRAPH, text, LAST_PARAGRAPH])
        for text in UNUSUAL_CONTENT.values()
    ]


def test_neighbour_features_match_hand_computed_values(frame):
    page = "<p>one two</p><div><p><a href=/>abc</a> d</p><p>x y z</p><p><a href=/>w</a></p></div>"
    neighbour_features = [
        feature for feature in FEATURES if "get(" in feature or "sibling" in feature
    ]
    rows = build_labelled_blocks(
        frame("html string, content array<string>", (page, ["x y z"])),
        neighbour_features,
    ).collect()
    assert [row.label for row in rows] == [0, 0, 1, 0]
    assert list(rows[0].features) == pytest.approx([2.5 / 6, 0, 0, 2, 0.75], abs=1e-6)
    assert list(rows[2].features) == pytest.approx([2.5 / 3, 2, 0.75, 1, 1], abs=1e-6)


def test_removing_neighbour_features_increases_error_rate(spark, tree):
    def error_rate(model, features):
        scored_df = model.transform(
            build_labelled_blocks(generate_example_pages(spark, seed=1), features)
        )
        return scored_df.selectExpr("avg(int(prediction != label))").first()[0]

    local_features = [
        feature
        for feature in FEATURES
        if not re.search(r"get\(|sibling|since", feature)
    ]
    assert error_rate(
        fit_block_tree(generate_example_pages(spark), local_features), local_features
    ) > 1.25 * error_rate(tree, FEATURES)


def test_handles_empty_duplicate_and_very_long_pages(extract):
    assert extract(
        None, "", f"<nav>{NAV_LINKS_HTML}</nav>", ARTICLE_HTML, ARTICLE_HTML
    ) == ["", "", "", ARTICLE_TEXT, ARTICLE_TEXT]
    assert extract() == []
    long_pages = [
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}",
        "<div>" * 50_000 + FIRST_PARAGRAPH,
        f"<article>&#{'9' * 5000};",
    ]
    assert extract(*long_pages) == [
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
        "\ufffd",
    ]


def test_tree_sql_matches_model_and_is_accurate_on_held_out_pages(spark, tree):
    scored_df = tree.transform(
        build_labelled_blocks(generate_example_pages(spark, seed=1))
    ).withColumn("x", vector_to_array("features"))
    tree_sql = tree_to_sql(tree, [f"x[{i}]" for i in range(len(FEATURES))])
    all_match, accuracy = scored_df.selectExpr(
        f"every(prediction = int({tree_sql}))", "avg(int(prediction = label))"
    ).first()
    assert all_match and accuracy >= 0.97


def test_report_returns_article_text_for_each_page(spark, corpus_dir):
    expected = []
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        map(tuple, queries.page_texts(spark, corpus_dir).collect())
    ) == sorted(expected)
