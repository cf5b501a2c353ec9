"""Tests for HTML main-text extraction. All pages here are synthetic."""

import html
import re

import pandas as pd
import pytest

from casetide.llm.dom import Label, Shape, parse
from casetide.llm.html_extraction import extract_main_text
from casetide.llm.queries import main_texts
from casetide.llm.tree_matching import match, merge
from casetide.llm.wrapper import Outline, Wrapper
from casetide.runtime import create_small_dataframe
from tests.llm.corpora import sort_rows, generate_text, with_clashing_columns
from tests.support import collect_sorted_rows

LAYOUTS = {
    "constant text among the paragraphs": (
        "<div><p>Welcome to the oldest site of all</p>{body}<p>Thanks for reading</p></div>"
    ),
    "names that say nothing": (
        "<div class=a><a href=/>{0}</a> <a href=/x>{1}</a></div><div class=b><div class=c>{body}"
        "</div><div class=d><p>{2}</p></div><div class=e><div class=f><p>{3}</p></div>"
        "<div class=f><p>{0}</p></div></div></div><div class=g>All rights reserved</div>"
    ),
    "furniture inside the article": (
        "<header>{0}</header><main><article><div class='x ad-slot'>{1}</div>{body}<form>{2}</form>"
        "<section id=comments><article>{3}</article></section></article></main><aside>{1}</aside>"
    ),
    "a table": "<table><tr><td><a href=/>{0}</a><td>{body}<tr><td>Made by hand</table>",
    "a form around everything": (
        "<form><div class=has-sidebar><main>{body}</main>"
        "<div id=sideBar-widget>{0}</div></div></form>"
    ),
}


def tree(tag: str, *children: Shape) -> Shape:
    return Shape(Label(tag), children)


def extract_all(html_pages: list[str]) -> list[str]:
    pages = [parse(page_html) for page_html in html_pages]
    outline = Outline.of(pages[:4])
    return list(
        map(Wrapper.induce(outline.pattern, outline.tally(pages)).extract, pages)
    )


def extract_host(spark, html_pages: list[str]) -> list[str]:
    rows = [
        (n, f"http://a.test/{n}", page_html) for n, page_html in enumerate(html_pages)
    ]
    pages_df = create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "text"
        )
    ]


def test_tree_matching_preserves_depth_and_sibling_order():
    first = tree("a", tree("b", tree("d"), tree("e")), tree("c"))
    second = tree("a", tree("c", tree("d")), tree("b", tree("e")), tree("f"))
    assert match(first, second) == (3, ((0, 1),))
    assert match(first, tree("b")) == (0, ())
    merged = merge(first, second)
    assert [match(merged, shape)[0] for shape in (first, second)] == [5, 6]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    articles = [
        [generate_text(100 * page + n, 40) for n in range(1 + page % 4)]
        for page in range(9)
    ]
    html_pages = [
        LAYOUTS[layout].format(
            *(generate_text(-10 * page - n - 5000, 15) for n in range(4)),
            body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
        )
        for page, paragraphs in enumerate(articles)
    ]
    assert extract_all(html_pages) == [" ".join(paragraphs) for paragraphs in articles]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>a &amp;lt; &#233;&#x41; b\n\t c<br>d<b>e</b>f</p><p>g",
            "a &lt; éA b c def g",
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><P title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<title>no</title><div>a<div hidden>no</div><svg><text>no</text></svg>b</div>",
            "a b",
        ),
        (
            "<article><header><h1>Head</h1></header><ul><li>x<li>y</ul></article>",
            "Head x y",
        ),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, "deep"),
        ("plain text <a href='", "plain text"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(7),
)
def test_extracts_same_text_from_single_and_duplicated_page(source, text):
    assert extract_all([source]) == [text]
    assert extract_all([source] * 6) == [text] * 6


def test_article_duplicated_on_most_pages_is_not_boilerplate():
    articles = ["Copied again and again"] * 18 + ["A rare one", "Another rare one"]
    layout = LAYOUTS["constant text among the paragraphs"]
    assert (
        extract_all([layout.format(body=f"<p>{text}") for text in articles]) == articles
    )


def test_keeps_paragraph_shared_by_two_articles():
    html_pages = [
        f"<article><p>{generate_text(seed)}<p>Quoted in both</article>"
        for seed in (1, 2)
    ]
    assert extract_all(html_pages) == [
        f"{generate_text(seed)} Quoted in both" for seed in (1, 2)
    ]


@pytest.mark.parametrize("name", ["id=item{}", "class=kind{}"])
def test_aligns_all_children_of_wide_node(name):
    links = "".join(
        f"<div {name.format(n)}><a href=/>Link {n}</a></div>" for n in range(300)
    )
    layout = f"<div>{links}<div class=story><p>{{}}</div><div><p>{{}}</div></div>"
    articles = [generate_text(page) for page in range(6)]
    html_pages = [
        layout.format(text, generate_text(100 + n, 9))
        for n, text in enumerate(articles)
    ]
    assert extract_all(html_pages) == articles
    assert Wrapper(Outline.of([]).pattern).extract(parse(html_pages[0])) == articles[0]


def test_generated_ids_are_normalized_and_handwritten_ids_stay_distinct():
    element_ids = ["item17", "item204", "item-5f3a9b0c", "col1", "col2"]
    page = parse(
        "".join(f"<div id={element_id}>text</div>" for element_id in element_ids)
    )
    assert [child.label.name for child in page.shape.children] == [
        "item",
        "col1",
        "col2",
    ]


def test_removes_boilerplate_from_rare_layouts_on_large_host(spark):
    rare_layout = "<section class={0}><p>Welcome to {0}</p><p>{1}</p><p>More {0} soon</p></section>"
    common_layout = LAYOUTS["constant text among the paragraphs"]
    articles = [generate_text(n, 30) for n in range(600)]
    topics = ["sport", "arts", "travel"] * 6
    html_pages = [rare_layout.format(*page) for page in zip(topics, articles)]
    html_pages += [
        common_layout.format(body=f"<p>{text}") for text in articles[len(topics) :]
    ]
    assert extract_host(spark, html_pages) == articles


def test_removes_boilerplate_when_most_pages_are_duplicates(spark):
    articles = [generate_text(0)] * 500 + [generate_text(1), generate_text(2)]
    layout = LAYOUTS["constant text among the paragraphs"]
    assert (
        extract_host(spark, [layout.format(body=f"<p>{text}") for text in articles])
        == articles
    )


def test_articles_in_rare_nodes_are_not_boilerplate(spark):
    cases = [
        (f"<div><p>{generate_text(n)}</div>", generate_text(n)) for n in range(200)
    ]
    cases += [
        (f"<nav>{n}</nav><main>{generate_text(300)}</main>", generate_text(300))
        for n in range(6)
    ]
    cases += [
        (
            f"<div><p>{generate_text(n)}<pre>Quoted</pre></div>",
            f"{generate_text(n)} Quoted",
        )
        for n in (1, 2)
    ]
    cases += [
        (
            f"<article><p>{generate_text(301)}<p>{n}</article>",
            f"{generate_text(301)} {n}",
        )
        for n in (1, 2)
    ]
    cases += [
        (
            f"<div><p>Today</div><section>{generate_text(302)}</section>",
            generate_text(302),
        )
    ]
    assert extract_host(spark, [page_html for page_html, _ in cases]) == [
        text for _, text in cases
    ]


def test_extraction_handles_edge_case_rows(spark):
    paragraphs = [generate_text(seed, 30) for seed in range(3000)]
    layout = LAYOUTS["constant text among the paragraphs"]
    cases = [
        *(
            (n, f"HTTP://A.test:80/{n}", layout.format(body=f"<p>{n}"), str(n))
            for n in range(30)
        ),
        (30, "//a.test/other", "<section><h2>New layout</h2></section>", "New layout"),
        (
            31,
            "http://b.test/long",
            "<p>" + "<p>".join(paragraphs),
            " ".join(paragraphs),
        ),
        *[(32, "http://b.test/null", None, "")] * 2,
        (33, "", "", ""),
        (None, None, "<nav>menu</nav><p>hostless", "hostless"),
    ]
    schema = "page_id bigint, url string, html string, text string"
    pages_df = with_clashing_columns(create_small_dataframe(spark, cases, schema))
    expected = sort_rows((page_id, url, text) for page_id, url, _, text in cases)
    assert collect_sorted_rows(extract_main_text(pages_df)) == expected
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []


def test_query_extracts_articles_from_sample_data(spark, sample_data):
    expected = []
    for page_id, url, page_html in pd.read_parquet(
        f"{sample_data}/pages.parquet"
    ).to_numpy():
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(main_texts(spark, sample_data)) == sorted(expected)
