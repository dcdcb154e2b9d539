"""Tests for main text extraction. All HTML pages are synthetic."""

import html
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almanac.llm import queries
from almanac.llm.html_blocks import Page
from almanac.llm.main_text import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    build_flow_network,
    extract_page_text,
)
from almanac.llm.min_cut import min_cut_source_side
from tests.llm.samples import generate_text
from tests.samples import collect_sorted

examples = settings(deadline=None, database=None, derandomize=True)
ONE = generate_text(1, 60)
TWO = generate_text(2, 40)
OTHER = generate_text(3, 30)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.<p>{TWO}</p>"
TEXT = f"Title {ONE} Short. {TWO}"
MENU = "<ul>" + '<li><a href="/x">Elsewhere</a>' * 6 + "</ul>"
ARTICLE = f"<article>{BODY}</article>"
SECOND_RANK = BODY.replace("h1>", "h2>")
PAGE_PARTS = [
    f"<p>{OTHER}",
    "<h1>T</h1>",
    "<p><a href=x>Go</a>",
    "<li>x",
    "<div class=ad>",
    "</div>",
    "<article>",
]
FRAGMENTS = [
    *"<>/='\"& a",
    "<p",
    "<li>",
    "</p>",
    "<a href=",
    "<svg>",
    "<!--",
    "<td>",
    "</div>",
    "<div>",
]
nodes = st.integers(0, 6)


def brute_force_min_cost_labels(terminals, edges):
    def cost(labels):
        unary_cost = sum(
            abs(terminal)
            for terminal, label in zip(terminals, labels)
            if label != (terminal > 0)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    return min(itertools.product((False, True), repeat=len(terminals)), key=cost)


@examples
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(nodes, nodes, st.integers(0, 6))),
)
def test_min_cut_returns_min_cost_labels_with_smallest_source_side(terminals, edges):
    assert tuple(min_cut_source_side(terminals, edges)) == brute_force_min_cost_labels(
        terminals, edges
    )


LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{MENU}</nav>{ARTICLE}<aside><p>{OTHER}</aside><footer>©",
    "classes": f"<div class=cookie-notice><p>{OTHER}</div><div id=content>{BODY}</div><div id=comments><p>{OTHER * 9}",
    "nested": f"<main><article>{BODY}<section><article><p>{OTHER}</article></section><form>Reply</form></article>",
    "inner advert": f"<article><header><h1>Title</header><p>{ONE}<div class=adSlot>{OTHER}</div>Short.<p>{TWO}{MENU}",
    "no hints": f"<div class=x1>{MENU}</div><div class=x2>{BODY}</div><div class=x3>{MENU}<div>All rights reserved",
    "wrappers": f"<body class=sidebar><form><div class='has-sidebar'><table><tr><td>{MENU}<td>{BODY}<td>{MENU}</table>",
    "invisible": f"<title>T</title><script>'</p><p>'</script><!-- <p>{OTHER} -->{BODY}<p hidden>{OTHER}</p><style>p{{",
    "long replies": f"<div><div>{BODY}</div></div><div>"
    + f"<div><b>Someone</b><p>{OTHER}</p></div>" * 6,
    "bare": BODY,
    "discussion": f"<article><h1>Title</h1><p>{ONE}<section id=discussion><h2>Short.</h2><p>{TWO}</section></article>",
    "side effects": f"<article><h1>Title</h1><section id=side-effects><p>{ONE}</section><p>Short.<p>{TWO}</article>",
    "market share": f"<article><h1>Title</h1><p>{ONE}<h2 id=market-share>Short.</h2><p>{TWO}</article>",
    "comments open": f"<h1>Site</h1>{MENU}<article class='post comments-open'>{SECOND_RANK}</article>",
    "post in a div": f"<header><h1>Site</h1></header><div class='post comments-open'>{SECOND_RANK}</div><p>{OTHER}",
    "sidebar right": f"<div class='layout sidebar-right'><article>{SECOND_RANK}</article><div class=sidebar><p>{OTHER}",
    "page-wide form": f"<form><nav>{MENU}</nav><article>{SECOND_RANK}</article><div>{OTHER}</div></form>",
    "linked title": f"<article>{BODY.replace('Title', '<a href=/t>Title</a>')}</article>",
    "teaser": f"<div>{BODY}</div><article><h3><a href=/t>More</a></h3><p>{OTHER}</p></article>",
    "teaser first": f"<article><h2>More</h2><p>{OTHER}</p></article><div>{SECOND_RANK}</div>",
    "sibling comment": f"<main>{ARTICLE}<article><p>{OTHER * 9}</p></article></main>",
    "unquoted script": f"<article>{BODY}<script src=//cdn.x/lib/>var a=1;</script></article>",
    "inner comments": f"<article>{BODY}<div class=share-bar>Share</div><section id=comments><h2>Said</h2><p>{OTHER}",
    "sharing box": f"<article><h1>Title</h1><div class=share><h4>Share it</h4></div><p>{ONE}<p>Short.<p>{TWO}",
    "split body": f"<h1>Title</h1><div><div class=t><p>{ONE}</div><div class=t><p>Short.<p>{TWO}</div></div><p>{OTHER}",
    "title apart": f"<div>{MENU}</div><div><h1>Title</h1></div><div><div><p>{ONE}<p>Short.<p>{TWO}</div></div>",
    "marked body": f"<article><h1>Title</h1><div itemprop=articleBody><p>{ONE}<p>Short.<p>{TWO}</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == TEXT


@examples
@given(st.lists(st.sampled_from(PAGE_PARTS), max_size=9))
def test_extraction_matches_brute_force_min_cost_labels(parts):
    page = Page("".join(parts))
    labels = brute_force_min_cost_labels(*build_flow_network(page, DEFAULT_WEIGHTS))
    assert extract_page_text("".join(parts)) == " ".join(
        block.text for block in itertools.compress(page.blocks, labels)
    )


def test_custom_markup_weights_change_extracted_text():
    assert OTHER in extract_page_text(
        LAYOUTS["inner advert"], DEFAULT_WEIGHTS._replace(in_named_side=-1.0)
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><P title='a>b'> x&amp;lt;\n<b>y</b>z&#x21;<br>1 < 2&nbsp;</P><ul><li>i<li>j</ul></article>"
    assert extract_page_text(page) == "x&lt; yz! 1 < 2 i j"


def test_link_block_is_dropped_alone_but_kept_between_content_blocks():
    link = "<p><a href='/x'>A source</a></p>"
    assert extract_page_text(f"<div>{link}</div>") == ""
    assert (
        extract_page_text(f"<article><p>{ONE}</p>{link}<p>{TWO}</p></article>")
        == f"{ONE} A source {TWO}"
    )


@examples
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(parts):
    text = extract_page_text("".join(parts))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    nested_html, long_html = (
        "<div>" * 30_000 + BODY,
        "<article>" + "<p>One more line.</p>" * 30_000 + "&#" + "9" * 5000,
    )
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{MENU}</nav>"),
        (3, BODY),
        (3, BODY),
        (4, nested_html),
        (5, long_html),
    ]
    pages_df = frame("page_id int, html string, text int", rows)
    assert [
        text
        for _, text in collect_sorted(extract_main_text(pages_df), "page_id", "text")
    ] == ["", "", "", TEXT, TEXT, TEXT, "One more line. " * 30_000 + "�"]
    assert (
        fit_block_classifier(pages_df.limit(0)) == DEFAULT_WEIGHTS
        and extract_main_text(pages_df.limit(0)).collect() == []
    )


def test_query_extracts_articles_and_classifier_works_without_semantic_markup(
    spark, data_dir
):
    pages_df = queries.read_table(spark, data_dir, "pages")
    html_by_id = dict(collect_sorted(pages_df, "page_id", "html"))
    articles = {
        n: re.search("<article>.*</article>", page, re.S)[0]
        for n, page in html_by_id.items()
    }
    expected = {
        n: " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for n, article in articles.items()
    }
    assert (
        dict(collect_sorted(queries.page_texts(spark, data_dir), "page_id", "text"))
        == expected
    )

    weights = fit_block_classifier(pages_df)
    assert {extract_page_text(page, weights) for page in LAYOUTS.values()} == {TEXT}
    non_semantic_pages = {
        n: re.sub(r'(nav|article|footer|div class="ad")>', "div>", page)
        for n, page in html_by_id.items()
    }
    assert sum(
        extract_page_text(page, weights) == expected[n]
        for n, page in non_semantic_pages.items()
    ) >= 0.85 * len(expected)
