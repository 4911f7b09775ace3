"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodwire.llm import queries
from moodwire.llm.html_lines import extract_lines
from moodwire.llm.main_text import (
    cluster_threshold,
    select_content_lines,
    extract_main_text,
    smooth,
)
from tests.comparison import assert_same_rows
from tests.llm import prose

FIRST = prose.text(1, 60)
SECOND = prose.text(2, 50)
OTHER = prose.text(3, 70)
HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <a> <li> <td> <![x <!-- <script> &# <br/> < a".split()
MENU = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in prose.words(4, 8))


def extract_content_lines(page):
    return [line.text for line in select_content_lines(extract_lines(page))]


def test_tag_ratios_find_article_without_semantic_markup():
    page = (
        f"<div><ul>{MENU}</ul></div><div><span><b>Buy</b> <i>now</i></span></div><div><ul>{MENU}</ul></div>"
        f"<h2>Title</h2><div><p>{FIRST}<p>No.<ul><li>one<li>two</ul><p>{SECOND}<p>End.</div>"
        f"<div><ul>{MENU}</ul></div><div>All rights reserved by the owners of this site.</div>"
    )
    assert extract_content_lines(page) == [
        "Title",
        FIRST,
        "No.",
        "one",
        "two",
        SECOND,
        "End.",
    ]


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize(
    "furniture",
    [
        "<aside><p>{}</p></aside>",
        '<section id="comments"><article><p>{}</p></article></section>',
        '<div class="box cookieNotice">{}</div>',
        '<div role="navigation">{}</div>',
        '<p class="ad">{}',
        "<form><label>{}</label><input></form>",
        '<div style="display: none">{}</div>',
        '<script>var s = "</p>{}";</script><style>p {{}}</style><!-- note -->',
        "<footer>{}</footer>",
    ],
)
def test_removes_boilerplate_regardless_of_length_or_position(wrapper, furniture):
    snippet = furniture.format(OTHER)
    page = f'<body class="has-sidebar">{snippet}<{wrapper}><p>{FIRST}</p>{snippet}<p>{SECOND}</p></{wrapper}>{snippet}'
    assert extract_content_lines(page) == [FIRST, SECOND]


def test_keeps_article_title_and_links_but_drops_byline_and_teasers():
    page = (
        f'<header><h1>Site</h1></header><article><header><h1><a href="/">Title</a></h1><p>By nobody</p></header>'
        f'<p>{FIRST} <a href="/x">a link</a></p><ul>{MENU}</ul></article><article><p>Read this next</p></article>'
    )
    assert extract_content_lines(page) == ["Title", f"{FIRST} a link"]


@pytest.mark.parametrize("wrapper", ['<div class="layout-sidebar-left">', "<form>"])
def test_keeps_article_in_boilerplate_wrapper_unless_unwrapped_article_exists(wrapper):
    wrapped = f"{wrapper}<p>{OTHER}</p><article><p>{FIRST}</p></article>"
    assert extract_content_lines(wrapped) == [FIRST]
    assert extract_content_lines(f"<article><p>{SECOND}</p></article>{wrapped}") == [
        SECOND
    ]


def test_prefers_short_article_over_long_surrounding_text():
    assert extract_content_lines(
        f"<div>{OTHER}</div><article><p>Yes.</p></article><div>{FIRST}</div>"
    ) == ["Yes."]


@pytest.mark.parametrize(
    "layout",
    [
        "<main><section><p>{}</section><section><p>{}</section><section><p>{}</section></main>",
        '<div role="main"><div><p>{}</div><section><div><div><p>{}</div></div></section><p>{}</div>',
        "<div><section><p>{}</section><section><p>{}</section><section><div><p>{}</div></section></div>",
        "<div><p>{}<div><p>{}</div><p>{}</div>",
    ],
)
def test_keeps_short_introduction_and_conclusion_but_drops_surrounding_text(layout):
    parts = [FIRST, prose.text(5, 500), SECOND]
    assert (
        extract_content_lines(
            f"<div><p>{OTHER}</div>{layout.format(*parts)}<div><p>{OTHER}</div>"
        )
        == parts
    )


def test_keeps_top_level_sections_between_menus():
    parts = [FIRST, prose.text(5, 500), SECOND]
    sections = "".join(f"<section><p>{part}</section>" for part in parts)
    assert (
        extract_content_lines(
            f"<html><body><div>{OTHER}</div><ul>{MENU}</ul>{sections}<ul>{MENU}</ul><div>{OTHER}"
        )
        == parts
    )


def test_decodes_character_references_once_and_collapses_whitespace():
    page = "<article><p> a&amp;lt;b&#233;&#x1F600;\n\t<b>wo</b>rd<br>next&nbsp; </p><p> </p><p>1 < 2</article>"
    assert extract_content_lines(page) == ["a&lt;bé😀 word next", "1 < 2"]


def test_decodes_character_references_of_any_length():
    nines, zeros = "9" * 5000, "0" * 5000
    assert extract_content_lines(
        f'<p title="&#{nines};">&#{zeros}65;&#{nines};&#{zeros};'
    ) == ["A\ufffd\ufffd"]


@pytest.mark.parametrize("repeats", [1, 50_001])
@pytest.mark.parametrize("opening", ["<a ", "<a href='", "</p", "<!--", "<?", "<![x"])
def test_drops_unterminated_markup(opening, repeats):
    assert extract_content_lines(f"<p>{FIRST} {opening * repeats}") == [FIRST]


@pytest.mark.parametrize("ending", ["1 <", "R&D", "a &"])
def test_keeps_trailing_text(ending):
    assert extract_content_lines(f"<p>one</br>{ending}") == [f"one {ending}"]


@pytest.mark.parametrize(
    "markup",
    [
        '<ul><li class="ad"><p>Buy now<li><p>Kept</ul>',
        '<table><tr class="ad"><td>Buy now<tr><td>Kept</table>',
        "<table><thead hidden><tr><th>Buy now<tbody><tr><td>Kept</table>",
        '<ul><li class="ad"><ul><li>Buy<li>now</ul><li>Kept</ul>',
    ],
)
def test_unclosed_boilerplate_element_ends_at_next_sibling(markup):
    assert extract_content_lines(
        f"<article><p>{FIRST}{markup}<p>{SECOND}</article>"
    ) == [FIRST, "Kept", SECOND]


def test_smoothing_preserves_sum_and_clustering_splits_at_gap():
    assert (
        smooth(np.eye(9)[4]).sum() == pytest.approx(1) and len(smooth(np.ones(1))) == 1
    )
    assert cluster_threshold(np.array([0.1, 0.4, 5, 6, 7])) == 3
    assert cluster_threshold(np.array([5.0, 6, 7])) == 3


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parser_handles_malformed_html(fragments):
    assert all(extract_content_lines("".join(fragments)))


def test_handles_edge_case_rows_and_empty_table(wide_frame):
    schema = "page_id bigint, url string, html string"
    long_page = "<div>" * 20_000 + f"<p>{FIRST}" * 3000
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>😀"),
        (3, "u", long_page),
        *[(4, "u", f"<nav>{MENU}")] * 2,
    ]
    texts = ["", "", "😀", "\n\n".join([FIRST] * 3000), "", ""]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(pages, texts)
    ]
    assert_same_rows(extract_main_text(wide_frame(pages, schema)), expected)
    assert extract_main_text(wide_frame([], schema)).collect() == []


def test_extracts_exact_article_text_from_every_sample_page(spark, large_data_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = prose.read_table_rows(large_data_dir, "pages", "page_id", "html")
    expected = [(page_id, extract_article_text(page)) for page_id, page in pages]
    assert_same_rows(
        queries.page_main_text(spark, large_data_dir).select("page_id", "text"),
        expected,
    )
