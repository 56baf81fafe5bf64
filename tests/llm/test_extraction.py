"""Tests for the minimum cut solver, HTML block parsing and main text extraction."""

import html
import itertools
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatstrata.llm import queries
from chatstrata.llm.extraction import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    find_min_cut_source_side,
)
from chatstrata.llm.html_blocks import parse_blocks
from tests.llm.support import PAGES, frame, with_clashing_columns
from tests.support import assert_same_rows, collect_tuples

FIRST_PARAGRAPH = (
    "The river rose all night, and by morning the lower town had moved its shops and its school up the hill. "
    * 3
)
SECOND_PARAGRAPH = "Nobody could recall such a spring, although the old marks on the mill wall showed that there had been worse."
BOILERPLATE_TEXT = (
    "This is a long and well-formed sentence that is no part of the article, however much it looks like one. "
    * 3
)
LINKS = "".join(
    f'<li><a href="/{name}">{name} pages</a>'
    for name in ("Home", "World", "Sport", "Contact")
)
BODY = f"<p>{FIRST_PARAGRAPH}<p>Not yet<p>{SECOND_PARAGRAPH}</p>"
TEXT = f"{FIRST_PARAGRAPH.strip()}\n\nNot yet\n\n{SECOND_PARAGRAPH}"

PAGES_AND_TEXTS = {
    f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article><h1>Flood</h1>{BODY}</article>"
    f'<section id="comments"><article><p>{BOILERPLATE_TEXT}</article></section></main><aside>{BOILERPLATE_TEXT}</aside>'
    f"<footer>{BOILERPLATE_TEXT}</footer>": f"Flood\n\n{TEXT}",
    f'<div class="cookieNotice"><div class="content">{BOILERPLATE_TEXT}</div></div><div id=main>{BODY}</div>'
    f"<div class='side-bar'>{BOILERPLATE_TEXT}</div>": TEXT,
    f'<article><p>{FIRST_PARAGRAPH}</p><div class="ad">{BOILERPLATE_TEXT}</div><p>Not yet<form><label>{BOILERPLATE_TEXT}</label><input></form>'
    f'<p hidden>{BOILERPLATE_TEXT}<p>{SECOND_PARAGRAPH}<button>Like</button><ul>{LINKS}</ul></article><div class="x1">{BOILERPLATE_TEXT}</div>': TEXT,
    f'<body class="sidebar"><form><div class="has-sidebar"><article>{BODY}</article></div>{BOILERPLATE_TEXT}</form>': TEXT,
    f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>&copy; 2020</table>": TEXT,
    f"<header><h1>Site</h1></header><article><header><h1><b>Fl</b>ood</h1><p>By Ann, 3 May</header>"
    f"{BODY}</article>": f"Flood\n\n{TEXT}",
    f'<article><div class="entry-header"><div><h2>Flood</h2></div><div class="share"><h3>Share</h3></div></div>'
    f"{BODY}<aside><header><h2>More</h2></header></aside></article>": f"Flood\n\n{TEXT}",
    f'<div class="ad-free"><div class="post comments-open">{BODY}</div></div>'
    f'<div class="comments comments-open">{BOILERPLATE_TEXT}</div>': TEXT,
    f"<nav>{BOILERPLATE_TEXT}<main>{BODY}": TEXT,
    f"<nav>{BOILERPLATE_TEXT}</nav>": "",
}


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_returns_smallest_minimum_cost_source_side(terminals, edges):
    def cut_cost(side):
        terminal_cost = sum(
            abs(odds)
            for node, odds in enumerate(terminals)
            if (odds > 0) != (node in side)
        )
        return terminal_cost + sum(
            capacity for a, b, capacity in edges if (a in side) != (b in side)
        )

    candidates = [
        set(side)
        for size in range(8)
        for side in itertools.combinations(range(7), size)
    ]
    assert find_min_cut_source_side(terminals, edges) == min(candidates, key=cut_cost)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a &amp;amp; b&nbsp;&#99;&#x64;\n\t <b>bo</b>ld<br>on",
            ["a &amp; b cd bold on"],
        ),
        ("a<br> <br>b<hr>c</p>d</div></b>", ["a", "b", "c", "d"]),
        (
            '<title>t</title><script>x = "</p>"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<p title='a > b' x=\"<p>\">1 < 2 <3 &#1234567890123;",
            ["1 < 2 <3 \N{REPLACEMENT CHARACTER}"],
        ),
        (
            '<svg><text>x</text></svg><span style="DISPLAY: none">y</span>z<svg/>!',
            ["z!"],
        ),
        ("a<script>never closed <p>b", ["a"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(8),
)
def test_parses_html_into_plain_text_blocks(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &#;!-x",
                "<p",
                "<li>",
                "</a>",
                "<a href>",
                "</p>",
                "<tr>",
                "<td",
                "<nav>",
            ]
        )
    )
)
def test_parses_malformed_html(fragments):
    assert all(
        block.text and block.distance >= 0 for block in parse_blocks("".join(fragments))
    )


@pytest.mark.parametrize("trained", [False, True])
def test_extracts_article_from_varied_layouts(spark, data_dir, trained):
    weights = (
        fit_block_classifier(queries.read_corpus_table(spark, data_dir, "pages"))
        if trained
        else DEFAULT_WEIGHTS
    )

    result_df = extract_main_text(
        frame(spark, [(1, None, page) for page in PAGES_AND_TEXTS], PAGES), weights
    )

    assert (weights != DEFAULT_WEIGHTS) == trained
    assert dict(collect_tuples(result_df.select("html", "text"))) == PAGES_AND_TEXTS


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", " ", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_tuples(pq.read_table(f"{data_dir}/pages.parquet"))

    result_df = queries.main_texts(spark, data_dir).select(
        "page_id", "url", "text", "n_chars"
    )

    assert_same_rows(
        result_df,
        [
            (page_id, url, extract_article(page), len(extract_article(page)))
            for page_id, url, page in pages
        ],
    )


def test_extraction_handles_edge_case_rows(spark):
    nested_html = "<article>" + "<div><b>🎉 and on." * 30_000
    pages_df = with_clashing_columns(
        frame(
            spark,
            [(None, None, page) for page in (None, None, "", " <p>", nested_html)],
            PAGES,
        )
    )
    empty_df = frame(spark, [], PAGES)

    result_df = extract_main_text(pages_df, fit_block_classifier(pages_df))

    expected_text = "\n\n".join(["🎉 and on."] * 30_000)
    assert_same_rows(
        result_df.select("text", "n_chars"),
        [("", 0)] * 4 + [(expected_text, len(expected_text))],
    )
    assert result_df.first()["main"] == {"mine": "main"}
    assert extract_main_text(empty_df, fit_block_classifier(empty_df)).count() == 0
