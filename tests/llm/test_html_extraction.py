from __future__ import annotations

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitscreen.llm import queries
from orbitscreen.llm.corpus import read_table
from orbitscreen.llm.html_extraction import (
    ContentModel,
    find_max_subarray,
    extract_text,
    fit_content_model,
    extract_main_text,
)
from tests.llm.corpora import sort_rows, random_words, table, collect_sorted_tuples

FULL_PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p > b {}</style></head><body class="has-sidebar">
<header><h1>Site name</h1></header><div id="cookie-notice"><p>We use cookies</div>
<nav><ul><li><a href="/">Home</a><li><a href="/a?b>c">News</a></ul></nav><main><article>
<header><h1>Fish &amp; chips</h1></header><p>One  <b>bo</b>ld\n line<br>and the next.<!-- <p>no -->
<div class="ad-slot"><p>Buy now</p></div><script>var t = "</p></article>";</script><form><label>Mail</label></form>
<P>1 < 2 &lt;p&gt; &#x41;&#66;<ul><li>first<li><a href=x>second</a></ul><p hidden>unseen<p>End.
<section class="comments"><article><p>A long and rambling remark by a reader</p></article></section></article>
<div><p>Words that lie beside the article and have no telling class</p></div></main>
<aside>More to read</aside><footer>&copy; Site</footer>"""


def pages(spark, rows):
    return table(
        spark,
        rows,
        page_id=pa.int64(),
        url=pa.string(),
        html=pa.string(),
        gold=pa.string(),
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            FULL_PAGE,
            "Fish & chips One bold line and the next. 1 < 2 <p> AB first second End.",
        ),
        ("just words", "just words"),
        ("<p>cut off in a <a href='tag", "cut off in a"),
        ("<p>kept</p><script>never closed <p>text", "kept"),
        ("<form><nav>menu</nav><main><p>in a form</p></main></form>", "in a form"),
        (
            "<div class=sidebar-left><article><p>wrapped<aside>note</aside></article></div>",
            "wrapped",
        ),
        ("<nav>only a menu</nav>", ""),
        (f"<p>&#{'0' * 5_000}65; &#{'9' * 5_000};</p>", "A \ufffd"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text(page, text):
    assert extract_main_text(page, ContentModel()) == text


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(-3, 3), max_size=12))
def test_finds_earliest_ending_max_subarray(scores):
    start, end = find_max_subarray(scores)
    candidates = [
        (sum(scores[i:j]), -j) for j in range(len(scores) + 1) for i in range(j + 1)
    ]
    assert (sum(scores[start:end]), -end) == max(candidates)


def test_model_learns_non_semantic_layout_from_labelled_pages(spark):
    def make_page(seed: int) -> tuple:
        menu, first, second, footer = (
            " ".join(random_words(4 * seed + part, 12)) for part in range(4)
        )
        markup = f"<table><tr><td>{menu}</td></tr></table><p>{first}</p><p>{second}</p><center>{footer}</center>"
        return seed, f"page{seed}", markup, f"{first} {second}"

    model = fit_content_model(
        pages(spark, [*map(make_page, range(50)), (99, None, "<p>a</p>", "absent")]),
        "gold",
    )
    assert extract_main_text(make_page(60)[2], ContentModel()) != make_page(60)[3]
    assert all((model.weight(feature) > 0) == feature[0] for feature in model.counts)

    long_text = " ".join(random_words(1, 100_000))
    rows = [
        make_page(60),
        make_page(60),
        (61, None, None, ""),
        (None, "u", "", ""),
        (62, "u", f"<p>{long_text}", long_text),
    ]
    assert collect_sorted_tuples(extract_text(pages(spark, rows), model)) == sort_rows(
        (*row[:2], row[3]) for row in rows
    )


def test_extracts_full_article_from_sample_pages(spark, sample_dir):
    for row in (
        queries.page_texts(spark, sample_dir)
        .join(read_table(spark, sample_dir, "pages"), "page_id")
        .collect()
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == " ".join(
            html.unescape(article).split()
        ) and row.n_chars == len(row.text)


def test_handles_empty_input(spark):
    assert extract_text(pages(spark, []), fit_content_model(pages(spark, []))).isEmpty()
