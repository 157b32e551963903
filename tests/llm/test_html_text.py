"""Tests for main-text extraction on synthetic HTML pages and the pages table."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeway.llm import queries
from lakeway.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from tests import brute_force as brute
from tests.helpers import get_physical_plan
from tests.llm.corpora import LONG_TEXT, generate_text

FIRST = generate_text(60, 1)
SECOND = generate_text(80, 2)
OTHER = generate_text(25, 3)
BODY_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"Title {FIRST} Yes. {SECOND} End."
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(6))
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<head><title>Site</title><style>p{{}}</style><script>"<p>{OTHER}"</script></head>
        <header><h1>Site</h1>{LINKS_HTML}</header><main><article>{BODY_HTML}</article><aside>{OTHER}</aside></main>
        <footer>{OTHER}</footer>""",
    "named": f"""<div id="cookieBanner">{OTHER}</div><div class="page has-sidebar"><div class="post">{BODY_HTML}</div>
        <div class="sidebar">{OTHER}</div></div>""",
    "unnamed": f'<div class="a">{LINKS_HTML}</div><div class="b">Buy now</div><div class="c">{BODY_HTML}</div><div>© us</div>',
    "bare": f"<div>{LINKS_HTML}</div><div>Buy now</div><div>{LINKS_HTML}</div><div>{BODY_HTML}</div><div>{LINKS_HTML}</div><div>© us</div>",
    "table": f'<table><tr><td class="l">{LINKS_HTML}<td>{BODY_HTML}<tr><td>© us</table>',
    "long comments": f'<article>{BODY_HTML}</article><section class="comments"><article><p>{generate_text(900, 4)}</article>',
    "unnamed comments": f"<article>{BODY_HTML}</article><div><p>{generate_text(900, 4)}</p></div>",
    "furniture inside": f"""<article><header><h1>Title</h1><p>By Nobody</p></header><p>{FIRST}<span class="ad">Buy
        <span>it</span> now</span><div class="ad-slot">{OTHER}</div><p>Yes.<!-- note --><form><p>Join</p></form>
        <p hidden>{OTHER}<p>{SECOND}<button>Like</button><p>End.</p>{LINKS_HTML}</article>""",
    "form around all": f"<form><nav>{LINKS_HTML}</nav><article>{BODY_HTML}</article></form>",
    "sections": f"""<h1>Title</h1><div class="s"><p>{FIRST}<p>Yes.</div><div class="x">Buy</div>
        <div class="s"><p>{SECOND}<p>End.</div>""",
    "lead and body": f"""<div class="lead"><h1>Title</h1><p>{FIRST}<p>Yes.</div><div class="x">Buy</div>
        <div class="body"><p>{SECOND}<p>End.</div><div class="sidebar">{OTHER}</div>""",
    "different parents": f"""<div class="top"><div class="lead"><h1>Title</h1>{FIRST}</div></div>
        <div class="crosshead"><h2>Yes.</h2></div><section><div class="body"><p>{SECOND}<p>End.</div></section>""",
    "lead around body": f'<h1>Title</h1><p>{FIRST}<p>Yes.<div class="x">Buy</div><div><p>{SECOND}<p>End.</div>',
    "two articles": f"""<article class="one"><h1>Title</h1><p>{FIRST}<p>Yes.</article>
        <article class="two"><p>{SECOND}<p>End.</article>""",
    "unclosed": f'<nav><a href="/">Home</nav></p></div><article><h1>Title</h1><p><b>{FIRST}<br>Yes.<p>{SECOND}<p>End.',
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_main_text_from_layout(name):
    assert extract_page_text(LAYOUTS[name]) == EXPECTED_TEXT


def test_handles_html_entities_whitespace_and_inline_markup():
    page = '<p>\n A&amp;B &lt;i&gt; caf&#233;&nbsp; un<b>brok</b>en <a href="x">link</a>\t</p><p><a href="y">all</a>'
    assert extract_page_text(page) == "A&B <i> café unbroken link all"
    assert (
        extract_page_text(f"a<![if x]>&#{'9' * 5000};") == "a\N{REPLACEMENT CHARACTER}"
    )


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), 1.0)[
        2:5
    ] == pytest.approx([0.242, 0.399, 0.242], abs=1e-3)
    assert cluster_threshold(np.array([0.2, 5, 0, 4, 6, 0.5])) == 4
    assert cluster_threshold(np.array([5.0, 4, 6])) == 4


html_fragments = st.sampled_from(
    "<p>|</p>|<article>|</div>|<nav>|<![x|<!--|<a href>|x|&#0;|<".split("|")
)


@settings(derandomize=True, database=None, deadline=None, max_examples=300)
@given(st.lists(html_fragments, max_size=15).map("".join))
def test_normalizes_whitespace_in_malformed_html(page):
    text = extract_page_text(page)
    assert text == " ".join(text.split())


def test_handles_edge_case_pages_and_empty_input(spark):
    long_page = "<div>" * 5000 + "".join(f"<p>{line}" for line in LONG_TEXT.split("\n"))
    tied_blocks_page = f'<div class="a">{FIRST}</div><div class="b">{FIRST[::-1]}</div>'
    pages = [
        None,
        "",
        "<nav>menu</nav>",
        "plain 😀",
        BODY_HTML,
        BODY_HTML,
        tied_blocks_page,
        long_page,
    ]
    expected = [
        "",
        "",
        "",
        "plain 😀",
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        f"{FIRST} {FIRST[::-1]}",
        LONG_TEXT.replace("\n", " "),
    ]
    schema = "page_id int, html string, text string, n_chars string"
    pages_df = spark.createDataFrame([(None, page, "x", "y") for page in pages], schema)
    assert [row[2:] for row in extract_main_text(pages_df).collect()] == [
        (text, len(text)) for text in expected
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_query_matches_article_elements(spark, data_dir):
    expected = []
    for page in brute.table(data_dir, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    texts_df = queries.page_texts(spark, data_dir)
    assert sorted(texts_df.collect()) == sorted(
        expected
    ) and "Exchange" not in get_physical_plan(texts_df)
