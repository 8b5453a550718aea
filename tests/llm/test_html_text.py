import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from riskframe.llm.html_text import (
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.llm.samples import sort_rows, make_documents, random_text

FIRST = random_text(1, 40)
SECOND = random_text(2, 30)
CHATTER = random_text(3, 200)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
EXPECTED = f"Title\n{FIRST}\nYes.\n{SECOND}\nEnd."
HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <![ <! < > & &#x <a x \0".split()
LINKS = "<ul>" + "<li><a href='/a'>Section</a>" * 8 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><footer>{CHATTER}",
        f"<div><span>Site</span>{LINKS}</div><div>{ARTICLE_HTML}</div><div>{LINKS}<b>Legal</b></div>",
        f"<table><tr><td>Site{LINKS}<td>{ARTICLE_HTML}<td>{LINKS}</table><center>Legal</center>",
        f"<div class='has-sidebar'><div>{ARTICLE_HTML}</div><div id='readerComments'><p>{CHATTER}</div>",
        f"<main><article>{ARTICLE_HTML}<div class='ad-slot'>{CHATTER}</div>{LINKS}</article>Also</main>",
        f"<article>{ARTICLE_HTML}<section class=comments><article><p>{CHATTER}</article></section>",
        f"<div class='sidebar-left'><nav>{LINKS}<main>{ARTICLE_HTML}</main>{CHATTER}</div>",
        f"<p class=cookie-notice>{CHATTER}<div>{ARTICLE_HTML}<form>Mail: <input><button>Go</form></div>",
        f"<title>{CHATTER}</title><script>a='</p>'</script>{ARTICLE_HTML}<p hidden>x<aside>{CHATTER}",
        f"<article><header><h1>Title</h1>By someone</header>{ARTICLE_HTML[14:]}<footer>Tags</footer>",
        "<div>"
        + "".join(f"<div>{line}</div>" for line in EXPECTED.split("\n"))
        + "</div>",
    ],
)
def test_extracts_article_text_across_layouts(page):
    assert extract_page_text(page) == EXPECTED


def test_handles_html_entities_inline_markup_and_whitespace():
    page = "<p> A&amp;B &lt;i&gt;\n\t<b>bo</b>ld <a href=x>link</a>&#33;<!-- no --> more <br>next"
    assert extract_page_text(page) == "A&B <i> bold link! more\nnext"


def test_gaussian_smoothing_and_two_means_threshold():
    assert gaussian_smooth(np.full(3, 7.0), 2.0) == pytest.approx([7, 7, 7])
    assert gaussian_smooth(np.array([0.0] * 5 + [1] + [0] * 5), 1.0)[
        4:7
    ] == pytest.approx([0.242, 0.399, 0.242], abs=1e-3)
    assert two_means_threshold(np.array([1, 90, 0, 2, 300, 120])) == 90


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(parts):
    assert "\n\n" not in extract_page_text("".join(parts))


def test_handles_edge_case_pages(spark):
    long_text = random_text("long", 100_000)
    rows = [(1, None), (2, ""), (3, f"<nav>{LINKS}</nav>"), (4, "plain"), (4, "plain")]
    rows += [(None, "<div>" * 20_000 + long_text), (5, "<p>a &#" + "9" * 5000 + "; b")]
    pages = make_documents(spark, rows, clashing=True).selectExpr("*", "text AS html")
    result = extract_main_text(pages).select("doc_id", "text").collect()
    expected = [(1, ""), (2, ""), (3, ""), (4, "plain"), (4, "plain"), (5, "a � b")]
    assert sort_rows(result) == [*expected, (None, long_text)]
    assert extract_main_text(pages.limit(0)).collect() == []
