"""Tests for main-text extraction across page layouts. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from termtide.llm import queries
from termtide.llm.html_extraction import extract_main_text
from termtide.llm.html_nodes import extract_text_nodes
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_prose,
    make_sentence,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_rows


def to_html_paragraphs(text: str) -> str:
    return "".join(f"<p>{line}</p>\n" for line in text.split("\n"))


STORY = make_prose(6, 1)
ASIDE = make_sentence(25, 2)
BODY = to_html_paragraphs(STORY)
TEXT = STORY.replace("\n", " ")
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><h4>Reader {n}</h4><p>{make_sentence(30, 10 + n)}</p></div>"
    for n in range(12)
)
LONG_TEXT = make_prose(5000, 3)

PAGES = {
    "semantic": (
        f"<header><h1>Site</h1><p>{ASIDE}</p></header><nav>{MENU_HTML}</nav><main><article><header><h1>Title</h1>"
        f"<p>By someone</p></header>{BODY}<h2>More</h2><ul><li>one<li>two</ul><blockquote>Quoted</blockquote>"
        f'<div class="ad-slot">{ASIDE}</div><aside>{ASIDE}</aside><footer>Filed under news.</footer></article>'
        f'<section id="comments">{COMMENTS_HTML}</section></main><form><p>{ASIDE}</p></form><footer>{ASIDE}</footer>',
        f"Title {TEXT} More one two Quoted",
    ),
    "named containers": (
        f'<div class="page has-sidebar"><div id="cookieNotice">{ASIDE}</div><div class="post"><h1>Title</h1>'
        f'<div class="lead">In short.</div><div class="text">{BODY}</div></div>'
        f'<div class="sidebar">{ASIDE}</div></div>',
        f"Title In short. {TEXT}",
    ),
    "meaningless names": (
        f'<div class="x1">{MENU_HTML}</div><div class="x2"><h1>Title</h1>{BODY}<h3>End</h3>{MENU_HTML}</div>'
        f'<div class="x3"><p>{ASIDE}</p><p>{ASIDE}</p></div><div class="x4">{COMMENTS_HTML}</div><div>{ASIDE}</div>',
        f"Title {TEXT} End",
    ),
    "no cues at all": (
        f"<div>{MENU_HTML}</div><h2>Title</h2><div>{BODY}</div><div>{COMMENTS_HTML}</div><div><p>{ASIDE}</p></div>",
        f"Title {TEXT}",
    ),
    "layout table": (
        f"<table><tr><td>{MENU_HTML}<td>{STORY.replace(chr(10), '<br>')}<td>{ASIDE}<tr><td>Printed today</table>",
        TEXT,
    ),
    "page-wide form": (
        f"<form><nav>{MENU_HTML}</nav><div><h1>Title</h1>{BODY}</div></form>",
        f"Title {TEXT}",
    ),
    "main role in a form": (
        f'<form>{MENU_HTML}<div role="main"><h2>Title</h2>{BODY}</div></form>',
        f"Title {TEXT}",
    ),
    "classes that name subjects": (
        f'<article class="post category-social tag-legal"><h2>Title</h2>{BODY}</article><div id="side">{ASIDE}</div>',
        f"Title {TEXT}",
    ),
    "class that describes the layout": (
        f'<div class="has-sidebar"><div><h1>Title</h1>{BODY}</div><div class="sidebar no-print">{ASIDE}</div></div>'
        f'<div id="comments">{COMMENTS_HTML}</div>',
        f"Title {TEXT}",
    ),
    "wrapper of content and sidebar": (
        f'<div class="content-sidebar-wrap"><article><h2>Title</h2>{BODY}</article><aside>{ASIDE}</aside></div>',
        f"Title {TEXT}",
    ),
    "comments as articles": (
        f'<div class="content"><h1>Title</h1>{BODY}</div>'
        f'<div id="comments">{COMMENTS_HTML.replace("div>", "article>")}</div>',
        f"Title {TEXT}",
    ),
    "heading with an anchor": (
        f'<article>{BODY}<h2 id="social-life">Social life</h2>{BODY}<h2 id="comments">No comments</h2></article>',
        f"{TEXT} Social life {TEXT}",
    ),
    "short last chapter": (
        f'<div class="x1"><h1>Title</h1><section>{BODY}</section><section><h2>End</h2><p>That is all.</section></div>'
        f'<div class="x2">{ASIDE}</div>',
        f"Title {TEXT} End That is all.",
    ),
    "short article": (
        f"<div>{BODY}</div><article><h1>Hi</h1><p>Yes.</article><footer>{ASIDE}</footer>",
        "Hi Yes.",
    ),
    "markup": (
        '<title>No</title><script>var end = "</p>";</script><style>p {}</style><article><p title="a>b">Fi<b>sh</b>'
        ' &amp;\n\t <a href="/">chips</a>,&nbsp;caf&#233; &lt;p&gt;<!-- no --> 1 < 2<br>too<p hidden>No<p><i>Open',
        "Fish & chips, café <p> 1 < 2 too Open",
    ),
    "only furniture": (
        f"<nav>{MENU_HTML}</nav><article></article><footer>{ASIDE}</footer>",
        "",
    ),
    "only links": (MENU_HTML, ""),
    "bare text": ("  Just\nthis 😀 ", "Just this 😀"),
    "tie": (
        '<div class="a">Same size.</div><div class="b">Size same.</div>',
        "Same size. Size same.",
    ),
    "long": (to_html_paragraphs(LONG_TEXT), LONG_TEXT.replace("\n", " ")),
    "deep": ("<article>" + "<div>Down. " * 5000, " ".join(["Down."] * 5000)),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page) for name, (page, _) in PAGES.items()] * 2
    return extract_main_text(
        with_conflicting_columns(
            make_df(spark, rows, "name string, html string"), "text"
        )
    )


@pytest.fixture(scope="module")
def texts(extracted):
    return collect_rows(extracted, "name", "text", "n_chars")


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(texts, name):
    expected = PAGES[name][1]
    assert [row[1:] for row in texts if row[0] == name] == [
        (expected, len(expected))
    ] * 2


def test_preserves_other_columns_without_shuffle(spark, extracted):
    assert_conflicting_columns_preserved(extracted)
    assert "Exchange" not in get_executed_plan(extracted)
    assert collect_rows(extract_main_text(make_df(spark, [], "html string"))) == []


def test_page_texts_query_extracts_every_sample_article(spark, corpus_dir, corpus_sql):
    def get_article_text(page: str) -> str:
        article_html = page[page.index("<article>") : page.index("</article>")]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (i, url, get_article_text(page), len(get_article_text(page)))
        for i, url, page in corpus_sql("FROM pages")
    ]
    assert_same_rows(collect_rows(queries.page_texts(spark, corpus_dir)), expected)


MALFORMED_HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> </div> <div> <h1> </h2> <a href> <b hidden> <script> <![x <!-- </> <? < > x".split()


@given(
    st.lists(
        st.sampled_from(
            [
                *MALFORMED_HTML_FRAGMENTS,
                *' "',
                "&#0;",
                "&#xD800;",
                "<span class=ad>",
                "&#" + "9" * 5000 + ";",
            ]
        )
    )
)
def test_malformed_html_yields_normalized_text_nodes(fragments):
    assert all(
        text == " ".join(text.split()) != "" and text.encode()
        for text, *_ in extract_text_nodes("".join(fragments))
    )
