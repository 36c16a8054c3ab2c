"""Test main text extraction on synthetic HTML pages with known article content."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelworks.llm.main_text import TextDensities, extract_main_text, main_text
from parcelworks.llm.page_tree import parse_page
from tests.llm.made_up import make_documents_df, generate_text
from tests.support import assert_same_rows

_rng = random.Random(9)
PARAGRAPHS = [generate_text(_rng, size) for size in (60, 3, 45, 80)]
ARTICLE_HTML = "".join(f"<p>{text}</p>\n" for text in PARAGRAPHS)
SECTIONS_HTML = "".join(f'<div class="part"><p>{text}</p></div>' for text in PARAGRAPHS)
EXPECTED_TEXT = " ".join(["The title", *PARAGRAPHS])
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(_rng, 90)}</p></div>" for n in range(6)
)
HEAD_HTML = '<!DOCTYPE html><html><head><title>Tab</title><script>var end = "</p>";</script><style>p {}</style></head>'

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><div class="ad">Buy now</div>
        <main><article><header><h1>The title</h1></header>{ARTICLE_HTML}<aside>Aside</aside><footer>Tags</footer></article>
        <section id="comments">{COMMENTS_HTML}</section></main><footer>Imprint</footer>""",
    "class names": f"""<div id="page" class="has-sidebar"><div class="site-header">Site</div>
        <div class="cookieNotice"><p>{generate_text(_rng, 50)}</p></div><div class="post"><h1>The title</h1>{ARTICLE_HTML}
        <div class="share-box">Share this</div><form><label>Mail</label><input></form></div>
        <div class="comment-list">{COMMENTS_HTML}</div></div>""",
    "nameless": f"""<div>{LINKS_HTML}</div><div>A word from our partners</div>
        <div><div><h1>The title</h1>{ARTICLE_HTML}<div>{LINKS_HTML}</div></div><div><h3>More</h3>{LINKS_HTML}</div></div>
        <div>Printed in 2020. <a href="/terms">Terms</a></div>""",
    "nameless comments": f"<div>{LINKS_HTML}</div><div><h1>The title</h1>{ARTICLE_HTML}</div><div><h3>Replies</h3>{COMMENTS_HTML}</div>",
    "long notice": f"<div><p>{generate_text(_rng, 250)}</p></div><div><div><h1>The title</h1></div>{ARTICLE_HTML}</div>",
    "parts": f"<div>{LINKS_HTML}</div><div><h1>The title</h1>{SECTIONS_HTML}</div><div>Imprint</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td><h1>The title</h1>{'<br>'.join(PARAGRAPHS)}<tr><td>Imprint</table>",
    "title apart": f"<div>{LINKS_HTML}</div><div><h1>The title</h1><div>{ARTICLE_HTML}</div></div><div>Imprint</div>",
    "all in a form": f'<form id="page"><div>{LINKS_HTML}</div><div><h1>The title</h1>{ARTICLE_HTML}</div></form>',
    "unclosed": f"<nav>{LINKS_HTML}</nav><article><h1>The title</h1>{ARTICLE_HTML.replace('</p>', '<b>')}",
    "two regions": f"""<div>{LINKS_HTML}</div><div><h1>The title</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}
        <p>{PARAGRAPHS[2]}</div><div>{LINKS_HTML}</div><div><p>{PARAGRAPHS[3].replace(". ", ".<p>", 3)}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_main_text(f"{HEAD_HTML}<body>{LAYOUTS[layout]}</body></html>")
        == EXPECTED_TEXT
    )


def test_densities_match_manual_calculation():
    densities = TextDensities(
        parse_page(
            f'<div><p>{"a" * 60}</p><p>{"b" * 30}<a href="/">{"c" * 10}</a></p></div>'
        )
    )
    first_density = 60 * math.log(60) / math.log(math.log(0.1 * 60 + math.e))
    second_density = (
        40 * math.log(40 / 10) / math.log(math.log(40 / 30 * 10 + 0.1 * 40 + math.e))
    )
    body_density = (
        100
        / 4
        * math.log(100 / 10 * 4)
        / math.log(math.log(100 / 90 * 10 + 0.1 * 100 + math.e))
    )
    assert densities.density[2:4] == pytest.approx([first_density, second_density])
    assert densities.density_sum[1] == pytest.approx(first_density + second_density)
    assert densities.threshold == pytest.approx(body_density) and set(
        densities.content_regions()
    ) == {1}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>un<b>bro</b>ken &amp;lt; caf&eacute;&#33;&#x3f;</p>",
            "unbroken &lt; café!?",
        ),
        (
            "<p> a \n\t b<br>c</p><p>d</p><ul><li>e<li>f</ul><!-- <p>no</p> -->",
            "a b c d e f",
        ),
        (
            '<article><p>See <a href="/x">this rather long link</a>.<p hidden>no</article>',
            "See this rather long link.",
        ),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(html, text):
    assert extract_main_text(html) == text


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <!-- <p> </p> <div> </div> <li> <td> </b> <a &# x; word".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "  " not in extract_main_text("".join(fragments))


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>word" * 30_000, "word " * 29_999 + "word"),
    ]
    cases += [(LAYOUTS["semantic"], EXPECTED_TEXT)] * 2
    extracted_df = make_documents_df(spark, [(None, html) for html, _ in cases]).select(
        "text", main_text("text")
    )
    assert_same_rows(extracted_df.collect(), cases)
    assert make_documents_df(spark, []).select(main_text("text")).collect() == []
