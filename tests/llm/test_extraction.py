"""Tests for main text extraction from HTML. All pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest

from scanledger.llm import extraction
from scanledger.llm.extraction import (
    extract_main_text,
    parse_main_text,
    smooth,
    threshold,
)
from scanledger.llm.queries import page_texts
from tests.llm.corpus import collect_sorted, prose
from tests.support.tables import make_df, read_records

BLOCKS = ["A title", prose(1, 80), "Short.", prose(2, 60), "The end."]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
BOILERPLATE_TEXT = prose(3, 300)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><div class="cookieBar">{BOILERPLATE_TEXT}</div>
        <main><article>{BODY}<aside>{BOILERPLATE_TEXT}</aside><form><p>Sign up<button>Go</button></form>
        <section id="comments"><article><p>{BOILERPLATE_TEXT}</p></article></section></article></main>
        <footer>{BOILERPLATE_TEXT}</footer>""",
    "no hints": f"""<div>{LINKS}</div><div>We value your visit.</div><div><div class="x1">{BODY}
        </div><div class="x2"><h3>More</h3>{LINKS}</div></div><div class="x3"><div><b>Reader</b>
        <p>{prose(4, 40)}</p></div><div><b>Other</b><p>{prose(5, 30)}</p></div></div>
        <div>All rights reserved.</div>""",
    "titled sidebar": f"""<aside><h1>More</h1><p>{BOILERPLATE_TEXT}</aside><article class="comments-open">
        {BODY}<article><p>{BOILERPLATE_TEXT}</article></article><article><p>{prose(6, 90)}</article>""",
    "unclosed menu": f"<nav>{LINKS}<article>{BODY}</article><footer>{BOILERPLATE_TEXT}",
    "sections": f"""<div><div class="entry-header"><h1>{BLOCKS[0]}</h1></div><section>
        <p>{BLOCKS[1]}<p>{BLOCKS[2]}</section><section><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div>{LINKS}""",
    "flat": f"<html><body>{LINKS}{BODY}{LINKS}<div>All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved.</table>",
    "wrapped in a form": f'<form><div class="has-sidebar">{LINKS}<div>{BODY}</div></div></form>',
    "advert within": "<article>"
    + BODY.replace("<p>Short", f'<div class="ad">{BOILERPLATE_TEXT}</div><p>Short'),
    "blocks as divs": f"{LINKS}<div>"
    + "".join(f"<div>{block}</div>" for block in BLOCKS),
    "line breaks": f"{LINKS}<div>{'<br><br/>'.join(BLOCKS)}</div>{LINKS}",
    "lead apart": f"""{LINKS}<div><h1>{BLOCKS[0]}</h1><div>Print</div><div class="lead">
        <p>{BLOCKS[1]}<p>{BLOCKS[2]}</div><article><p>{BLOCKS[3]}<p>{BLOCKS[4]}</article></div>""",
    "short last section": f"""{LINKS}<main><header><h1>{BLOCKS[0]}</h1></header><section>
        <p>{BLOCKS[1]}<p>{BLOCKS[2]}<p>{BLOCKS[3]}</section><section>{LINKS}<p>{BLOCKS[4]}""",
    "comments by heading": f"<div>{BODY}</div><div><h3>9 Comments</h3>{f'<p>{BOILERPLATE_TEXT}' * 9}</div>",
    "comment list": f'<div>{BODY}<ol class="commentlist"><li><p>{BOILERPLATE_TEXT}</ol></div>',
    "inline advert": f'<article>{BODY} <span class="advert"><b>Buy</b> now</span> </article>',
    "generated names": "<article>" + BODY.replace("<p>", '<p class="c3ad91">'),
    "heading as anchor": BODY.replace(
        "<p>Short.</p>", '<h2 id="related-work">Short.</h2>'
    ),
    "parts in main": f"""{LINKS}<main><h1>{BLOCKS[0]}</h1><div class=part1><p>{BLOCKS[1]}
        <p>{BLOCKS[2]}</div><div class=ad>{BOILERPLATE_TEXT}</div><div class=part2><p>{BLOCKS[3]}
        <p>{BLOCKS[4]}</div></main>""",
    "prose after main": f"<main>{BODY}</main><div>{prose(11, 90)}</div>",
    "short intro": f"""{LINKS}<h1>{BLOCKS[0]}</h1><div><p>{BLOCKS[1]}<p>{BLOCKS[2]}</div>
        <article><p>{BLOCKS[3]}<p>{BLOCKS[4]}</article>""",
    "ids of many words": f"""<div id="cookie-law-info">{BOILERPLATE_TEXT}</div><div>{BODY}
        <div id="div-gpt-ad-1">{BOILERPLATE_TEXT}</div></div><div id="sidebar-first">{prose(12, 90)}</div>""",
    "intro and rest": f"""{LINKS}<div class=intro><h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}</div>
        <div class=rest><div><p>{BLOCKS[2]}<p>{BLOCKS[3]}<p>{BLOCKS[4]}</div></div>{LINKS}""",
    "misnamed wrapper": f"""<header><h1>Site</h1></header><div class="content-sidebar-wrap">
        <article>{BODY.replace("h1", "h2")}</article><div class=sidebar>About us{LINKS}</div></div>
        <div>All rights reserved.</div>""",
    "page-wide form": f'<form>{LINKS}<div>{BODY.replace("h1", "h2")}</div>{LINKS}</form>',
    "sections named by their subject": f"""<article><h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}
        <section id="related-work"><p>{BLOCKS[2]}</section><section id="social-impact">
        <p>{BLOCKS[3]}<p>{BLOCKS[4]}</section><section id="related-posts"><p>{BOILERPLATE_TEXT}</section>""",
    "link in a list": "<article>"
    + BODY.replace("<p>Short.</p>", '<ul><li><a href="/">Short</a>.</ul>'),
    "advert in a paragraph": BODY.replace(
        "The end", 'The <span class="advert">BUY NOW</span> end'
    ),
}

# No class names, ids or semantic tags. Two text columns are joined by a pair of short lines.
COLUMNS = [
    [prose(7, 70), prose(8, 90), "In short."],
    ["And then:", prose(9, 60), prose(10, 80)],
]
BARE_PAGE = (
    f"<div>Welcome to our site</div><div>{LINKS}</div>"
    + "".join(
        f"<div><div>{'</div><div>'.join(column)}</div></div>" for column in COLUMNS
    )
    + f"<div>{LINKS}</div><div><div>Write to us</div><div>All rights reserved.</div></div>"
)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert parse_main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_strips_markup_decodes_entities_and_collapses_whitespace():
    page = """<title>No</title><style>p{}</style><![if x]><![odd><article><script>"</p>"</script>
        <p>One <b>bo</b>ld\n\t <a href="/">link</a> &amp;&#x20AC;&lt;p&gt;<!-- no --><svg><g>no</g>
        </svg><p hidden>No<p style="display: none">No<p><b>Two<ul><li>Three<li>Four</ul></i>
        </div>"""
    assert parse_main_text(page) == "One bold link &€<p>\nTwo\nThree\nFour"


def test_smoothing_keeps_short_line_between_long_lines():
    ratios = np.array([1, 1, 1, 1, 1, 90, 2, 90, 1, 1, 1, 1, 1], float)
    assert ratios[6] < threshold(ratios)
    is_dense = smooth(ratios) >= threshold(smooth(ratios))
    assert is_dense[[0, 5, 6, 7, 12]].tolist() == [0, 1, 1, 1, 0]


@pytest.mark.parametrize(
    "step, idle", [("smooth", lambda x: x), ("threshold", lambda _: 0)]
)
def test_page_without_hints_requires_smoothing_and_threshold(monkeypatch, step, idle):
    assert parse_main_text(BARE_PAGE).split("\n") == sum(COLUMNS, [])
    monkeypatch.setattr(extraction, step, idle)
    assert parse_main_text(BARE_PAGE).split("\n") != sum(COLUMNS, [])


def test_threshold_minimises_variance_over_all_splits():
    values = np.random.default_rng(0).gamma(1, size=200)

    def variance(cutoff):
        upper = values[values >= cutoff]
        return (values[values < cutoff] ** 2).sum() + upper.var() * len(upper)

    assert variance(threshold(values)) == min(map(variance, values))


def test_selects_first_article_on_tie():
    assert (
        parse_main_text(
            "<article><p>one<p>two</article><article><p>six<p>ten</article>"
        )
        == "one\ntwo"
    )


def test_handles_null_empty_long_nested_and_duplicate_pages(spark):
    paragraphs = [f"Paragraph {n}." for n in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><article></article><footer>Legal</footer>", ""),
        (
            f"<form><p>Sign up</form><div class=sidebar><h3>About</h3><p>{BOILERPLATE_TEXT}</div>",
            "",
        ),
        *[("just text", "just text")] * 2,
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>cut off" + "<a " * 40_000, "cut off"),
        ("&#" + "9" * 5_000 + "; &amp", "\ufffd &"),
    ]
    rows = [(index, page, "old") for index, (page, _) in enumerate(cases)]
    actual = collect_sorted(
        extract_main_text(make_df(spark, "place int, html string, text string", rows))
    )
    assert [row[1:] for row in actual] == cases


def test_extracts_article_blocks_from_sample_pages(spark, corpus):
    expected = {}
    for page in read_records(corpus, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {row[0]: row[1:] for row in page_texts(spark, corpus).collect()} == expected
