"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stridelake.llm import queries
from stridelake.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from tests.llm.corpora import bag, prose, with_clashing_columns
from tests.sheets import frame

BLOCKS = ["A headline", prose(1, 70), "Yes.", prose(2, 40), "The end."]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = f"<ul>{'<li><a href=/>Section</a></li>' * 6}</ul>"
NOISE = prose("noise", 45)
COMMENTS = f"<div><b>Reader</b><p>{NOISE}</p><a href=#>Reply</a></div>" * 4

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{NOISE}</p></header><nav>{MENU}</nav>
        <main><article><header>{HEADLINE}<p>By somebody</p></header>{BODY}<footer>{NOISE}</footer>
        <section id=comments><article><p>{NOISE * 9}</p></article></section></article></main>
        <aside><p>{NOISE}</p></aside><form><label>{NOISE}</label><button>Send</button></form>""",
    "named divisions": f"""<body class=has-sidebar><div class=cookieNotice><p>{NOISE}</p></div>{MENU}
        <div class=post>{HEADLINE}{BODY.replace("<p>Yes", f"<div class=ad-slot>{NOISE}</div><p>Yes")}</div>
        <div class=comment-list>{COMMENTS}</div><div role=contentinfo>{NOISE}</div>""",
    "nameless divisions": f"""<div>We use cookies. <a href=#>Fine</a></div><div>{MENU}</div>
        <div><div>{HEADLINE}{BODY}</div><div><h3>More</h3>{MENU}</div></div>
        <div><h3>4 comments</h3>{COMMENTS}</div><div>&copy; Somebody</div>""",
    "nameless sidebar of prose": f"""<div><div><h3>About</h3><p>{NOISE}</p><p>{NOISE}</p></div>
        <div>{HEADLINE}{BODY}</div><div>{MENU}<p>{NOISE}</p><p>{NOISE}</p></div></div>""",
    "headline apart": f"<div>{MENU}</div><div>{HEADLINE}<div>3 May</div><div class=x>{BODY}</div></div>",
    "table": f"<table><tr><td colspan=2>Site<tr><td>{MENU}<p>Our motto.<td>{HEADLINE}{BODY}<tr><td>&copy; Us</table>",
    "all in one form": f"<form><nav>{MENU}</nav><div>{HEADLINE}{BODY}</div></form>",
    "bare": f"<div>Buy now</div>{HEADLINE}{BODY.replace('</p>', '')}<div>&copy; Somebody</div>",
    "line breaks": f"<div>{MENU}</div><div>{HEADLINE}{'<br><br>'.join(BLOCKS[1:])}</div><div>&copy; Somebody</div>",
    "divisions as paragraphs": f"{MENU}<div>{HEADLINE}{BODY.replace('p>', 'div>')}</div><div>&copy; Somebody</div>",
    "wrapped paragraphs": f"{MENU}<div>{HEADLINE}{re.sub('<p>.*?</p>', r'<div class=b>\g<0></div>', BODY)}</div>",
    "sections of the page": f"<section>{HEADLINE}{BODY}</section><section>{f'<p>{NOISE}</p>' * 9}</section>",
    "sections of the text": f"<div>{HEADLINE}{BODY.replace('<p>Yes', '<section><p>Yes')}</section></div>{COMMENTS}",
    "comments in the same division": f"{MENU}<div>{HEADLINE}{BODY}<h3>What readers say</h3>{COMMENTS}</div>",
    "site name as first heading": f"<div><h1>Site</h1><p>Our motto.</p></div>{MENU}<div>{HEADLINE}{BODY}</div>",
    "teasers as articles": f"<div>{HEADLINE}{BODY}</div><div>{'<article><p>Read this too.</p></article>' * 3}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Tab</title><style>p{}</style><script>t = "</p><p>code"</script></head><!-- <p>note</p> -->'
    assert (
        main_text(f"<!DOCTYPE html><html>{head}{LAYOUTS[layout]}").split("\n") == BLOCKS
    )


@pytest.mark.parametrize("lead_words", [20, 60, 300])
@pytest.mark.parametrize(
    "after",
    ["", f"<h3>What readers say</h3>{COMMENTS}", f"<div>{MENU}<p>{NOISE}</p></div>"],
)
@pytest.mark.parametrize(
    "parts",
    [
        "<div class=lead>{lead}</div><div class=body>{body}</div>",
        "{lead}<div class=body>{body}</div>",
        "<div class=lead>{lead}</div>{body}",
        "<div class=lead>{lead}</div><div class=ad><p>Buy now</p></div><div><div class=body>{body}</div></div>",
    ],
)
def test_extracts_lead_and_body_from_separate_containers(parts, after, lead_words):
    lead = prose("lead", lead_words)
    body = [prose(3, 90), *BLOCKS[1:]]
    text = parts.format(
        lead=f"<p>{lead}</p>", body="".join(f"<p>{block}</p>" for block in body)
    )
    for page in (
        f"{HEADLINE}{text}{after}",
        f"{MENU}<div>{HEADLINE}{text}{after}</div><div><p>{NOISE}</p></div>",
    ):
        assert main_text(f"{page}<div>&copy; Somebody</div>").split("\n") == [
            BLOCKS[0],
            lead,
            *body,
        ]


def test_title_distinguishes_headline_from_site_name():
    page = f"""<title>{BLOCKS[0]} | Site</title><div><h1>Site</h1><p>{NOISE}</p></div>
        <div><header><h2>{BLOCKS[0]}</h2></header>{BODY}</div><div>{f"<p>{NOISE}</p>" * 9}</div>"""
    assert main_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize("level", ["h1", "h2"])
def test_excludes_header_when_title_is_only_site_name(level):
    page = f"<title>Site</title><header><h1>Site</h1></header><div>{HEADLINE.replace('h1', level)}{BODY}</div>"
    assert main_text(page).split("\n") == BLOCKS


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> a &amp;lt; b&#33;\n\t<b>bo</b>ld <a href=/>link</a><br>next<p hidden>no</p><li>&eacute;"
    assert main_text(page) == "a &lt; b! bold link\nnext\né"


def test_smoothing_and_clustering():
    smoothed = smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), sigma=1)
    assert smoothed.sum() == pytest.approx(1) and smoothed[2] / smoothed[
        3
    ] == pytest.approx(np.exp(-0.5))
    assert cluster_threshold(np.array([9.0, 1, 0, 8, 2, 10])) == 8


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&x ",
                "<![",
                "<!--",
                "&#x",
                *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
            ]
        )
    )
)
def test_malformed_html_yields_normalized_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [prose(i, 30) for i in range(5000)]
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "plain 😀": "plain 😀",
        f"&#{'9' * 5000};": "�",
        "<div><b>" * 20_000 + "deep": "deep",
        "<p>".join(["", *paragraphs]): "\n".join(paragraphs),
    }
    pages = frame(
        spark,
        [(None, None, page) for page in expected] * 2,
        "page_id bigint, url string, html string",
    )
    extracted_df = extract_main_text(with_clashing_columns(pages))
    assert bag(extracted_df) == Counter(
        [(None, None, text, len(text)) for text in expected.values()] * 2
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_extracts_articles_from_generated_pages(spark, tables):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>|<br>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = queries.read_table(spark, tables, "pages").collect()
    expected = Counter(
        (page.page_id, page.url, extract_article(page.html)) for page in pages
    )
    assert bag(queries.page_texts(spark, tables), "page_id", "url", "text") == expected
