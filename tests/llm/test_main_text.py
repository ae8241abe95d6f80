"""Test main text extraction. All pages, user comments and malformed markup are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymart.llm import jobs
from staymart.llm.main_text import extract_main_text, extract_page_text
from tests.compare import assert_same_rows
from tests.llm.rows import generate_text, table

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 60, "de")
OTHER = generate_text(3, 60)
LINKS_HTML = "<ul>" + "<li><a href='/x'>Some page</a>" * 4 + "</ul>"
BODY_HTML = f"<h1>A title</h1><p>{FIRST}<p>Short.<h2>More</h2><p>{SECOND}<p>The end."
ARTICLE_TEXT = f"A title\n{FIRST}\nShort.\nMore\n{SECOND}\nThe end."

LAYOUTS = {
    "tags": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{BODY_HTML}
        <aside>{OTHER}</aside><form><p>{OTHER}</form><footer>By us</footer></article>
        <section id=comments><article><p>{OTHER}</article></section></main>""",
    "classes": f"""<body class="nav-open"><div class="site-header">Site</div>
        <div class="cookieBanner">{OTHER}</div><div class="layout has-sidebar">
        <div class="entry-content">{BODY_HTML}<div class=ad>{OTHER}</div>{LINKS_HTML}</div>
        <div id=sidebar><p>{OTHER}</div></div>""",
    "no hints": f"""<div>Welcome</div>{LINKS_HTML}<div>{BODY_HTML}</div><div>Buy now</div>{LINKS_HTML}
        <div>© The site</div><h3>2 comments</h3><div><p>{OTHER}</div>""",
    "tables": f"<table><tr><td>Menu{LINKS_HTML}<td>{BODY_HTML}<tr><td>{LINKS_HTML}<td>Imprint</table>",
    "wrapped in a form": f"<form>{LINKS_HTML}<div>{BODY_HTML}</div><div class=footer>{OTHER}</div></form>",
    "title above the marks": LINKS_HTML
    + BODY_HTML.replace("</h1>", "</h1><div class=post-body>"),
    "unmarked comments": f"<main><p>Sale<article>{BODY_HTML}</article><div><p>{OTHER}</div></main>",
    "marked teaser": f"<div>{BODY_HTML}</div>{LINKS_HTML}<article><p>Read this next</article>",
    "misleading wrapper": f"<div class=content-sidebar-wrap><main>{BODY_HTML}</main>{LINKS_HTML}</div>",
    "comments as articles": f"<article>{BODY_HTML}</article><div><article><p>{OTHER}</article></div>",
    "teasers as articles": f"<article><h2>Next</h2><p>{OTHER}</article><article>{BODY_HTML}</article>",
    "inline adverts": f"""<article>{BODY_HTML} <span class=ad><b>Buy</b> now</span></p>
        <ins class=adsbygoogle>Sale</ins><div>Advertisement</div><a class=share>Share</a>""",
    "custom elements": f"""<article>{BODY_HTML}</p><cookie-banner>Accept<p>{OTHER}</cookie-banner>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "opening",
    ["<form>", "<div class=content-sidebar-wrap>", "<article class='x comments-open'>"],
)
def test_detects_content_wrapper_with_h2_title(opening):
    assert (
        extract_page_text(LINKS_HTML + opening + BODY_HTML.replace("h1>", "h2>"))
        == ARTICLE_TEXT
    )


def test_long_boilerplate_with_heading_is_not_a_content_wrapper():
    sidebar = f"<div class=sidebar><h2>About us</h2><p>{OTHER}<p>{OTHER}</div>"
    assert extract_page_text(f"<article>Brief.</article>{sidebar}") == "Brief."
    assert extract_page_text(f"<div>{FIRST}</div>{sidebar}") == FIRST
    assert (
        extract_page_text(f"<div id=comments><h2>Comments</h2><p>{OTHER}</div>") == ""
    )


def test_teaser_with_h1_does_not_replace_article():
    teaser = "<article><h1><a href=/next>Next</a></h1><p>Read on</article>"
    assert FIRST in extract_page_text(f"<article><p>{FIRST}</article>{teaser}")


@pytest.mark.parametrize("tag", ["p", "div"])
@pytest.mark.parametrize(
    "sentence", ["Река течёт мимо старого города. ", "河水流过古老的城市。"]
)
def test_extracts_unmarked_article_in_language_without_stop_words(tag, sentence):
    text = (sentence * 25).strip()
    page = f"{LINKS_HTML}<div><h1>Title</h1>{f'<{tag}>{text}</{tag}>' * 2}</div>{LINKS_HTML}<p>Imprint"
    assert extract_page_text(page) == f"Title\n{text}\n{text}"


def test_short_unmarked_article_requires_title():
    page = f"{LINKS_HTML}<div><h1>Closed</h1><p>Back soon.<p>Thanks.</div>{LINKS_HTML}<p>Imprint"
    assert extract_page_text(page) == "Closed\nBack soon.\nThanks."
    assert extract_page_text(page.replace("<h1>Closed</h1>", "")) == ""


def test_drops_keyword_lists_when_page_has_prose():
    assert (
        extract_page_text(
            f"<div>{FIRST}</div>{LINKS_HTML}<div>{'cheap hotels ' * 30}</div>"
        )
        == FIRST
    )


def test_keeps_lists_and_quotes_at_unmarked_article_boundaries():
    body = f"<blockquote><p>Motto</blockquote><p>{FIRST}<ul><li>one<li>two</ul><pre>x = 1</pre>"
    page = (
        f"{LINKS_HTML}<div>{body}</div><div><ul><li>Open daily</ul></div>{LINKS_HTML}"
    )
    assert extract_page_text(page) == f"Motto\n{FIRST}\none\ntwo\nx = 1"


def test_classifies_short_blocks_by_adjacent_blocks():
    page = f"{LINKS_HTML}<div>one</div>{LINKS_HTML}<div>{FIRST}</div><div>two</div><div>{SECOND}</div>"
    assert (
        extract_page_text(f"{page}<div>three</div>{LINKS_HTML}")
        == f"{FIRST}\ntwo\n{SECOND}"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;lt; &#x41;&eacute; \n\t b<i>c</i> 1 < 2", "a &lt; Aé bc 1 < 2"),
        ("a<br>b<br> <br/>c", "a b\nc"),
        ("a<script>x = '</p><p>no'</script><style>p{}</style><!-- <p>no -->b", "ab"),
        ("<p title='x > y'>a</span></div><p hidden>no<p style='display: none'>no", "a"),
        ("<header><h1><a href=/>Title</a></h1></header>R&D", "Title\nR&D"),
        ("a<![oops]>b<p class='cut", "ab"),
        (f"a&#{'9' * 5000};&#{'0' * 5000}65;", "a\ufffdA"),
        ("<div><b>" * 20_000 + "deep", "deep"),
        ("a</p>b", "a\nb"),
        ("<pre>x = 1 <span class=comment># why</span></pre>", "x = 1 # why"),
    ],
    ids=range(10),
)
def test_parses_markup_edge_cases(markup, text):
    assert extract_page_text(f"<title>no</title><article>{markup}") == text


HTML_FRAGMENTS = [
    *"<>/&#;!-[\"'= \n",
    "<p>",
    "</p>",
    "<a href>",
    "<li>",
    "<main>",
    "<form>",
    "<h1>",
    FIRST,
]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_markup_yields_normalised_non_empty_lines(markup):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_page_text(markup).splitlines()
    )


def test_edge_case_rows_and_empty_input(spark):
    def extract_from_rows(rows):
        pages_df = table(
            spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
        )
        return extract_main_text(pages_df)

    long_html = f"<p>{FIRST}" * 3000
    page = (None, None, LAYOUTS["tags"])
    rows = [
        (1, "u", None),
        (2, "u", ""),
        (3, "u", LINKS_HTML),
        (4, "u", long_html),
        page,
        page,
    ]
    texts = ["", "", "", "\n".join([FIRST] * 3000), ARTICLE_TEXT, ARTICLE_TEXT]
    assert_same_rows(
        extract_from_rows(rows), [(*row[:2], text) for row, text in zip(rows, texts)]
    )
    assert extract_from_rows([]).collect() == []


def test_job_extracts_text_of_article_elements(spark, sample_market):
    expected = []
    for page in spark.read.parquet(f"{sample_market}/pages.parquet").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(jobs.page_main_text(spark, sample_market), expected)
