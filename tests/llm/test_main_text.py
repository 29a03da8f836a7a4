"""Main text extraction tests. All pages, reader comments and malformed markup are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import generate_text, stored
from tests.support import values

FIRST, SECOND, THIRD, ASIDE = (
    generate_text(seed, 50).replace("\n", " ") for seed in range(4)
)
BODY = f"<p>{FIRST}</p><h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}<p>Yes.</p><p>{THIRD}</p>"
BLOCKS = ["Title", FIRST, "Part", "one", "two", SECOND, "Yes.", THIRD]
LINKS = "<ul>" + "<li><a href='/'>A link to another page</a></li>" * 30 + "</ul>"

LAYOUTS = {
    "semantic tags": f"""
        <header><h1>Site</h1></header><nav>{LINKS}</nav>
        <main><article><header><h1>Title</h1><p>By somebody</p></header>{BODY}
        <aside>{ASIDE}</aside><form><label>Mail</label><input></form><footer>Tags</footer>
        <article><p>{ASIDE}</p></article></article></main><footer>{ASIDE}</footer>""",
    "class names": f"""
        <div class="cookie-bar"><p>{ASIDE}</p></div><div class="page has-sidebar">
        <div class="post"><h1>Title</h1><div class="post-text">{BODY}<div class="adSlot">Buy!</div>
        </div></div><div id="comments"><p>{ASIDE}</p><p>{ASIDE}</p></div></div>""",
    "no hints": f"""
        <div>{LINKS}</div><div><p>We use cookies, as everybody does.</p></div>
        <div><div><h1>Title</h1>{BODY}</div><div><h3>Also</h3><p>{ASIDE[:150]}</p></div></div>
        <div><p>All rights reserved.</p></div>""",
    "a table": f"""
        <table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<tr><td>Made with a table, sorry.</table>""",
    "one form": f"<form><div class='menu'>Home</div><div><h1>Title</h1>{BODY}</div></form>",
    "longer comments": f"""
        <article><h1>Title</h1>{BODY}</article><div>{f"<div><p>{ASIDE}</p></div>" * 8}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&#33;&#x21; &eacute;\n\t c<b>d</b><br>e", "a &lt; b!! é cd e"),
        ("<div>one<br> <br>two<hr>three</div>", "one\n\ntwo\n\nthree"),
        (
            "<title>t</title><SCRIPT>x = '</p>'</SCRIPT ><style>p {}</style>1 < 2",
            "1 < 2",
        ),
        ("<p title='a > b'>c<!-- <p>d</p> -->e<span hidden>f</span><a href=", "ce"),
        (
            "<article></article><nav>Home</nav><footer>Some words, and more.</footer>",
            "",
        ),
        ("<div class='ad'>Longer than the article.</div><article>Hi</article>", "Hi"),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(8),
)
def test_strips_markup_and_normalizes_whitespace(page, text):
    assert main_text(page) == text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< </ > /> p li td a h1 article nav <!-- = ' & x".split() + [" "]
        )
    )
)
def test_handles_malformed_markup(parts):
    blocks = main_text("".join(parts)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_returns_one_result_per_input_row(spark):
    long_page = f"<article>{f'<p>{FIRST}' * 5000}</article>"
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "v", "<p>x")] * 2,
        (3, "", long_page),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = pages_df.selectExpr("*", "0 AS text", "0 AS _utf8")
    assert values(extract_main_text(pages_df), "page_id", "url", "text") == [
        (None, "u", ""),
        (1, None, ""),
        *[(2, "v", "x")] * 2,
        (3, "", "\n\n".join([FIRST] * 5000)),
    ]
    assert extract_main_text(pages_df.filter("false")).collect() == []


def test_extracts_article_elements_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in stored(sample_dir, "pages", "page_id", "url", "html"):
        parts = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result = queries.page_articles(spark, sample_dir)
    assert values(result, *result.columns) == sorted(expected)
