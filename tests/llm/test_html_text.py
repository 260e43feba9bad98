"""Test that main-text extraction returns the exact article from various synthetic layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tensortables.llm import queries
from tensortables.llm.html_text import extract, extract_main_text
from tests.llm.corpora import generate_text, read_stored_rows, table

BLOCKS = [
    "A headline",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 40),
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Link number {n}</a>" for n in range(12))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>Reader</b><p>{generate_text(n, 200)}</p></div>" for n in range(5)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{HEADLINE}"
    f"</header>{BODY}<footer>Tags</footer></article></main><aside>{generate_text(9, 500)}</aside>",
    "unnamed": f"<div>{LINKS}</div><div>Buy this now</div><div>{HEADLINE}{BODY}</div>"
    "<div>All rights reserved. <a href='/'>Imprint</a></div>",
    "long comments": f"<div class='post'>{HEADLINE}{BODY}</div><div id='comments'>{COMMENTS}</div>",
    "comments after an article": f"<article>{HEADLINE}{BODY}</article><div>{COMMENTS}</div>",
    "unmarked comments": f"{LINKS}<div>{HEADLINE}{BODY}</div><div>{COMMENTS}</div>",
    "own header": f"{LINKS}<div><div class='post-header'>{HEADLINE}</div>{BODY}</div>",
    "headline apart": f"{LINKS}<div>{HEADLINE}<div class='text'>{BODY}</div></div>",
    "sections": f"{LINKS}<div>{HEADLINE}<section>{''.join(PARAGRAPHS[:2])}</section>"
    f"<section>{''.join(PARAGRAPHS[2:])}</section></div>",
    "table": f"<table><tr><td>{LINKS}<td>{'<br><br>'.join(BLOCKS)}<tr><td>Contact us</table>",
    "things inside": f"<div>{HEADLINE}<div class='adBox'>Buy</div><script>a='<p>'</script>{BODY}"
    f"<form><label>Name</label><input></form><p hidden>Unseen</p><!-- <p>No</p> -->{LINKS}</div>",
    "wrappers": f"<form><div class='has-sidebar'><div>{HEADLINE}{BODY}</div></div></form>",
    "unclosed tags": f"<NAV>{LINKS}</NAV><DIV>{HEADLINE}"
    + "<P><B>".join(["", *BLOCKS[1:]]),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    head = (
        "<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head><body>"
    )
    assert extract_main_text(head + LAYOUTS[layout]) == " ".join(BLOCKS)


def test_handles_html_entities_inline_markup_and_whitespace():
    page = "<p> caf&eacute;\n\t&amp;&#32;<b>t</b>ea &lt;b&gt; <a href=x>a link</a>.<p>&#x1F600;"
    assert extract_main_text(page) == "café & tea <b> a link. \U0001f600"


FRAGMENTS = (
    "<p> </p> <a> </a> <div> </div> <li> <svg> <br/> </body> <nav> <h1> <article> <![x[ <!-- --> "
    "<script> &#99999999999; < > word"
).split()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    pages = [
        None,
        "",
        "<nav>a</nav>",
        "<div>" * 20_000 + "deep",
        f"<p>{long_text}",
        "\U0001f600",
    ]
    expected = ["", "", "", "deep", long_text, "\U0001f600"]
    schema = "page_id bigint, url string, html string"
    df = table(spark, [(None, None, page) for page in pages * 2], schema)
    assert sorted(extract(df).collect()) == sorted(
        (None, None, t, len(t)) for t in expected * 2
    )
    assert extract(df.limit(0)).collect() == []


def test_query_returns_every_stored_article(spark, medium_dir):
    def extract_article_text(page):
        article_html = re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_stored_rows(medium_dir, "pages")
    }
    result_df = queries.main_texts(spark, medium_dir).select("page_id", "text")
    assert dict(result_df.collect()) == expected
