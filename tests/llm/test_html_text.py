"""All pages built in this module are synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from exportlake.llm import html_text, queries
from exportlake.sizing import create_control_df
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, read_rows

BLOCKS = ["A title", generate_text(1, 70), "Short.", generate_text(2, 90), "End."]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
ASIDE = f"<p>{generate_text(3, 200)}</p>"
COMMENTS = "".join(
    f'<div class="c1"><a href="/u">user</a><p>{generate_text(n, 30)}</p></div>'
    for n in range(10, 22)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>"
    f"<section>{COMMENTS}</section></main><aside>{ASIDE}</aside><footer>{ASIDE}</footer>",
    "named": f'<div id="cookieNotice">{ASIDE}</div><div class="page has-sidebar"><div class="post">{ARTICLE}'
    f'<div class="share-bar">Share this</div></div><div id="comments"><article>{ASIDE}</article></div></div>',
    "nameless": f"<div>{LINKS}</div><div>We use cookies.</div><div><div>{ARTICLE}{LINKS}</div><div>{COMMENTS}</div>"
    f"</div><div><p>{generate_text(4, 15)}</p></div>",
    "table": f"<table><tr><td>{LINKS}<td>{'<br><br>'.join(BLOCKS)}<td>{generate_text(5, 12)}</table>",
    "flat": f"{LINKS}<div>Buy now</div>{LINKS}{ARTICLE}<div>All rights reserved</div>",
    "divs": f"{LINKS}<div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div><div>Imprint</div>",
    "sections": f"{LINKS}<div><h1>{BLOCKS[0]}</h1><section><p>{BLOCKS[1]}<p>{BLOCKS[2]}</section>"
    f"<section><p>{BLOCKS[3]}</section><p>{BLOCKS[4]}</div>",
    "interrupted": f"<form><main><article><header><h1>{BLOCKS[0]}</h1><p>By someone</header><p>{BLOCKS[1]}"
    f'<div class="ad">{ASIDE}</div><p>{BLOCKS[2]}<script>a = "<p>b</p>"</script><style>p {{}}</style>'
    f"<form>Subscribe <input></form><p>{BLOCKS[3]}<p hidden>Unseen<p>{BLOCKS[4]}<!-- note --></article></main></form>",
}


def pages(spark, rows):
    return with_conflicting_columns(
        create_control_df(
            spark, rows, "page_id long, url string, html string, text string"
        )
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<html><head><title>Site</title></head><body class='menu-open'>{LAYOUTS[layout]}</body></html>"
    assert html_text.main_text(page).split("\n") == BLOCKS


def test_handles_html_entities_whitespace_and_inline_markup():
    page = (
        '<article><p> a&amp;b &lt;p&gt;\n\tcaf&#233; <b>bo</b>ld <a href="/">link</a> '
    )
    page += '<p><a href="/">only</a><li>x<li>y'
    assert html_text.main_text(page) == "a&b <p> café bold link\nonly\nx\ny"


FRAGMENTS = '< > </ <! <![ <!-- <? & &#x; &#99999999999; " = / p div article td li a text'.split()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_trimmed_lines(fragments):
    text = html_text.main_text("".join(fragments))
    assert text == "" or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_articles_from_example_pages(spark, data_root):
    expected = []
    for page in read_rows(data_root / "sf0.1", "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("<p>|<br>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, str(data_root / "sf0.1")), expected)


def test_extract_main_text_handles_edge_case_rows(spark):
    paragraphs = [generate_text(n, 20) for n in range(10_000)]
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (None, "u", f"<nav>{LINKS}</nav>", ""),
        *2 * [(3, "u", "plain 😀", "plain 😀")],
        (4, "u", "<div><b>" * 20_000 + "<p>".join(paragraphs), "\n".join(paragraphs)),
        (5, "u", "a &#" + "9" * 5000 + "; b &#" + "0" * 5000 + "65;", "a � b A"),
    ]
    result_df = html_text.extract_main_text(
        pages(spark, [(*case[:3], "extra") for case in cases])
    )
    assert_same_rows(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )
    assert html_text.extract_main_text(pages(spark, [])).collect() == []
