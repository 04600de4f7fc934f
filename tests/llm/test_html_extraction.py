"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest

from loadledger.llm.html_extraction import extract_main_text, main_text
from loadledger.llm.queries import page_texts
from loadledger.llm.tables import read_corpus
from tests.llm.corpus import collect_by_id, with_extra_columns
from tests.support import make_df, collect_rows

FIRST_PARAGRAPH = "The river rose in the night, covered the road, and reached the first houses by morning."
SECOND_PARAGRAPH = "Nobody was hurt, although the school, the mill and two barns stayed closed for a week."
BOILERPLATE = (
    "Well, well, well, that is, of course, exactly what I, for one, had always said would happen here. "
    * 5
)
LINKS = "".join(
    f'<li><a href="/{number}">Another story, number {number}</a>' for number in range(9)
)
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Flood {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><footer>{BOILERPLATE}</footer>",
    "named": f"<div id=cookieNotice>{BOILERPLATE}</div><div class=post>{BODY}</div><div class=side-bar><p>{BOILERPLATE}</div>",
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div><div>Buy now</div></div><div>Since 1999</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Since 1999</table>",
    "bare": f"<title>Flood</title>{BODY}<ul>{LINKS}</ul>",
    "breaks": f"<div><a href=/>Home</a></div><div>Flood<br>{FIRST_PARAGRAPH}<br><br>Yes.<br/>{SECOND_PARAGRAPH}</div><div>Since 1999</div>",
    "divs": f"<ul>{LINKS}</ul><div>{BODY.replace('p>', 'div>')}</div><div>Since 1999</div>",
    "siblings": f"<h1>Flood</h1><div><p>{FIRST_PARAGRAPH}<p>Yes.</div><div class=ad>{BOILERPLATE}</div><div><p>{SECOND_PARAGRAPH}</div>",
    "sections": f"<article><header><h1><a href=/>Flood</a></h1>By a reporter</header><section><p>{FIRST_PARAGRAPH}<p>Yes."
    f"</section><aside>{BOILERPLATE}</aside><section><p>{SECOND_PARAGRAPH}</section></article>",
    "comments": f'<main>{BODY}<section id="comments"><article><p>{BOILERPLATE}<p>{BOILERPLATE}</article></section></main>',
    "wrapped": f'<body class="has-sidebar"><form><div class="sidebar-layout"><main>{BODY}</main></div></form>',
    "inner clutter": f'<article>{BODY}<form><p>{BOILERPLATE}</form><p hidden>x<p style="display: none">y</p>'
    f'<span class="share"><span>a</span>b</span><script>"</p><p>"</script><style>p{{}}</style><!-- <p>z --></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(f"<!DOCTYPE html><html>{LAYOUTS[layout]}</html>") == ARTICLE


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<p>un<b>break</b>able &amp;amp; &#x41;&#66; &lt;p&gt;\n\t x",
            "unbreakable &amp; AB <p> x",
        ),
        ('<P TITLE="a > b">1 < 2<p><b>open<br><p>cut <a href="', "1 < 2 open cut"),
        (
            "<p>see <a href=x>this</a> too<p><a href=y>only a link</a>",
            "see this too only a link",
        ),
        ('<pre><span class="comment"># kept</span></pre>', "# kept"),
        ("no markup at all", "no markup at all"),
        ('<div class="ad">Buy</div><article></article>', ""),
        (f"<p>&#{'9' * 5000};</div></p></p>", "�"),
    ],
    ids=["references", "broken", "links", "code", "plain", "no article", "absurd"],
)
def test_handles_markup_edge_cases(source, text):
    assert main_text(source) == text


def test_handles_edge_case_rows_and_long_nested_or_adversarial_pages(spark):
    sources = [
        None,
        "",
        "<p>a",
        "<p>a",
        "<div>" * 30_000 + "deep",
        "<p>word</p>" * 50_000,
        "<a " * 100_000,
    ]
    pages = with_extra_columns(
        make_df(spark, "html STRING", [(source,) for source in sources]), "text"
    )
    expected = {("",): 3, ("a",): 2, ("deep",): 1, (" ".join(["word"] * 50_000),): 1}
    assert collect_rows(extract_main_text(pages), "text") == expected
    assert extract_main_text(pages.limit(0)).count() == 0


def test_page_texts_extracts_articles_from_sample_data(spark, sample_dir):
    actual = collect_by_id(page_texts(spark, sample_dir), "page_id")
    for page_id, page in collect_by_id(
        read_corpus(spark, sample_dir, "pages"), "page_id"
    ).items():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>?", " ", article)).split())
        assert actual.pop(page_id) == {
            "page_id": page_id,
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
    assert not actual
