"""Tests for site template removal and markup-based text extraction on synthetic pages."""

import html
import re

import pytest

from cardsift.llm.main_text import extract_main_text, extract_page_text
from cardsift.llm.queries import page_main_texts, read_corpus_table
from tests.llm.corpus import generate_text, table, with_conflicting_columns

PAGE_COLUMNS = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<title>t</title><p>a&amp;b&nbsp;&#x1F600;\n c<b>d</b>e<br>f<p>&lt;g&gt; 1 < 2",
            "a&b 😀 cde f <g> 1 < 2",
        ),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>no --><a title="x>y">link</a><!-- open',
            "link",
        ),
        (
            "<nav>m</nav><p>one<div class='topAd'>buy</div><p>two <i hidden>x</i><form>f</form><footer>c",
            "one two",
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header><p>a</article><section><p>other</section>",
            "T a",
        ),
        (
            "<main><article><h1>T</h1>a</article><div id=comments><article>a much longer comment</article></div>",
            "T a",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>the story</p><aside>s</aside></div></form>",
            "T the story",
        ),
        (
            "<article class='tag-social'><h1>T</h1>a</article><div class=comments>a far longer comment</div>",
            "T a",
        ),
        (
            "<div><div><h1>T</h1><p>the whole story</p></div><div><p>reply</p></div></div>",
            "T the whole story",
        ),
        (
            "<div><h1>T</h1><div><a href=1>home</a> <a href=2>news</a></div><p>see <a href=3>this</a>",
            "T see this",
        ),
        (
            "<ul><li><a href=1>x</a><li><a href=2>y</a></ul><table><tr><td>a<td>b<tr><td>c</table>",
            "a b c",
        ),
        ("<b>one<p>two</b> three</p></div>&#" + "9" * 5000, "one two three \ufffd"),
        ("<div>" * 20_000 + "deep" + "<a '" * 20_000, "deep"),
    ],
    ids=range(12),
)
def test_extracts_page_text_using_markup_rules(page, text):
    assert extract_page_text(page, {}) == (text, 0)


def test_removes_unmarked_templates_per_host_and_keeps_common_sentences(
    spark, either_join
):
    def make_page(page_id, host, body):
        header = f"<div class='c{page_id}'><p>Welcome to\n our  site</p></div>"
        return (
            page_id,
            f"https://{host}/{page_id}",
            f"{header}{body}<div>All rights reserved</div>",
        )

    stories = [generate_text(seed, 30) for seed in range(40)]
    article_texts = [
        f"{story} A common saying." if i % 3 == 0 else story
        for i, story in enumerate(stories)
    ]
    article_html = [
        f"<article><p>{text.replace(' A c', '<p>A c')}<p>Support us!</article>"
        for text in article_texts
    ]
    rows = [
        make_page(page_id, "plain.example", f"<p>{stories[page_id]}")
        for page_id in range(10)
    ]
    rows += [
        make_page(page_id, "Marked.example", article_html[page_id])
        for page_id in range(10, 22)
    ]
    rows += [
        make_page(page_id, "copies.example", f"<article>{stories[0]}</article>")
        for page_id in range(22, 30)
    ]
    rows += [
        make_page(30, "lone.example", "<p>story"),
        (31, None, "<p>no url"),
        (32, "https://plain.example/", None),
    ]
    rows += [(None, "", ""), rows[0]]
    pages = with_conflicting_columns(
        table(spark, rows, PAGE_COLUMNS), "host", "text", "template"
    )
    result = extract_main_text(pages).collect()
    expected = [
        *stories[:10],
        *article_texts[10:22],
        *[stories[0]] * 8,
        "Welcome to our site story All rights reserved",
    ]
    assert len(result) == len(rows)
    assert {row.page_id: row.text for row in result} == {
        **dict(enumerate(expected)),
        31: "no url",
        32: "",
        None: "",
    }


def test_extracts_article_text_from_sample_pages(spark, small_dir):
    rows = (
        page_main_texts(spark, small_dir)
        .join(read_corpus_table(spark, small_dir, "pages"), "page_id")
        .collect()
    )
    for row in rows:
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", row.html)[0]
        )
        assert (row.text, row.n_chars) == (
            text := " ".join(html.unescape(article).split()),
            len(text),
        )
    assert len(rows) == 250


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGE_COLUMNS)).collect() == []
