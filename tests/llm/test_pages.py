"""Tests for main text extraction from web pages. All sites are synthetic."""

import pytest

from postmart.llm.pages import extract_main_text
from postmart.llm.pages.dom import parse
from tests.llm.support import sort_rows, generate_text, with_clashing_columns
from tests.support import make_df

# This layout has no semantic markup to distinguish boilerplate from article content.
NON_SEMANTIC_HTML_TEMPLATE = """<body><div><div class="q1">{template}</div>
    <div class="q2"><h1>{title}</h1><p>{first}<div class="q3">Tell a friend about us!</div>
      <p>Thanks for reading.<p>{last}</div>
    <div class="q5">A reader writes: {last}</div>
    <div class="q4"><a href="/{title}">More on {title}</a></div></div><div>Since 1999</div>"""


def extract_page_texts(spark, rows):
    records = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    pages = with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", records)
    )
    return sort_rows(extract_main_text(pages).select("page_id", "text").collect())


def test_removes_site_boilerplate_and_keeps_article_content(choppy_spark):
    rows, expected = [], []
    for page_id in range(30):
        article_seed = min(page_id, 20)
        parts = {
            "title": generate_text(article_seed, 4),
            "first": generate_text(article_seed + 100, 30),
            "last": generate_text(-article_seed, 9),
        }
        url = f"https://{'WWW.' * (page_id % 2)}site.example/{page_id}"
        rows.append(
            (
                page_id,
                url,
                NON_SEMANTIC_HTML_TEMPLATE.format(
                    template=generate_text(999, 300), **parts
                ),
            )
        )
        expected.append(
            (page_id, "{title}\n{first}\nThanks for reading.\n{last}".format(**parts))
        )
    rows.append((99, "https://other.example/", "<div>Since 1999</div><div>Alone</div>"))
    assert extract_page_texts(choppy_spark, rows) == sort_rows(
        [*expected, (99, "Since 1999\nAlone")]
    )


def test_handles_edge_case_rows_and_site_with_identical_pages(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "bare"),
        (4, "//a.example", f"<p>{long_text}"),
    ]
    rows += [
        (5, "http://b.example", "<nav>Home</nav><article><p>Same story</p></article>")
    ] * 4
    expected = [(1, ""), (2, ""), (None, "bare"), (4, long_text)] + [
        (5, "Same story")
    ] * 4
    assert extract_page_texts(spark, rows) == sort_rows(expected)
    assert extract_page_texts(spark, []) == []


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a &amp;lt; b&#33; \n<B>c</B>d<br>e<p>1 < 2", ["a &lt; b! cd e", "1 < 2"]),
        ('<title>t</title><script>"</p>"</script><!-- <p>x --><p title="a>b">y', ["y"]),
        (
            "<header>Site</header><article><header><h1>T</h1></header>x</article>after",
            ["T", "x"],
        ),
        (
            '<main>x<div id="commentList">rant</div><form>Name</form></main><aside>y</aside>',
            ["x"],
        ),
        ('<form><div class="has-sidebar"><h1>T</h1><p>all</div></form>', ["T", "all"]),
        (
            '<p>x<span class="ad">buy</span><span hidden>y</span><svg class="i"/>z',
            ["xz"],
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f",
            list("abcdef"),
        ),
        (
            "<div><h1>T</h1><p>the story</div><div><p>a reader says</div>",
            ["T", "the story"],
        ),
        ("<div>" * 20_000 + "deep" + "<a x='" * 20_000, ["deep"]),
    ],
    ids=range(9),
)
def test_parses_html_like_a_browser(html, blocks):
    assert [block.text for block in parse(html, "host").article] == blocks
