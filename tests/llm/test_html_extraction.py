"""Tests for main-text extraction and HTML boilerplate removal. All test pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from warnpanel.llm.html_extraction import extract_main_text
from warnpanel.llm.html_pages import Page
from warnpanel.llm.jobs import page_main_texts
from warnpanel.session import create_local_dataframe


def make_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def extract_texts(spark, html_pages: list[str]) -> list[str]:
    rows = [
        (n, f"https://News.example.org/{n}", markup)
        for n, markup in enumerate(html_pages)
    ]
    return [
        row.text
        for row in sorted(extract_main_text(make_pages_df(spark, rows)).collect())
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n d<p>e<br>f</div>", ["a bc d", "e", "f"]),
        ("1 < 2 &amp;amp; &#x41;&eacute;&nbsp;&lt;p&gt;", ["1 < 2 &amp; Aé <p>"]),
        ('<script>x = "</p><p>"</script><!-- <p>no --><P title="a>b">yes', ["yes"]),
        ("<title>no</title><style>p {}</style><svg />yes<script>never closed", ["yes"]),
        (
            "<header>no</header><article><header>yes</header><aside>no</aside></article>",
            ["yes"],
        ),
        (
            '<div class="x cookie-bar">no</div><p hidden>no<div class="has-sidebar">yes',
            ["yes"],
        ),
        ('<ul><li class="ad">no<li>yes</ul><form>no</form>', ["yes"]),
        ('<form>no<article>yes</article><div id="comments"><article>no', ["yes"]),
        pytest.param(f"a&#{'9' * 5_000};b", ["a\ufffdb"], id="huge reference"),
    ],
)
def test_parses_page_into_text_blocks(markup, blocks):
    assert [text for _, text, _ in Page(markup).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &;#x!-", "p", "div", "td", "script", "<li>", "</tr>"]
        )
    )
)
def test_malformed_html_yields_normalized_blocks(parts):
    for _, text, _ in Page("".join(parts)).blocks:
        assert text and text == " ".join(text.split())


def test_template_extracts_article_without_semantic_markup(spark, as_on_a_cluster):
    def make_article(n: int) -> list[str]:
        return [generate_text(100 * n + line, 25) for line in range(2 + n % 3)]

    def make_page(n: int) -> str:
        replies = (
            f"<div><h4>reader {n}{k}</h4><p>{generate_text(k - n, 40)}</div>"
            for k in range(n % 4)
        )
        return f"""<div class="q">The Daily Example</div><div class="r">{generate_text(n + 7_000, 4)}</div>
            <div class="s"><p>{"<p>".join(make_article(n))}<p>Tell your friends about us.</div>
            <div class="t">{"".join(replies)}</div><div class="u">Printed on day {n}</div>"""

    actual = extract_texts(spark, [make_page(n) for n in range(12)])
    assert actual == ["\n".join(make_article(n)) for n in range(12)]


def test_lines_in_varying_order_are_not_boilerplate(spark):
    articles = [
        [f"Story {n}", *["one line", "another line"][:: (-1) ** n]] for n in range(6)
    ]
    html_pages = [f"<article><p>{'<p>'.join(lines)}</article>" for lines in articles]
    assert extract_texts(spark, html_pages) == ["\n".join(lines) for lines in articles]


def test_handles_edge_case_rows(spark):
    lines = [generate_text(seed, 100) for seed in range(2_000)]
    cases = [
        ((1, None, "<nav>no</nav><p>no host"), "no host"),
        ((None, "not a url", "plain text"), "plain text"),
        ((2, "https://a.example/1", None), ""),
        ((3, "https://a.example/2", ""), ""),
        ((4, "https://a.example/3", "<footer>nothing else</footer>"), ""),
        ((5, "https://b.example", "<p>" + "<p>".join(lines)), "\n".join(lines)),
        *[((6, "https://c.example", "<div>" * 3_000 + "deep"), "deep")] * 2,
        *[((7, "https://d.example", "<h1>Same</h1><p>page"), "Same\npage")] * 9,
    ]
    result = extract_main_text(
        add_conflicting_columns(make_pages_df(spark, [row for row, _ in cases]))
    )
    expected = [(row[0], text) for row, text in cases]
    assert_same_rows(result.select("page_id", "text").collect(), expected)
    assert_conflicting_columns_preserved(result)


def get_expected_article(markup: str) -> str:
    article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(part).split())
        for part in re.split("<[^>]*>", article_html)
    )
    return "\n".join(filter(None, blocks))


def test_job_extracts_generated_articles(spark, corpus_dir):
    rows = read_rows(corpus_dir, "pages", "page_id", "url", "html")
    articles = [
        (page_id, url, get_expected_article(markup)) for page_id, url, markup in rows
    ]
    expected = [(*row, len(row[2])) for row in articles]
    assert_same_rows(page_main_texts(spark, corpus_dir).collect(), expected)


def test_templates_extract_generated_articles_without_markup_hints(spark, data_root):
    def strip_hints(markup: str) -> str:
        markup = re.sub("<(nav|article|footer)>", r'<div class="x\1">', markup)
        markup = re.sub("</(nav|article|footer)>", "</div>", markup)
        return markup.replace('"ad"', '"x"').replace("h1>", "h2>")

    rows = read_rows(data_root / "sf0.1", "pages", "page_id", "url", "html")
    articles = {page_id: get_expected_article(markup) for page_id, _, markup in rows}
    stripped_df = make_pages_df(
        spark, [(page_id, url, strip_hints(markup)) for page_id, url, markup in rows]
    )

    def count_mismatches(df) -> int:
        actual = extract_main_text(df).select("page_id", "text").collect()
        return sum(text != articles[page_id] for page_id, text in actual)

    assert count_mismatches(stripped_df) == 0
    assert count_mismatches(stripped_df.withColumn("url", F.lit(""))) > 10
