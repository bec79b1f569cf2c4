"""Tests for main-text extraction. All pages are synthetic."""

import html
import re
from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lossrank.llm import queries
from lossrank.llm.html_lines import extract_text_lines
from lossrank.llm.page_differencing import extract_main_text, find_shared_lines
from lossrank.runtime import create_small_df
from tests.llm.support import to_sorted_tuples, with_conflicting_columns


def run_extraction(spark, rows):
    return extract_main_text(
        with_conflicting_columns(
            create_small_df(spark, rows, "page_id long, url string, html string")
        )
    ).collect()


def make_non_semantic_html(story):
    return f"<div>Welcome to the gazette</div><p>{story}</p><p>Follow us</p><p>More on {story}</p><div>Imprint</div>"


@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a, b):
        return (
            a
            and b
            and max(
                lcs_length(a[1:], b),
                lcs_length(a, b[1:]),
                lcs_length(a[1:], b[1:]) + (a[0] == b[0]),
            )
            or 0
        )

    shared_indices = sorted(find_shared_lines(left, right))
    right_iter = iter(right)
    assert len(shared_indices) == lcs_length(left, right)
    assert all(left[i] in right_iter for i in shared_indices)


@pytest.mark.parametrize(
    "markup, lines",
    [
        (
            "<P>a\n <B>b</B>c<br>d&nbsp;&amp;amp; &#233;<p>1 < 2",
            ["a bc d &amp; é", "1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><p title="a>b">yes<style>p{}',
            ["yes"],
        ),
        (
            '<p hidden>x</p><p style="display: none">x</p><p>a<span class="ad">x</span> b<svg/> c',
            ["a b c"],
        ),
        (
            '<p class="cookieNotice">x<p>a<ul><li id="share-bar">x<li>b</ul><form><p>x</form>',
            ["a", "b"],
        ),
        (
            '<div class="has-sidebar address"><form><article><header><h1>a</h1>x</header>b',
            ["a", "b"],
        ),
        (
            "<div>" * 20_000
            + "deep"
            + "</span>" * 20_000
            + "&#"
            + "9" * 5000
            + ';<a href="',
            ["deep\ufffd"],
        ),
    ],
    ids=["inline", "raw text", "hidden", "implied ends", "wrappers", "broken"],
)
def test_extracts_content_lines_from_html(markup, lines):
    assert [
        line.text for line in extract_text_lines(markup) if not line.is_furniture
    ] == lines


def test_removes_non_semantic_boilerplate_when_host_spans_range_partitions(
    spark, like_a_cluster
):
    rows = [
        (
            n,
            f"https://a.example/{n // 2:03}/story-{n % 2}",
            make_non_semantic_html(f"story {n}"),
        )
        for n in range(120)
    ]
    expected = [
        (n, url, f"story {n}\n\nMore on story {n}", rows[n ^ 1][1], 3)
        for n, url, _ in rows
    ]
    assert to_sorted_tuples(run_extraction(spark, rows)) == to_sorted_tuples(expected)


def test_semantic_markup_keeps_shared_quotes_and_drops_dynamic_boilerplate(spark):
    template = (
        "<aside>tip {0}</aside><p>teaser {0}</p><article><h1>Title {0}</h1><div>Print this</div><p>A quote.</p>"
        '<p>Own words {0}</p><section id="comments"><article><p>reader {0}</p></article></section></article>'
    )
    result = run_extraction(
        spark, [(n, f"http://a.example/{n}", template.format(n)) for n in range(2)]
    )
    assert sorted(row.text for row in result) == [
        f"Title {n}\n\nA quote.\n\nOwn words {n}" for n in range(2)
    ]


def test_edge_case_pages_and_empty_input(spark):
    full_text = "Welcome to the gazette\n\nx\n\nFollow us\n\nMore on x\n\nImprint"
    duplicate_case = (
        1,
        "http://copies.example/a",
        make_non_semantic_html("x"),
        full_text,
    )
    cases = [
        duplicate_case,
        duplicate_case,
        (2, None, make_non_semantic_html("x"), full_text),
        (3, "no host", "<p>Imprint<p>own", "Imprint\n\nown"),
        (4, "http://b.example/", None, ""),
        (None, None, "", ""),
        (5, "http://c.example", "<p>line" * 50_000, "\n\n".join(["line"] * 50_000)),
    ]
    actual = [
        (row.page_id, row.text)
        for row in run_extraction(spark, [case[:3] for case in cases])
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (case[0], case[3]) for case in cases
    )
    assert run_extraction(spark, []) == []


def test_partner_selection_prefers_earlier_page_on_tie(spark):
    result = run_extraction(
        spark,
        [
            (n, f"http://a.example/{n}", make_non_semantic_html(f"story {n}"))
            for n in range(3)
        ],
    )
    assert [row.partner_url[-1] for row in sorted(result)] == ["1", "0", "1"]


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.page_texts(spark, data_dir).collect()
    }
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", page["html"].partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert actual[page["page_id"]] == (text, len(text))


def test_heavily_duplicated_row_does_not_skew_partitions(spark, like_a_cluster):
    page_ids = spark.range(0, 2400, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 1200, id) AS page_id"
    )
    pages = page_ids.selectExpr(
        "page_id",
        "concat('https://site.example/', page_id) AS url",
        "concat('<nav>Start</nav><article><p>Story ', page_id, '</p></article>') AS html",
    )
    result = (
        extract_main_text(pages)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert sorted(result.page_id) == sorted(row.page_id for row in page_ids.collect())
    assert list(result.text) == [f"Story {page_id}" for page_id in result.page_id]
    assert result.task.value_counts(normalize=True).max() < 0.2
