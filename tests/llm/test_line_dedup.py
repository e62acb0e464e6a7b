"""Tests that line deduplication removes common lines and preserves the remaining text."""

import random

import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_job_matches_sql,
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from warnpanel.llm.jobs import texts_without_common_lines
from warnpanel.llm.line_dedup import drop_common_lines


def test_matching_ignores_surrounding_whitespace_and_ascii_case(spark):
    rows = [
        (1, "All rights reserved\nÉté comme hiver\nshort one\nAll rights reserved"),
        (2, "first\n \tALL RIGHTS RESERVED\r\nété comme hiver\n\nshort one\n"),
        (3, "ÉTé comme HIVER"),
        (4, "twice in one text\ntwice in one text\n All rights reserved"),
    ]
    assert sorted(drop_common_lines(make_documents_df(spark, rows)).collect()) == [
        (1, rows[0][1], 4, 0),
        (2, "first\nété comme hiver\n\nshort one\n", 6, 1),
        (3, "", 1, 1),
        (4, rows[3][1], 3, 0),
    ]


def test_length_counts_code_points(spark):
    rows = [(doc_id, "🙂" * 9 + "\n" + "🙂" * 10) for doc_id in (1, 2)]
    assert max(drop_common_lines(make_documents_df(spark, rows)).collect()) == (
        2,
        "🙂" * 9,
        2,
        1,
    )


@pytest.mark.parametrize(("min_documents", "keep_first"), [(2, True), (4, False)])
def test_handles_skewed_line_frequencies(
    spark, as_on_a_cluster, min_documents, keep_first
):
    rng = random.Random(0)
    lines = ["A line on every page"] * 200 + [
        f"line number {number}" for number in range(400)
    ]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=8))) for doc_id in range(200)]
    result = drop_common_lines(
        make_documents_df(spark, rows), min_documents, keep_first=keep_first
    )
    expected = brute_force.remove_common_lines(
        rows, min_documents, keep_first=keep_first
    )
    assert_same_rows(result.collect(), expected)


def test_handles_edge_case_rows(spark):
    result = drop_common_lines(
        add_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    )
    rows = result.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert_same_rows(rows, brute_force.remove_common_lines(make_edge_case_rows()))
    assert_conflicting_columns_preserved(result)


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_job_matches_sql(spark, texts_without_common_lines, corpus_dir)
