"""Tests that exactly the words in repeated windows are removed, for any super-k-mer bucketing."""

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_job_matches_sql,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from warnpanel.llm.batches import split_words
from warnpanel.llm.jobs import texts_without_repeated_passages
from warnpanel.llm.substring_dedup import remove_repeated_passages
from warnpanel.llm.super_kmers import find_super_kmers


def assert_matches_brute_force(result, rows, window: int) -> None:
    actual = [
        (doc_id, " ".join(brute_force.words(text)), n_removed)
        for doc_id, text, n_removed in result.select(
            "doc_id", "text", "n_removed"
        ).collect()
    ]
    assert_same_rows(actual, brute_force.remove_duplicate_passages(rows, window))


def test_removes_all_occurrences_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "x\ny a b c d z"),
        (2, "a  b\tc q b c d"),
        (3, " A b c "),
        (4, "k k k k"),
    ]
    rows.append((5, None))
    assert sorted(
        remove_repeated_passages(make_documents_df(spark, rows), 3).collect()
    ) == [
        (1, "x\ny z", [(2, 6)], 4),
        (2, "q ", [(0, 3), (4, 7)], 6),
        (3, " A b c ", [], 0),
        (4, "", [(0, 4)], 4),
        (5, None, [], 0),
    ]


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 20_000), (7, 4), (14, 2)])
def test_handles_skewed_and_periodic_minimizers(
    spark, as_on_a_cluster, window, vocabulary
):
    rows = [(seed, generate_text(seed, seed % 150, vocabulary)) for seed in range(100)]
    rows += [(100, "la di " * 400), (101, "u v w x y z " * 2 + "u v w x y")]
    result = remove_repeated_passages(
        make_documents_df(spark, rows), window, bucket_rows=5
    )
    assert_matches_brute_force(result, rows, window)


def test_removes_high_frequency_passage(spark, as_on_a_cluster):
    passages = [generate_text(0, 40), generate_text(0, 34), ""]
    rows = [
        (n, f"{generate_text(n, 30, 50)} {passages[n % 3]} {generate_text(n + 500, 9)}")
        for n in range(1, 200)
    ]
    result = remove_repeated_passages(make_documents_df(spark, rows), 35, bucket_rows=8)
    assert_matches_brute_force(result, rows, 35)


def test_super_kmers_cover_all_windows_with_bounded_overhead():
    super_kmers = find_super_kmers(
        *split_words(pa.array([generate_text(0, 20_000)])), 35
    )
    assert super_kmers.windows.sum() == 20_000 - 34
    assert (super_kmers.windows + 34).sum() < 3.5 * 20_000


def test_handles_edge_case_rows(spark):
    result = remove_repeated_passages(
        add_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    )
    assert_matches_brute_force(result, make_edge_case_rows(), 50)
    assert_conflicting_columns_preserved(result)


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_job_matches_sql(spark, texts_without_repeated_passages, corpus_dir)
