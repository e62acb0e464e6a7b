"""Test that the fingerprint collision rate approximates weighted Jaccard similarity."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import weighted_jaccard
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from warnpanel.llm import fingerprints
from warnpanel.llm.fingerprints import fingerprint_texts, likeness

NUM_PAIRS = 150
# Each test case holds the per-word counts for a pair of texts.
WEIGHTS = [
    ([1] * 20 + [0] * 10, [0] * 10 + [1] * 20),
    ([9, 1, 1], [1, 1, 9]),
    ([1], [2]),
    ([300, 2, 5, 1] + [1] * 200, [200, 4, 5, 0] + [1] * 200),
    ([3, 0], [0, 3]),
]


def make_text_from_counts(prefix: str, counts: list[int]) -> str:
    words = [f"{prefix}-{i}" for i, count in enumerate(counts) for _ in range(count)]
    return " ".join(random.Random(0).sample(words, len(words)))


def test_collision_rate_approximates_weighted_jaccard(spark):
    rows = [
        (
            2 * (case * NUM_PAIRS + pair) + side,
            make_text_from_counts(f"{case}-{pair}", counts),
        )
        for case, weight_pair in enumerate(WEIGHTS)
        for pair in range(NUM_PAIRS)
        for side, counts in enumerate(weight_pair)
    ]
    rates_df = (
        fingerprint_texts(make_documents_df(spark, rows))
        .groupBy(F.expr("doc_id div 2").alias("pair"))
        .agg(likeness(F.min("fingerprint"), F.max("fingerprint")).alias("likeness"))
        .groupBy(F.expr(f"pair div {NUM_PAIRS}"))
        .avg("likeness")
    )
    expected = [
        weighted_jaccard(
            make_text_from_counts("w", counts_a), make_text_from_counts("w", counts_b)
        )
        for counts_a, counts_b in WEIGHTS
    ]
    assert [rate for _, rate in sorted(rates_df.collect())] == pytest.approx(
        expected, abs=0.02
    )


def test_candidate_pruning_does_not_change_fingerprints(spark, monkeypatch):
    docs = make_documents_df(
        spark,
        [
            (doc_id, make_text_from_counts(str(doc_id), WEIGHTS[3][0]))
            for doc_id in range(200)
        ],
    )
    pruned_result = sorted(fingerprint_texts(docs, samples=8).collect())
    monkeypatch.setattr(fingerprints, "_HOPELESS", 10**9)
    assert sorted(fingerprint_texts(docs, samples=8).collect()) == pruned_result


def test_similarity_compares_whole_samples(spark):
    left = F.lit("00000000" "11111111")
    right = F.lit("00000000" "11111112")
    similarities = likeness(left, right), likeness(left, F.lit(None).cast("string"))
    assert spark.range(1).select(*similarities).first() == (0.5, None)


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (8, "b A a"), (9, "a\n a  B")]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    result = fingerprint_texts(docs, ["doc_id", *CONFLICTING_COLUMNS], samples=8)
    actual_rows = result.select("doc_id", "fingerprint").collect()
    fingerprint_by_id = dict(actual_rows)
    assert len(actual_rows) == len(set(rows)) and {
        len(fingerprint) for fingerprint in fingerprint_by_id.values()
    } == {64}
    assert (
        fingerprint_by_id[1]
        == fingerprint_by_id[2]
        == fingerprint_by_id[3]
        != fingerprint_by_id[8]
        == fingerprint_by_id[9]
    )
    assert_conflicting_columns_preserved(result)
