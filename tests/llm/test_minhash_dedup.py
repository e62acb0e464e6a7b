"""Tests that MinHash near-duplicate clusters match a brute-force pairwise comparison."""

import random

import numpy as np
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
from warnpanel.llm.jobs import near_duplicate_documents
from warnpanel.llm.minhash_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from warnpanel.llm.shingles import UNIVERSE_BITS, CirculantMinHash, build_shingle_sets


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"n{number}" for number in range(start, stop))


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=4, rows_per_band=3)
    (shingles,) = build_shingle_sets(pa.array([generate_text(0, 2_000)]), 5)
    initial_perm, circulant_perm = minhash.permutations()
    positions = initial_perm[shingles >> np.uint64(64 - UNIVERSE_BITS)]
    expected = [np.roll(circulant_perm, -shift)[positions].min() for shift in range(12)]
    assert minhash.signature(shingles).tolist() == expected


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = CirculantMinHash(bands=2_000, rows_per_band=1)
    a, b = build_shingle_sets(
        pa.array([make_numbered_text(0, 800), make_numbered_text(200, 1_000)]), 1
    )
    assert np.mean(minhash.signature(a) == minhash.signature(b)) == pytest.approx(
        0.6, abs=0.04
    )


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    rows = [
        (1, make_numbered_text(0, 22)),
        (2, make_numbered_text(0, 19).upper()),
        (3, make_numbered_text(0, 17)),
        (4, make_numbered_text(100, 122)),
        (5, make_numbered_text(100, 118)),
        (6, "two words"),
        (7, "Two\n\twords"),
        (8, "two words more"),
    ]
    result = near_duplicate_classes(
        make_documents_df(spark, rows), SimilarityConfig(3, 0.85)
    )
    assert sorted(result.collect()) == [
        (1, 20, 1, True),
        (2, 17, 1, False),
        (3, 15, 1, False),
        (4, 20, 4, True),
        (5, 16, 5, True),
        (6, 1, 6, True),
        (7, 1, 6, False),
        (8, 1, 8, True),
    ]


def test_large_clusters_near_threshold_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(0)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = f"e{rng.random()}"
        return " ".join(words)

    variants = [
        replace_random_words(generate_text(0, 120), rng.randrange(1, 7))
        for _ in range(120)
    ]
    shared_prefix_texts = [
        f"{generate_text(1, 100)} {generate_text(seed, rng.randrange(5, 30))}"
        for seed in range(10, 90)
    ]
    texts = [*variants, *shared_prefix_texts, *[generate_text(2, 30)] * 100]
    texts += [
        replace_random_words(text, 3)
        for text in variants[:40] + shared_prefix_texts[:20]
    ]
    texts += [make_numbered_text(5 * step, 5 * step + 100) for step in range(30)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = near_duplicate_classes(
        make_documents_df(spark, rows), SimilarityConfig(3, 0.85, chunk_rows=16)
    )
    assert_same_rows(
        result.collect(), brute_force.cluster_near_duplicates(rows, 3, "0.85")
    )


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (None, generate_text(3, 69)), (8, "")]
    result = near_duplicate_classes(
        add_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        result.collect(), brute_force.cluster_near_duplicates(rows, 5, "0.8")
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    docs = add_conflicting_columns(
        make_documents_df(
            spark,
            [
                *make_edge_case_rows(),
                (9, generate_text(3, 69)),
                (None, generate_text(4, 70)),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(), set(make_edge_case_rows())
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_rejects_insufficient_signature_length():
    with pytest.raises(ValueError, match="too few"):
        CirculantMinHash.for_threshold(0.5, 8, 1e-6)


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_job_matches_sql(spark, near_duplicate_documents, corpus_dir)
