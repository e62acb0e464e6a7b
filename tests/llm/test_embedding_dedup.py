"""Test that the range join finds exactly the same matches as an all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import read_rows, add_conflicting_columns
from warnpanel.llm import embedding_dedup
from warnpanel.llm.embedding_dedup import near_duplicate_vectors
from warnpanel.llm.jobs import near_duplicate_embeddings
from warnpanel.session import create_local_dataframe


def make_vectors_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )


@pytest.fixture
def small_cells(as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_PIVOTS_PER_ROOT", 1)
    monkeypatch.setattr(embedding_dedup, "_PAIRS_PER_STEP", 400)
    monkeypatch.setattr(embedding_dedup, "MAX_PIVOTS", 16)


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.99), (8, 0.85)])
def test_finds_matches_across_cells_and_in_dense_cluster(
    spark, small_cells, dimensions, threshold
):
    rng = np.random.default_rng(0)
    base_points = rng.normal(size=(400, dimensions))
    noise = rng.normal(size=(200, dimensions)) * rng.uniform(0, 0.3, size=(200, 1))
    points = np.vstack(
        [base_points, 1 + noise, 7 * base_points[:20], np.tile(base_points[0], (50, 1))]
    )
    rng.shuffle(points)
    rows = [
        (vec_id, point, int(vec_id % 5 == 0))
        for vec_id, point in enumerate(points.tolist())
    ]
    result = near_duplicate_vectors(
        make_vectors_df(spark, rows), threshold, "label", tile_values=2_048
    )
    assert_same_rows(
        result.collect(), brute_force.cluster_near_duplicate_vectors(rows, threshold)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [4.0, 3.0], 0),
        (3, [1e-200, 0.0], 0),
        (None, [1e200, 0.0], 0),
        (4, [1.0, 0.0], 1),
        (4, [1.0, 0.0], 1),
        (5, [1.0, 0.0, 0.0], 0),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], None),
        *(
            (vec_id, vector, 0)
            for vec_id, vector in enumerate(invalid_vectors * 2, start=8)
        ),
    ]
    result = near_duplicate_vectors(
        add_conflicting_columns(make_vectors_df(spark, rows)), 0.8, "label"
    )
    expected = [
        (1, 3, 1, True),
        *((vec_id, 3, 1, False) for vec_id in (2, 3, None)),
        *[(4, 1, 4, True)] * 2,
        *((vec_id, 0, vec_id, True) for vec_id in range(5, 20)),
    ]
    assert_same_rows(result.collect(), expected)


def test_compares_all_rows_without_label_column(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], None)]
    result = near_duplicate_vectors(make_vectors_df(spark, rows), 0.9)
    assert sorted(result.collect()) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_job_matches_brute_force(spark, corpus_dir):
    rows = read_rows(corpus_dir, "embeddings", "vec_id", "embedding", "label")
    result = near_duplicate_embeddings(spark, corpus_dir)
    assert_same_rows(
        result.collect(), brute_force.cluster_near_duplicate_vectors(rows, 0.93)
    )
