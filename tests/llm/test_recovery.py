"""Tests that executor loss between actions or after the last one does not change job results."""

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.stops import executors_lost_between_steps
from warnpanel.llm import jobs

# The pipeline covers the five operators it chains, so they are not listed separately.
SHUFFLE_JOBS = [
    jobs.document_shards,
    jobs.page_main_texts,
    jobs.near_duplicate_embeddings,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", SHUFFLE_JOBS)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, data_root, as_on_a_cluster, job
):
    data_dir = str(data_root / "sf0.001")
    expected = job(spark, data_dir).collect()
    assert expected
    with executors_lost_between_steps(spark):
        result = job(spark, data_dir)
        initial_rows = result.collect()
        recomputed_rows = result.collect()
    assert_same_rows(initial_rows, expected)
    assert_same_rows(recomputed_rows, expected)
