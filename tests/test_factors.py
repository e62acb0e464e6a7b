"""Test common factor extraction against single-machine principal component analysis (PCA)."""

import numpy as np
import pytest

from tests.brute_force import impute_features, read_training_rows, split
from tests.tables import month
from warnpanel import jobs
from warnpanel.plans.analysis.factors import factor_scores
from warnpanel.schema import TARGET


def test_factor_scores_match_numpy_svd(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    train, test = split(read_training_rows(data_dir))
    x_train, x_test = impute_features(train, test)
    has_variance = np.ptp(x_train, axis=0) > 1e-9
    x_train, x_all = (
        x_train[:, has_variance],
        np.vstack([x_train, x_test])[:, has_variance],
    )
    x_scaled = (x_all - x_train.mean(axis=0)) / x_train.std(axis=0, ddof=1)
    loadings = np.linalg.svd(x_scaled[: len(train)], full_matrices=False)[2][:8].T
    loadings *= np.sign(loadings[np.abs(loadings).argmax(axis=0), range(8)])

    result = (
        jobs.extract_common_factors(spark, data_dir).toPandas().set_index("sample_id")
    )
    result = result.loc[[*train.sample_id, *test.sample_id]]
    assert list(result["split"]) == ["train"] * len(train) + ["test"] * len(test)
    np.testing.assert_allclose(np.stack(result.factors), x_scaled @ loadings, atol=1e-6)


def test_zero_variance_factors_score_zero_and_saved_loadings_score_new_rows(
    spark, tables, output
):
    values = enumerate([-1.0, 0.0, 1.0, 10.0])
    rows = [
        {"obs_date": month(n), TARGET: 0, "x": x, "y": 2 * x, "z": 0.1}
        for n, x in values
    ]
    tables.add("training_rows", rows)
    scores = sorted(jobs.extract_common_factors(spark, tables.dir, output).collect())
    assert scores[-1].factors == pytest.approx([10 * 2**0.5] + [0] * 7)

    unseen_df = spark.sql("SELECT array(3D, double(NULL), 7D) AS indicators")
    factors = factor_scores(spark.read.parquet(f"{output}/loadings"))
    assert unseen_df.select(factors).first()[0] == pytest.approx([3 / 2**0.5] + [0] * 7)


def test_single_row_goes_to_test_split_with_zero_factors(spark, tables):
    tables.add("training_rows", [{"obs_date": month(0), TARGET: 0, "x": 1.0}])
    (row,) = jobs.extract_common_factors(spark, tables.dir).collect()
    assert (row.split, row.factors) == ("test", [0.0] * 8)
