"""Reduce correlated indicators to common factors with principal component analysis (PCA)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.arrow import as_matrix
from warnpanel.functions.columns import double_array
from warnpanel.models.pipelines import FeatureScaling
from warnpanel.operators.correlation import pairwise_correlations
from warnpanel.operators.imputation import fill_non_finite
from warnpanel.operators.split import split_name
from warnpanel.plans.training.dataset import TrainingSet
from warnpanel.session import create_local_dataframe
from warnpanel.sources.storage import join_path, output_folder, store_parquet

FACTORS = 8

_MIN_VARIANCE = 1e-9
_LOADINGS_SCHEMA = """
    column_no INT, indicator_name STRING, mean DOUBLE, std_dev DOUBLE, loadings ARRAY<DOUBLE>"""


def extract_common_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project every row onto the first eight principal components of the training period.

    Missing values are imputed with the training mean, and indicators are standardised with
    training statistics. Constant indicators get zero weight. Each factor's largest-magnitude
    loading is positive, and zero-variance factors score 0. Overwrites ``factor_scores/`` and
    ``loadings/``; pass the latter to `factor_scores` to score new rows.

    The eigendecomposition runs on the driver and only requires collecting the correlation matrix.
    """
    dataset = TrainingSet.read(spark, data_dir)
    scaling = FeatureScaling.learn(dataset.train.rows, dataset.names)
    components = _principal_components(
        _correlations(dataset.train.packed, scaling)
    ).tolist()
    indicator_params = zip(
        scaling.names, scaling.fill_values, scaling.std_devs, components
    )
    loading_rows = [
        (column_no, *params)
        for column_no, params in enumerate(indicator_params, start=1)
    ]

    output_path = output_folder(spark, output_dir, "extract_common_factors")
    loadings_df = create_local_dataframe(spark, loading_rows, _LOADINGS_SCHEMA)
    factors = factor_scores(
        store_parquet(loadings_df, join_path(output_path, "loadings"))
    ).alias("factors")
    split = split_name(dataset.split.is_train)
    scores_df = dataset.packed.select("sample_id", "area_id", "date", split, factors)
    return store_parquet(scores_df, join_path(output_path, "factor_scores"))


def factor_scores(loadings_df: DataFrame) -> Column:
    """Compute factor scores for the ``indicators`` array from loadings (one row per indicator)."""
    _, _, means, std_devs, weights = map(np.array, zip(*sorted(loadings_df.collect())))
    weights = weights / np.where(std_devs > 0, std_devs, np.inf)[:, None]

    @F.arrow_udf("array<double>")
    def compute_scores(indicators: pa.Array) -> pa.Array:
        values = as_matrix(indicators)
        return pa.array(
            list(np.where(np.isfinite(values), values - means, 0) @ weights)
        )

    return compute_scores("indicators")


def _correlations(df: DataFrame, scaling: FeatureScaling) -> np.ndarray:
    """Return the upper-triangular correlation matrix, with zeros for constant indicators."""
    imputed = fill_non_finite("indicators", double_array(scaling.fill_values)).alias(
        "filled"
    )
    has_variance = np.array(scaling.std_devs) > 0
    matrix = np.identity(len(has_variance))
    for i, j, _, correlation in pairwise_correlations(
        df.select(imputed), "filled"
    ).collect():
        matrix[i, j] = correlation or 0.0
    return matrix * np.outer(has_variance, has_variance)


def _principal_components(covariance: np.ndarray) -> np.ndarray:
    """Return the loadings matrix, with one row per indicator and `FACTORS` columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    components = eigenvectors[:, eigenvalues >= _MIN_VARIANCE][:, ::-1][:, :FACTORS]
    dominant_loadings = np.take_along_axis(
        components, np.abs(components).argmax(axis=0, keepdims=True), axis=0
    )
    return np.pad(
        components * np.sign(dominant_loadings),
        [(0, 0), (0, FACTORS - components.shape[1])],
    )
