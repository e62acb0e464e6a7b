"""Pairwise Pearson correlations, each computed over the rows where both values are finite.

Each row contributes to thousands of column pairs, so exploding them would multiply the row count.
Instead, each task computes partial moments for every pair with a few matrix products, and Spark
merges the partial moments by pair.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warnpanel.functions.arrow import as_matrix
from warnpanel.functions.columns import columns_ddl

# Per pair: row count, means, sums of squared deviations and sum of deviation cross products.
_MOMENTS = ("rows", "mean_a", "mean_b", "squares_a", "squares_b", "products")
# Below this fraction of the raw sum of squares, catastrophic cancellation makes a variance unreliable.
_CANCELLATION_THRESHOLD = 1e-4


def pairwise_correlations(
    df: DataFrame, left_col: str, right_col: str | None = None
) -> DataFrame:
    """Correlate each element of the array ``left_col`` with each element of ``right_col``.

    If ``right_col`` is omitted, correlate ``left_col`` with itself (strict upper triangle only).
    Returns ``position_a``, ``position_b``, ``pairs`` and ``correlation`` for pairs with at least
    one valid row. The correlation is null if either side is constant over those rows.
    """
    is_symmetric = right_col is None

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            [as_matrix(c) for c in batch.columns] for batch in batches if batch.num_rows
        )
        moments = reduce(
            _merge_moments,
            (_compute_moments(sides[0], sides[-1]) for sides in matrices),
            None,
        )
        if moments is not None:
            a, b = np.nonzero(np.triu(moments[0], 1) if is_symmetric else moments[0])
            columns = [a.astype(np.int32), b.astype(np.int32), *moments[:, a, b]]
            yield pa.record_batch(
                columns, names=["position_a", "position_b", *_MOMENTS]
            )

    schema = f"position_a INT, position_b INT, {columns_ddl(_MOMENTS, 'DOUBLE')}"
    arrays_df = df.select([left_col] if is_symmetric else [left_col, right_col])
    moments_df = arrays_df.mapInArrow(compute_partition_moments, schema)

    pair_window = Window.partitionBy("position_a", "position_b")
    weight = F.col("rows")

    def shift_mean(mean_col: str) -> Column:
        # Subtract one of the partition means so that equal means give exactly 0.
        return F.col(mean_col) - F.max_by(mean_col, weight).over(pair_window)

    def pool_moment(within_col: str, a: str, b: str) -> Column:
        a, b = F.col(a), F.col(b)
        between = F.sum(weight * a * b) - F.sum(weight * a) * F.sum(weight * b) / F.sum(
            weight
        )
        return F.sum(within_col) + between

    denominator = F.sqrt(pool_moment("squares_a", "a", "a")) * F.sqrt(
        pool_moment("squares_b", "b", "b")
    )
    clipped = F.greatest(
        F.lit(-1.0),
        F.least(F.lit(1.0), pool_moment("products", "a", "b") / denominator),
    )
    return (
        moments_df.withColumns({"a": shift_mean("mean_a"), "b": shift_mean("mean_b")})
        .groupBy("position_a", "position_b")
        .agg(
            F.sum(weight).cast("bigint").alias("pairs"),
            F.when(denominator > 0, clipped).alias("correlation"),
        )
    )


def _compute_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute `_MOMENTS` for every column of ``a`` paired with every column of ``b``."""
    mask_a, centred_a, centre_a = _centre_columns(a)
    mask_b, centred_b, centre_b = (
        (mask_a, centred_a, centre_a) if b is a else _centre_columns(b)
    )
    counts = mask_a.T @ mask_b
    divisor = np.maximum(counts, 1)
    shift_a = centred_a.T @ mask_b / divisor
    shift_b = mask_a.T @ centred_b / divisor
    raw_a = (centred_a**2).T @ mask_b
    raw_b = mask_a.T @ centred_b**2
    squares_a = raw_a - counts * shift_a**2
    squares_b = raw_b - counts * shift_b**2
    products = centred_a.T @ centred_b - counts * shift_a * shift_b
    moments = np.stack(
        [
            counts,
            centre_a[:, None] + shift_a,
            centre_b + shift_b,
            squares_a,
            squares_b,
            products,
        ]
    )
    if counts.size > 1:
        # Missing values can leave a pair's valid rows far from the column centres, which loses
        # precision. Recompute such pairs with their own centres.
        imprecise = (squares_a < _CANCELLATION_THRESHOLD * raw_a) | (
            squares_b < _CANCELLATION_THRESHOLD * raw_b
        )
        for i, j in zip(*np.nonzero(imprecise)):
            both_finite = (mask_a[:, i] * mask_b[:, j]) > 0
            moments[:, i, j] = _compute_moments(
                a[both_finite, i, None], b[both_finite, j, None]
            ).ravel()
    return moments


def _centre_columns(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a 0/1 mask of finite values, the centred values and the column centres.

    Each centre is the value closest to the mean, so a constant column becomes exactly zero.
    """
    is_finite = np.isfinite(values)
    mean = np.sum(values, axis=0, where=is_finite) / np.maximum(
        is_finite.sum(axis=0), 1
    )
    nearest = np.where(is_finite, np.abs(values - mean), np.inf).argmin(axis=0)
    centre = np.where(
        is_finite.any(axis=0), values[nearest, np.arange(values.shape[1])], 0.0
    )
    return is_finite.astype(float), np.where(is_finite, values - centre, 0.0), centre


def _merge_moments(first: np.ndarray | None, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two batches (Chan, Golub and LeVeque, 1979)."""
    if first is None:
        return second
    counts = first[0] + second[0]
    weight = second[0] / np.maximum(counts, 1)
    delta_a, delta_b = delta = second[1:3] - first[1:3]
    between = first[0] * weight * np.stack([delta_a**2, delta_b**2, delta_a * delta_b])
    return np.concatenate(
        [[counts], first[1:3] + delta * weight, first[3:] + second[3:] + between]
    )
