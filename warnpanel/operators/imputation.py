"""Mean imputation of missing values in the ``indicators`` array."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.functions.numbers import finite
from warnpanel.operators.panel import melt


def column_means(
    df: DataFrame, num_indicators: int, *, finite_only: bool = True
) -> list[float | None]:
    """Compute each indicator's mean in one pass, returning None for those with no values.

    If ``finite_only`` is False, only nulls are skipped, so NaN and infinity propagate to the mean.
    """
    means = dict(melt(df).groupBy("position").agg(_mean(finite_only)).collect())
    return [means.get(position) for position in range(num_indicators)]


def group_means(
    df: DataFrame, keys: Sequence[str], *, finite_only: bool = True
) -> DataFrame:
    """Compute `column_means` per key, returned in the array column ``means``."""
    means_df = melt(df, *keys).groupBy(*keys, "position").agg(_mean(finite_only))
    ordered_means = F.sort_array(F.collect_list(F.struct("position", "mean")))
    return means_df.groupBy(*keys).agg(ordered_means["mean"].alias("means"))


def fill_non_finite(values: Column | str, fill_values: Column | str) -> Column:
    """Replace null, NaN and infinite elements with the fill value at the same index."""
    return F.zip_with(
        values, fill_values, lambda value, fill: F.coalesce(finite(value), fill)
    )


def fill_null_and_nan(values: Column | str, fill_values: Column | str) -> Column:
    """Replace null and NaN elements with the fill value at the same index, keeping infinities."""
    return F.zip_with(
        values, fill_values, lambda value, fill: F.coalesce(F.nanvl(value, fill), fill)
    )


def _mean(finite_only: bool) -> Column:
    """Build a mean aggregate that is exact for constant columns, to avoid imputing rounding error."""
    value = finite(F.col("value")) if finite_only else F.col("value")
    return (
        F.when(F.min(value) == F.max(value), F.min(value))
        .otherwise(F.avg(value))
        .alias("mean")
    )
