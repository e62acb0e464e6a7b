"""Store many fitted logistic regressions in one table and score rows by joining to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.functions.numbers import ratio, sigmoid
from warnpanel.operators.imputation import fill_non_finite
from warnpanel.operators.joins import LookupTable


def build_model_table(fits_df: DataFrame) -> DataFrame:
    """Convert finished Newton fits to models with ``coefficients`` for scaled, uncentred features."""
    centring_offset = _weighted_sum(F.col("fill_values"), "weights")
    return fits_df.select(
        "model_id",
        "train_rows",
        "train_positives",
        "fill_values",
        "std_devs",
        F.slice("weights", 1, F.size("std_devs")).alias("coefficients"),
        (F.element_at("weights", -1) - centring_offset).alias("intercept"),
        "iterations",
        "converged",
    )


def build_model_lookup(
    models_df: DataFrame, join_key: str, num_features: int
) -> LookupTable:
    """Build a lookup table from materialized models or fits with ``num_features`` indicators."""
    return LookupTable(
        models_df, [join_key], row_bytes=4 * 8 * (num_features + 1) + 256, stored=True
    )


def fitted_probability() -> Column:
    """Return the probability that the joined model predicts from a row's ``indicators``."""
    imputed = fill_non_finite("indicators", "fill_values")
    return sigmoid(F.col("intercept") + _weighted_sum(imputed, "coefficients"))


def _weighted_sum(values: Column, weights_col: str) -> Column:
    """Sum weight * value / standard deviation over the non-constant indicators."""
    terms = F.zip_with(
        F.zip_with(values, "std_devs", ratio), weights_col, lambda x, weight: x * weight
    )
    return F.aggregate(
        terms, F.lit(0.0), lambda total, term: total + F.coalesce(term, F.lit(0.0))
    )
