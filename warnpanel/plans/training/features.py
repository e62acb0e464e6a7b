"""Feature vector assembly and scaling for training rows, with missing values kept as NaN."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.columns import double_array
from warnpanel.functions.numbers import finite, sample_stddev
from warnpanel.operators.panel import add_missing_indicators, melt_columns
from warnpanel.operators.split import split_name
from warnpanel.plans.training.dataset import TrainingSet
from warnpanel.schema import TARGET
from warnpanel.sources.storage import join_path, output_folder, store_parquet


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each row's indicators into ``features``, replace nulls with NaN and count the NaNs.

    The column's ``feature_names`` metadata lists the indicators in vector order.
    """
    dataset = TrainingSet.read(spark, data_dir)
    features = F.transform(
        "indicators", lambda value: F.coalesce(value, F.lit(math.nan))
    )
    missing_values = F.filter(
        "indicators", lambda value: value.isNull() | F.isnan(value)
    )
    return dataset.packed.select(
        "sample_id",
        features.alias("features", metadata={"feature_names": list(dataset.names)}),
        F.size(missing_values).alias("nan_features"),
        TARGET,
    )


def scale_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Divide each feature by its sample standard deviation on the training rows, without centring.

    Missing values are not imputed: a column with any null or non-finite training value becomes NaN
    in every row, and a constant column becomes 0. The standard deviations are written to
    ``deviations/`` for later scoring.
    """
    dataset = TrainingSet.read(spark, data_dir)
    finite_value = finite(F.col("value"))
    std_dev = F.when(F.count(finite_value) < F.count("*"), math.nan).otherwise(
        sample_stddev(finite_value)
    )
    long_df = melt_columns(dataset.train.rows, dataset.names)
    stats_df = long_df.groupBy("position").agg(std_dev.alias("std_dev"))
    all_stats_df = add_missing_indicators(stats_df, dataset.names)
    folder = output_folder(spark, output_dir, "scale_features")
    stored_df = store_parquet(
        all_stats_df.withColumn("std_dev", F.zeroifnull("std_dev")),
        join_path(folder, "deviations"),
    )

    std_devs = dict(stored_df.collect())
    factors = double_array(
        1 / std_devs[name] if std_devs[name] else 0.0 for name in dataset.names
    )
    features = F.zip_with(
        "indicators",
        factors,
        lambda value, factor: F.coalesce(value * factor, F.lit(math.nan)),
    )
    return dataset.packed.select(
        "sample_id", split_name(dataset.split.is_train), features.alias("features")
    )
