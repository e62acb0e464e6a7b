"""Distribution statistics for the finite indicator values in the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.columns import double_array
from warnpanel.functions.numbers import ratio
from warnpanel.operators.panel import (
    finite_values,
    add_missing_indicators,
    indicator_name_at,
)
from warnpanel.operators.ranking import threshold_counts
from warnpanel.plans.training.dataset import TrainingSet

BINS = 32

# The relative rank error of each approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2_000


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each indicator's distribution drift between the training and test periods.

    ``distance`` is the exact Kolmogorov-Smirnov statistic. ``outside_share`` is the fraction of
    test values outside the training range, where a random forest cannot distinguish values.
    """
    dataset = TrainingSet.read(spark, data_dir)
    is_test = (~dataset.split.is_train).cast("int").alias("is_test")
    values_df = finite_values(dataset.rows, dataset.names, is_test)
    cell_count = (dataset.split.train_rows + dataset.split.test_rows) * len(
        dataset.names
    )
    # Test is the positive class: ``tp`` and ``fp`` count test and training values >= the threshold.
    counts_df = threshold_counts(
        values_df, ["position"], "value", "is_test", cell_count
    )
    test_share = ratio("tp", "total_positives")
    train_share = ratio("fp", "total_negatives")
    above_train_max = F.col("fp") == 0
    below_train_min = F.col("fp") - F.col("negatives") == F.col("total_negatives")
    out_of_range_count = F.sum(
        F.when(above_train_max | below_train_min, F.col("positives")).otherwise(0)
    )
    drift_df = counts_df.groupBy("position").agg(
        F.sum("negatives").alias("train_values"),
        F.sum("positives").alias("test_values"),
        F.max(F.abs(test_share - train_share)).alias("distance"),
        F.when(
            F.sum("negatives") > 0, ratio(out_of_range_count, F.sum("positives"))
        ).alias("outside_share"),
    )
    return add_missing_indicators(
        drift_df, dataset.names, "train_values", "test_values"
    )


def approx_indicator_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 32 approximate quantile bins per indicator, matching the random forest's bin count.

    Each of the 31 cut points is an observed value, found in one pass by a mergeable sketch.
    """
    dataset = TrainingSet.read(spark, data_dir)
    quantile_levels = double_array(i / BINS for i in range(1, BINS))
    cut_points_df = (
        finite_values(dataset.rows, dataset.names)
        .groupBy("position")
        .agg(
            F.count("*").alias("finite_values"),
            F.percentile_approx("value", quantile_levels, _SKETCH_ACCURACY).alias(
                "cuts"
            ),
        )
        .select("*", F.posexplode("cuts").alias("index", "cut_value"))
    )
    cut_no = (F.col("index") + 1).alias("cut_no")
    return cut_points_df.select(
        indicator_name_at(dataset.names), cut_no, "finite_values", "cut_value"
    )
