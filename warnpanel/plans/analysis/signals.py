"""Measure the indicators' predictive power for recessions and their redundancy.

All statistics ignore non-finite values. Indicators with no finite values are still listed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.numbers import ratio, sample_stddev
from warnpanel.operators.correlation import pairwise_correlations
from warnpanel.operators.joins import LookupTable, shuffled
from warnpanel.operators.monthly import get_future_flags
from warnpanel.operators.panel import (
    build_indicator_positions,
    finite_values,
    add_missing_indicators,
    indicator_name_at,
)
from warnpanel.operators.ranking import roc_areas
from warnpanel.plans.inputs import (
    AREA_DATE_KEY,
    read_current_flags,
    read_current_row_ids,
    read_panel,
)
from warnpanel.plans.training.dataset import TrainingSet
from warnpanel.schema import TARGET

MAX_LEAD_MONTHS = 12


def indicator_recession_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each indicator's mean before recessions (target 1) with its mean at other times.

    ``effect_size`` is the difference in means over the pooled standard deviation (Cohen's d).
    """
    dataset = TrainingSet.read(spark, data_dir)
    class_0, class_1 = (
        F.when(F.col(TARGET) == label, F.col("value")) for label in (0, 1)
    )

    def sum_of_squares(value: Column) -> Column:
        return F.zeroifnull(sample_stddev(value) ** 2 * (F.count(value) - 1))

    pooled_std_dev = F.sqrt(
        ratio(
            sum_of_squares(class_0) + sum_of_squares(class_1),
            F.count(class_0) + F.count(class_1) - 2,
        )
    )
    contrast_df = (
        finite_values(dataset.rows, dataset.names, TARGET)
        .groupBy("position")
        .agg(
            F.count(class_0).alias("count_0"),
            F.count(class_1).alias("count_1"),
            F.avg(class_0).alias("mean_0"),
            F.avg(class_1).alias("mean_1"),
            ratio(F.avg(class_1) - F.avg(class_0), pooled_std_dev).alias("effect_size"),
        )
    )
    return add_missing_indicators(contrast_df, dataset.names, "count_0", "count_1")


def indicator_roc_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's exact univariate ROC AUC for recessions three months ahead.

    ``strength`` ignores direction, as an indicator that falls before recessions is also predictive.
    """
    dataset = TrainingSet.read(spark, data_dir)
    values_df = finite_values(dataset.rows, dataset.names, TARGET)
    auc_df = roc_areas(
        values_df,
        ["position"],
        "value",
        TARGET,
        dataset.rows.count() * len(dataset.names),
    )
    all_indicators_df = add_missing_indicators(
        auc_df, dataset.names, "positives", "negatives"
    )
    return all_indicators_df.withColumn("strength", F.greatest("auc", 1 - F.col("auc")))


def indicator_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each indicator with its area's recession flag 0 to 12 calendar months later.

    The offset with the strongest correlation gives the indicator's lead time. Uses the latest
    version of each raw row and flag, pooled across all areas.
    """
    panel_df, indicator_names = read_panel(spark, data_dir)
    lead_months = range(MAX_LEAD_MONTHS + 1)
    future_flags_df = get_future_flags(read_current_flags(spark, data_dir), lead_months)
    row_flags_df = read_current_row_ids(spark, data_dir).join(
        shuffled(future_flags_df), AREA_DATE_KEY
    )
    joined_df = LookupTable(
        row_flags_df.select("row_id", "flags"), ["row_id"], row_bytes=128
    ).join_to(panel_df)
    correlations_df = pairwise_correlations(joined_df, "indicators", "flags")
    return _add_missing_pairs(
        correlations_df, indicator_names, F.lit(list(lead_months))
    ).select(
        indicator_name_at(indicator_names, "position_a"),
        F.col("position_b").alias("months_ahead"),
        "pairs",
        "correlation",
    )


def indicator_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise-complete correlations on the training set to find redundant indicators."""
    dataset = TrainingSet.read(spark, data_dir)
    correlations_df = pairwise_correlations(dataset.packed, "indicators")
    positions = F.sequence(F.lit(0), F.lit(len(dataset.names) - 1))
    later_positions = F.filter(
        positions, lambda position: position > F.col("position_a")
    )
    return _add_missing_pairs(correlations_df, dataset.names, later_positions).select(
        indicator_name_at(dataset.names, "position_a").alias("indicator_a"),
        indicator_name_at(dataset.names, "position_b").alias("indicator_b"),
        "pairs",
        "correlation",
    )


def _add_missing_pairs(
    correlations_df: DataFrame, indicator_names: list[str], positions_b: Column
) -> DataFrame:
    """Add a zero-count row for each column pair that has no observations."""
    expected_pairs_df = (
        build_indicator_positions(correlations_df.sparkSession, indicator_names)
        .toDF("position_a")
        .withColumn("position_b", F.explode(positions_b))
    )
    all_pairs_df = expected_pairs_df.join(
        shuffled(correlations_df), ["position_a", "position_b"], "left"
    )
    return all_pairs_df.fillna(0, ["pairs"])
