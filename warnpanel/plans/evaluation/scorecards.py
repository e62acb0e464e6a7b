"""Classification metrics for the stored forecasts.

Unless stated otherwise, jobs use the graded forecasts (those with a valid prediction and
probability and a known target) without deduplicating them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warnpanel.functions.classification import accuracy, confusion_cells, squared_error
from warnpanel.functions.months import month_index
from warnpanel.functions.numbers import ratio
from warnpanel.operators.joins import shuffled
from warnpanel.plans.inputs import (
    read_current_flags,
    read_forecasts,
    read_graded_forecasts,
    read_usable_forecasts,
)
from warnpanel.plans.training.dataset import METRICS, evaluate
from warnpanel.schema import HORIZON, TARGET

ROLLING_MONTHS = 12


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, accuracy, and class-weighted precision, recall and F1."""
    graded_df = read_graded_forecasts(spark, data_dir)
    return evaluate(graded_df).select("model_name", "records", *METRICS)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all forecasts by model, target and prediction; invalid values form their own groups."""
    forecasts_df = read_forecasts(spark, data_dir)
    return forecasts_df.groupBy("model_name", TARGET, "prediction").agg(
        F.count("*").alias("records")
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the ``never`` (always 0) and ``persistence`` (no change) baselines.

    Both baselines achieve high accuracy because of class imbalance. Only forecasts with a known
    recession flag for their own month are included.
    """
    stacked_predictions = F.expr(
        "stack(3, 'model', int(prediction), 'never', 0, 'persistence', recession)"
    )
    confusion_df = (
        read_graded_forecasts(spark, data_dir)
        .filter(F.col("recession").isin(0, 1))
        .select("model_name", TARGET, stacked_predictions.alias("rule", "prediction"))
        .groupBy("model_name", "rule")
        .agg(F.count("*").alias("records"), *confusion_cells())
    )
    hit_rate = ratio("tp", F.col("tp") + F.col("fn"))
    false_alarm_rate = ratio("fp", F.col("fp") + F.col("tn"))
    return confusion_df.select(
        "model_name",
        "rule",
        "records",
        accuracy(),
        hit_rate.alias("hit_rate"),
        false_alarm_rate.alias("false_alarm_rate"),
        ((hit_rate + 1 - false_alarm_rate) / 2).alias("balanced_accuracy"),
    )


def regrade_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate the usable forecasts against the current flags three calendar months later.

    Returns, per economy and model, the number of ``unmatched`` forecasts, the number whose stored
    target has since been filled in or corrected, and the updated confusion counts and accuracy.
    """
    group_keys = ["economy_id", "model_name"]
    # Pre-aggregate duplicates so that a month scored many times does not skew the join.
    forecast_counts_df = (
        read_usable_forecasts(spark, data_dir)
        .filter(F.col("date").isNotNull())
        .withColumn("due", F.add_months("date", HORIZON))
        .groupBy(*group_keys, "area_id", "due", TARGET, "prediction")
        .count()
    )
    actuals_df = read_current_flags(spark, data_dir).toDF("area_id", "due", "truth")
    actual, count = F.col("truth"), F.col("count")
    target_changed = actual.isNotNull() & ~actual.eqNullSafe(F.col(TARGET))
    return (
        forecast_counts_df.join(shuffled(actuals_df), ["area_id", "due"], "left")
        .groupBy(*group_keys)
        .agg(
            F.sum(F.when(actual.isNull(), count).otherwise(0)).alias("unmatched"),
            F.sum(F.when(target_changed, count).otherwise(0)).alias("changed_targets"),
            *confusion_cells("truth", weight=count),
        )
        .select("*", accuracy())
    )


def rolling_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling twelve-month accuracy, hit rate and Brier score per economy and model.

    Degrading metrics indicate that a model needs retraining. The window runs over monthly sums,
    which weights all rows equally and avoids shuffling an economy's rows into a single task.
    """
    is_positive = F.col(TARGET) == 1
    is_correct = F.col("prediction") == F.col(TARGET)
    aggregations = {
        "records": F.count("*"),
        "right": F.count_if(is_correct),
        "positives": F.count_if(is_positive),
        "hits": F.count_if(is_positive & is_correct),
        "squared_error": F.sum(squared_error()),
    }
    group_keys = ["economy_id", "model_name"]
    monthly_df = (
        read_graded_forecasts(spark, data_dir)
        .filter(F.col("date").isNotNull())
        .groupBy(*group_keys, F.trunc("date", "month").alias("month_start"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    month_window = Window.partitionBy(*group_keys).orderBy(month_index("month_start"))
    rolling_window = month_window.rangeBetween(1 - ROLLING_MONTHS, 0)
    return monthly_df.withColumns(
        {name: F.sum(name).over(rolling_window) for name in aggregations}
    ).select(
        *group_keys,
        "month_start",
        "records",
        ratio("right", "records").alias("accuracy"),
        ratio("hits", "positives").alias("hit_rate"),
        ratio("squared_error", "records").alias("brier"),
    )
