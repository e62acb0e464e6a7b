"""Ranking metrics and alarm threshold selection for the graded forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.numbers import ratio
from warnpanel.operators.latest import get_latest_records
from warnpanel.operators.ranking import (
    area_under_curve,
    class_counts,
    estimated_roc_areas,
    threshold_counts,
)
from warnpanel.plans.inputs import read_graded_forecasts
from warnpanel.schema import TARGET

_ECONOMY_MODEL_KEY = ["economy_id", "model_name"]


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's true and false positives, using each distinct probability as a threshold.

    Each row is a point on both the ROC curve and the precision-recall curve.
    """
    return _compute_threshold_curves(spark, data_dir, ["model_name"]).select(
        "model_name",
        "threshold",
        "tp",
        "fp",
        ratio("tp", "total_positives").alias("true_positive_rate"),
        ratio("fp", "total_negatives").alias("false_positive_rate"),
        "precision",
    )


def roc_area_by_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision per economy and model."""
    average_precision = ratio(
        F.sum(F.col("positives") * F.col("precision")), F.sum("positives")
    )
    return (
        _compute_threshold_curves(spark, data_dir, _ECONOMY_MODEL_KEY)
        .groupBy(*_ECONOMY_MODEL_KEY)
        .agg(
            *class_counts(),
            area_under_curve(),
            average_precision.alias("average_precision")
        )
    )


def best_alarm_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises F1 for the recession class, per economy and model.

    The default of 0.5 has low recall on such a rare class. Ties are broken by the highest
    threshold, and groups with no recessions are omitted.
    """
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    candidates_df = (
        _compute_threshold_curves(spark, data_dir, _ECONOMY_MODEL_KEY)
        # Lowering the threshold to a score with no positives can only add false positives.
        .filter(F.col("positives") > 0)
        .withColumn("fn", F.col("total_positives") - tp)
        .withColumn("f1", 2 * tp / (2 * tp + fp + fn))
    )
    output_columns = ["threshold", "tp", "fp", "fn", "f1"]
    return get_latest_records(
        candidates_df, _ECONOMY_MODEL_KEY, ["f1", "threshold"], output_columns
    )


def approx_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC per year to within 0.0025, in one pass and without sorting."""
    forecasts_df = read_graded_forecasts(spark, data_dir).filter(
        F.col("date").isNotNull()
    )
    with_year_df = forecasts_df.withColumn("year", F.year("date"))
    return estimated_roc_areas(
        with_year_df, ["model_name", "year"], "prob_recession", TARGET
    )


def _compute_threshold_curves(
    spark: SparkSession, data_dir: str, keys: list[str]
) -> DataFrame:
    graded_df = read_graded_forecasts(spark, data_dir)
    counts_df = threshold_counts(graded_df, keys, "prob_recession", TARGET)
    return counts_df.withColumn("precision", ratio("tp", F.col("tp") + F.col("fp")))
