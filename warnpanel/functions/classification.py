"""Predictions, confusion matrix counts and metrics for binary classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from warnpanel.functions.numbers import ratio
from warnpanel.schema import TARGET

PREDICTION_THRESHOLD = 0.5
# Confusion matrix cell -> (actual class, predicted class).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def predict_label(probability: Column) -> Column:
    """Return the ``prediction`` column: 1.0 above the probability threshold, 0.0 at or below it."""
    return (probability > PREDICTION_THRESHOLD).cast("double").alias("prediction")


def forecast_columns(probability: Column) -> list[Column]:
    """Derive the exported prediction and class probabilities from the recession probability."""
    return [
        predict_label(probability),
        (1 - probability).alias("prob_no_recession"),
        probability.alias("prob_recession"),
    ]


def squared_error() -> Column:
    """Return the per-forecast squared error, whose mean is the Brier score."""
    error = F.col("prob_recession") - F.col(TARGET)
    return error * error


def confusion_cells(
    label_col: str = TARGET, weight: Column | None = None
) -> list[Column]:
    """Return ``tn, fp, fn, tp`` aggregates for ``prediction``, with an optional row ``weight``."""
    weight = F.lit(1) if weight is None else weight
    cells = []
    for name, (actual_class, predicted_class) in CONFUSION_CELLS.items():
        in_cell = (F.col(label_col) == actual_class) & (
            F.col("prediction") == predicted_class
        )
        cells.append(F.coalesce(F.sum(F.when(in_cell, weight)), F.lit(0)).alias(name))
    return cells


def dashboard_metrics() -> list[Column]:
    """Return the aggregates for the dashboard's four KPI cards."""
    return [
        F.count("prediction").alias("records"),
        F.count_if(F.col(TARGET) == 1).alias("actual_recessions"),
        F.count_if(F.col("prediction") == 1).alias("predicted_recessions"),
        F.avg("prob_recession").alias("mean_probability"),
    ]


def accuracy() -> Column:
    """Compute accuracy from the four confusion matrix columns."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return ratio(tn + tp, tn + fp + fn + tp).alias("accuracy")


def weighted_metrics() -> list[Column]:
    """Compute ``accuracy, precision, recall, f1`` from the four confusion matrix columns.

    The last three are support-weighted averages over both classes; undefined ratios count as 0.
    """
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)

    def weighted_average(neg_metric: Column, pos_metric: Column) -> Column:
        total = (tn + fp) * F.zeroifnull(neg_metric) + (fn + tp) * F.zeroifnull(
            pos_metric
        )
        return ratio(total, tn + fp + fn + tp)

    return [
        accuracy(),
        weighted_average(ratio(tn, tn + fn), ratio(tp, tp + fp)).alias("precision"),
        # Support-weighted recall equals accuracy because the weights cancel the denominators.
        accuracy().alias("recall"),
        weighted_average(
            ratio(2 * tn, 2 * tn + fp + fn), ratio(2 * tp, 2 * tp + fp + fn)
        ).alias("f1"),
    ]
