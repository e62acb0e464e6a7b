"""Helpers that build and write dashboard tables from any DataFrame of forecasts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warnpanel.functions.classification import confusion_cells, dashboard_metrics
from warnpanel.functions.numbers import percent_text
from warnpanel.schema import TARGET
from warnpanel.session import run_concurrently
from warnpanel.sources.storage import join_path, store_parquet

# Legend labels for the actual-versus-predicted chart, keyed by source column.
SERIES_NAMES = {TARGET: "Recesión real", "prediction": "Predicción del modelo"}


def summarise_forecasts(
    forecasts_df: DataFrame, keys: Sequence[str], *extra_aggs
) -> DataFrame:
    """Compute the headline KPIs, confusion counts and any ``extra_aggs``, grouped by ``keys``."""
    return forecasts_df.groupBy(*keys).agg(
        *dashboard_metrics(), *confusion_cells(), *extra_aggs
    )


def build_confusion_matrix(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reshape confusion counts into one row per actual class and one column per predicted class."""
    stack_expr = "stack(2, 0, tn, fp, 1, fn, tp) AS (actual, predicted_0, predicted_1)"
    return counts_df.selectExpr(*keys, stack_expr)


def build_comparison_series(
    forecasts_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot each forecast's target and prediction into two rows of ``variable`` and ``value``."""
    value_cols = [
        F.col(column).cast("int").alias(name) for column, name in SERIES_NAMES.items()
    ]
    return forecasts_df.unpivot(list(id_cols), value_cols, "variable", "value")


def forecast_table(forecasts_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Format forecasts for display, with integer classes and the probability as a percentage."""
    return forecasts_df.select(
        *id_cols,
        "date",
        "recession",
        TARGET,
        F.col("prediction").cast("int"),
        percent_text(F.col("prob_recession")).alias("prob_recession"),
    )


def write_dashboard(
    forecasts_df: DataFrame, summary_df: DataFrame, keys: Sequence[str], folder: str
) -> None:
    """Overwrite the five dashboard Parquet tables, preserving forecast order in the series.

    Both DataFrames are read several times and should be materialized first. ``summary_df`` is the
    output of `summarise_forecasts`.
    """
    id_cols = [
        column for column in (*keys, "area_id") if column in forecasts_df.columns
    ]
    mean_text = percent_text(F.col("mean_probability"))
    tables = {
        "headline": summary_df.withColumn("mean_probability_text", mean_text),
        "confusion_matrix": build_confusion_matrix(summary_df, keys),
        "probability_series": forecasts_df.select(*id_cols, "date", "prob_recession"),
        "actual_vs_predicted": build_comparison_series(
            forecasts_df, [*id_cols, "date"]
        ),
        "forecast_table": forecast_table(forecasts_df, id_cols),
    }
    write_tasks = (
        partial(store_parquet, df, join_path(folder, name))
        for name, df in tables.items()
    )
    run_concurrently(forecasts_df.sparkSession, *write_tasks)
