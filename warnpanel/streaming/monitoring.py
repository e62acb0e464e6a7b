"""Monitoring metrics for the forecasts and the indicator feed.

These are streaming aggregations. Their state is one small row per group, and each micro-batch
upserts the groups that it changed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.classification import accuracy
from warnpanel.functions.text import are_rejected
from warnpanel.operators.panel import pack
from warnpanel.plans.inputs import is_graded, with_row_date
from warnpanel.plans.reporting.tables import summarise_forecasts
from warnpanel.sources.keyed_table import KeyedTable
from warnpanel.sources.storage import join_path, output_folder
from warnpanel.streaming.runner import (
    process_available,
    stream_table,
    stream_wide_table,
)

LATE_AFTER_DAYS = 90


def stream_forecast_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain KPIs and confusion matrix counts for graded forecasts in ``figures/``."""
    keys = ["economy_id", "model_name"]
    graded_df = stream_table(spark, data_dir, "past_forecasts").filter(is_graded())
    metrics_df = summarise_forecasts(graded_df, keys).select("*", accuracy())
    return _upsert_metrics(
        metrics_df, keys, output_folder(spark, output_dir, "stream_forecast_kpis")
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count undated rows, late rows and missing or rejected cells by economy and week.

    Results are stored in ``figures/``. Weeks are based on ``received_at`` and start on Monday. A row
    is late if it arrives more than 90 days after its date. Cells are counted in dated rows only.
    """
    raw_df, indicator_cols = stream_wide_table(
        spark, data_dir, "indicator_rows", "STRING"
    )
    received_date = F.col("received_at").cast("date")
    has_date = F.col("date").isNotNull()

    def count_null_cells(*, rejected: bool) -> Column:
        null_count = F.size(
            F.filter("blanks", lambda is_rejected: is_rejected == rejected)
        )
        return F.sum(F.when(has_date, null_count).otherwise(0))

    keys = ["economy_id", "week_start"]
    metrics_df = (
        with_row_date(pack(raw_df, indicator_cols, "string"))
        .withColumn("blanks", F.array_compact(are_rejected(F.col("indicators"))))
        .withColumn("week_start", F.date_sub(received_date, F.weekday(received_date)))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("records"),
            F.count_if(~has_date).alias("undated_rows"),
            F.count_if(F.datediff(received_date, "date") > LATE_AFTER_DAYS).alias(
                "late_rows"
            ),
            count_null_cells(rejected=False).alias("missing_cells"),
            count_null_cells(rejected=True).alias("rejected_cells"),
        )
    )
    return _upsert_metrics(
        metrics_df, keys, output_folder(spark, output_dir, "stream_feed_health")
    )


def _upsert_metrics(
    metrics_df: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    table = KeyedTable(
        metrics_df.sparkSession,
        join_path(folder, "figures"),
        metrics_df.schema.toDDL(),
        keys,
    )
    process_available(metrics_df, folder, table.upsert, mode="update")
    return table.read()
