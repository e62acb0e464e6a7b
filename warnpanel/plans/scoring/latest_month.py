"""Recession forecasts for each area's latest month, whose outcome is not yet known."""

from pyspark.sql import DataFrame, SparkSession

from warnpanel.models.pipelines import fit_forecasters, forest
from warnpanel.operators.joins import LookupTable
from warnpanel.operators.latest import get_latest_records
from warnpanel.operators.panel import unpack_indicators
from warnpanel.plans.inputs import (
    ROW_ARRIVAL_ORDER,
    read_row_dates,
    parse_indicator_rows,
)
from warnpanel.plans.training.dataset import TrainingSet, save_models
from warnpanel.schema import FOREST
from warnpanel.session import run_concurrently
from warnpanel.sources.storage import (
    join_path,
    materialize,
    output_folder,
    store_parquet,
)
from warnpanel.sources.tables import read_wide_table

_ID_COLUMNS = ["area_id", "economy_id", "row_id", "date"]


def forecast_latest_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the random forest on all training rows and score each area's latest raw indicator row.

    Saves the model and overwrites the ``warnings/`` table.
    """
    dataset = TrainingSet.read(spark, data_dir)
    (model,), latest_df = run_concurrently(
        spark,
        lambda: fit_forecasters(
            dataset.rows, dataset.names, [forest()], dataset.ids, dataset.rows.count()
        ),
        lambda: _read_latest_rows(spark, data_dir, dataset),
    )
    forecasts_df = model.score(latest_df, *_ID_COLUMNS).drop("prob_no_recession")
    folder = output_folder(spark, output_dir, "forecast_latest_month")
    warnings_df, _ = run_concurrently(
        spark,
        lambda: store_parquet(forecasts_df, join_path(folder, "warnings")),
        lambda: save_models(spark, folder, {FOREST: model}),
    )
    return warnings_df


def _read_latest_rows(
    spark: SparkSession, data_dir: str, dataset: TrainingSet
) -> DataFrame:
    """Read each area's latest row, selecting on IDs and dates so only its cells are parsed."""
    dates_df = read_row_dates(spark, data_dir)
    latest_ids_df = get_latest_records(
        dates_df, ["area_id"], ["date", *ROW_ARRIVAL_ORDER], ["row_id"]
    )
    raw_df, _ = read_wide_table(spark, data_dir, "indicator_rows")
    latest_df = LookupTable(
        latest_ids_df.select("row_id"), ["row_id"], row_bytes=32
    ).join_to(raw_df)
    parsed_df = parse_indicator_rows(latest_df, dataset.names).select(
        *_ID_COLUMNS, "indicators"
    )
    return unpack_indicators(materialize(parsed_df), dataset.names)
