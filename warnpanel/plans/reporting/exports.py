"""Jobs that write forecast exports, load them and build dashboard tables from them."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.classification import CONFUSION_CELLS
from warnpanel.operators.joins import shuffled
from warnpanel.plans.inputs import read_forecasts
from warnpanel.plans.reporting.tables import summarise_forecasts, write_dashboard
from warnpanel.schema import FOREST
from warnpanel.session import run_concurrently
from warnpanel.sources.csv_files import LOCALE, STANDARD, Dialect, write_and_read_csv
from warnpanel.sources.exports import (
    FORECAST_FIELDS,
    LOCALE_FILE,
    resolve_export_sources,
    parse_forecast_lines,
    read_export_folder,
)
from warnpanel.sources.storage import (
    join_path,
    materialize,
    output_folder,
    store_parquet,
    write_report,
)
from warnpanel.sources.tables import read_table


def export_forecasts_for_bi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all stored random forest forecasts losslessly in both CSV dialects.

    ``standard/`` uses comma delimiters and decimal points; ``locale/`` uses semicolon delimiters
    and decimal commas. Returns the union of both exports, read back with typed columns.
    """
    forest_df = read_forecasts(spark, data_dir).filter(F.col("model_name") == FOREST)
    forecasts_df = forest_df.select("forecast_id", "area_id", *FORECAST_FIELDS)
    folder = output_folder(spark, output_dir, "export_forecasts_for_bi")

    def export_csv(dialect: Dialect) -> DataFrame:
        stored_df = write_and_read_csv(
            forecasts_df, join_path(folder, dialect.name), dialect
        )
        return stored_df.select(F.lit(dialect.name).alias("dialect"), "*")

    export_dfs = run_concurrently(
        spark, partial(export_csv, STANDARD), partial(export_csv, LOCALE)
    )
    return reduce(DataFrame.unionByName, export_dfs)


def load_forecast_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid lines of every export in ``export_files`` into the ``forecasts/`` table.

    Invalid lines are written to ``invalid_lines/`` with their file ID and line number. Exports
    without a forecast file are listed in ``missing_exports/``.
    """
    folder = output_folder(spark, output_dir, "load_forecast_exports")
    files_df = read_table(spark, data_dir, "export_files")
    is_valid = F.col("valid")
    lines_df = materialize(
        parse_forecast_lines(files_df).withColumn(
            "line", F.when(~is_valid, F.col("line"))
        )
    )
    id_cols = ["file_id", "line_no", "export_id", "area_id"]
    valid_df = lines_df.filter(is_valid).select(*id_cols, *FORECAST_FIELDS)
    invalid_df = lines_df.filter(~is_valid).select(*id_cols, "line")
    stored_df, *_ = run_concurrently(
        spark,
        lambda: store_parquet(valid_df, join_path(folder, "forecasts")),
        lambda: store_parquet(invalid_df, join_path(folder, "invalid_lines")),
        lambda: _report_missing(resolve_export_sources(files_df), folder),
    )
    return stored_df


def build_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dashboard tables for every export in ``export_files``.

    Writes ``headline/``, ``confusion_matrix/``, ``probability_series/``, ``actual_vs_predicted/``,
    ``forecast_table/`` and ``missing_exports/``. Returns each export's source, valid and invalid
    line counts, headline KPIs and confusion counts.
    """
    folder = output_folder(spark, output_dir, "build_dashboard")
    files_df = read_table(spark, data_dir, "export_files")
    lines_df = materialize(parse_forecast_lines(files_df).drop("line"))
    metrics_df = summarise_forecasts(
        lines_df, ["export_id"], F.count_if(~F.col("valid")).alias("bad_lines")
    )
    count_cols = ["records", "bad_lines", "actual_recessions", "predicted_recessions"]
    summary_df = (
        resolve_export_sources(files_df)
        .join(shuffled(metrics_df), "export_id", "left")
        .fillna(0, [*count_cols, *CONFUSION_CELLS])
        .select(
            "export_id", "source", *count_cols, "mean_probability", *CONFUSION_CELLS
        )
    )
    sorted_df = lines_df.filter("valid").orderBy(
        "export_id", "date", "file_id", "line_no"
    )
    summary_df, forecasts_df = run_concurrently(
        spark, partial(materialize, summary_df), partial(materialize, sorted_df)
    )
    run_concurrently(
        spark,
        lambda: write_dashboard(forecasts_df, summary_df, ["export_id"], folder),
        lambda: _report_missing(summary_df, folder),
    )
    return summary_df


def dashboard_from_folder(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    *,
    locale_file: str = LOCALE_FILE,
) -> DataFrame:
    """Build the dashboard tables for one export folder on the file system and return its summary.

    Reads all ``part-*.csv`` files. If there are none or the folder does not exist, falls back to
    ``locale_file``, which uses semicolon delimiters and decimal commas. This can be a path, or a
    file name in the folder or its parent, where the training jobs write it. Raises
    ``FileNotFoundError`` if the fallback is also missing.
    """
    lines_df = read_export_folder(spark, export_dir, locale_file)
    forecasts_df = materialize(lines_df.orderBy("date", "prob_recession"))
    summary_df = materialize(
        summarise_forecasts(
            forecasts_df, [], F.count_if(~F.col("valid")).alias("bad_lines")
        )
    )
    write_dashboard(forecasts_df.filter("valid"), summary_df, [], output_dir)
    return summary_df


def _report_missing(sources_df: DataFrame, folder: str) -> None:
    missing_df = sources_df.filter(F.col("source") == "missing").select("export_id")
    path = join_path(folder, "missing_exports")
    line = f"exports without a forecast file: {store_parquet(missing_df, path).count()} ({path})"
    write_report(sources_df.sparkSession, folder, [line])
