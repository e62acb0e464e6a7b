"""Mean imputation of indicators without leakage across periods or economies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.columns import double_array
from warnpanel.functions.numbers import finite
from warnpanel.operators.imputation import column_means, fill_non_finite, group_means
from warnpanel.operators.joins import LookupTable
from warnpanel.operators.split import split_by_time, split_name
from warnpanel.plans.inputs import read_panel, read_row_dates
from warnpanel.session import run_concurrently
from warnpanel.sources.storage import materialize_columns


def fill_with_training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill non-finite indicators with the finite means of the earliest 80% of the dated rows.

    Means over all rows would leak the test period into the features. If an indicator has no
    finite training value, its missing values are left as null.
    """
    panel, names = read_panel(spark, data_dir)
    rows, split = run_concurrently(
        spark,
        lambda: materialize_columns(
            panel.select("row_id", "area_id", "date", "indicators")
        ),
        lambda: split_by_time(read_row_dates(spark, data_dir), ["date", "row_id"]),
    )
    means = double_array(column_means(rows.filter(split.is_train), len(names)))
    imputed = fill_non_finite("indicators", means).alias("indicators")
    return rows.select("row_id", "area_id", "date", split_name(split.is_train), imputed)


def fill_with_economy_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill non-finite indicators with the finite means of the row's own economy.

    ``filled_cells`` counts the imputed values. Missing values stay null if the economy has no mean.
    """
    panel, names = read_panel(spark, data_dir)
    id_columns = ["row_id", "economy_id", "area_id", "date"]
    rows = materialize_columns(panel.select(*id_columns, "indicators"))
    keys = ["economy_id"]
    means = LookupTable(group_means(rows, keys), keys, row_bytes=9 * len(names) + 64)
    fill_values = F.zip_with(
        "indicators", "means", lambda value, mean: F.when(finite(value).isNull(), mean)
    )
    return means.join_to(rows, ["row_id"]).select(
        *id_columns,
        F.size(F.array_compact(fill_values)).alias("filled_cells"),
        fill_non_finite("indicators", "means").alias("indicators"),
    )
