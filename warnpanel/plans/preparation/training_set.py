"""Prepare the training set and publish it with human-readable column titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.columns import double_array
from warnpanel.functions.numbers import finite
from warnpanel.operators.imputation import (
    column_means,
    fill_non_finite,
    fill_null_and_nan,
)
from warnpanel.operators.panel import (
    add_missing_indicators,
    melt,
    pack,
    unpack_indicators,
)
from warnpanel.operators.series import join_sorted
from warnpanel.plans.inputs import read_panel
from warnpanel.plans.preparation.labels import PAIR_ORDER, build_labelled_pairs
from warnpanel.schema import LABELS, PREPARED_IDS
from warnpanel.session import run_concurrently
from warnpanel.sources.csv_files import write_and_read_csv, write_csv
from warnpanel.sources.raw_csv import import_csv_files
from warnpanel.sources.storage import (
    join_path,
    log,
    materialize,
    output_folder,
    store_parquet,
    write_report,
)
from warnpanel.sources.tables import collect_fixed_table, read_wide_table

TRAINING_SET = "training_set"
TRAINING_SET_CSV = "training_set_csv"
PREVIEW_ROWS = 10


def prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    finite_means: bool = False,
    single_csv_file: bool = False,
) -> DataFrame:
    """Clean the raw indicators, join the flags, label three rows ahead and impute missing values.

    Null and NaN indicators are replaced with their column's mean over the labelled rows. NaN and
    infinity propagate into that mean, and an all-null column stays null. With ``finite_means``,
    every non-finite value is replaced with the mean of the finite values, or 0 if there are none,
    so any model can train on the result.

    Overwrites ``training_set/`` (Parquet) and ``training_set_csv/``, both sorted by date with one
    column per indicator, and reports their size and earliest rows. Returns the stored rows.
    """
    folder = output_folder(spark, output_dir, "prepare_training_set")
    panel, names = read_panel(spark, data_dir)
    features = panel.select("date", "row_id", "economy_id", "indicators")
    pairs = materialize(build_labelled_pairs(spark, data_dir))
    labelled = join_sorted(pairs, features, ["date", "row_id"], "flag_id")
    # Materialize to parse, shuffle and sort only once; the means and both outputs reuse this order.
    ordered = materialize(labelled.select(*PREPARED_IDS, "indicators", *LABELS))

    means = column_means(ordered, len(names), finite_only=finite_means)
    if finite_means:
        imputed = fill_non_finite(
            "indicators", double_array(mean or 0.0 for mean in means)
        )
    else:
        imputed = fill_null_and_nan("indicators", double_array(means))
    training_set = unpack_indicators(ordered.withColumn("indicators", imputed), names)
    csv_path = join_path(folder, TRAINING_SET_CSV)
    stored, _ = run_concurrently(
        spark,
        lambda: store_parquet(training_set, join_path(folder, TRAINING_SET)),
        lambda: write_csv(training_set, csv_path, single_file=single_csv_file),
    )
    write_report(spark, folder, _describe_training_set(stored))
    return pack(stored, names)


def prepare_from_csv_files(
    spark: SparkSession,
    indicator_csv: str,
    label_csv: str,
    output_dir: str,
    *,
    single_csv_file: bool = False,
) -> DataFrame:
    """Prepare the training set directly from CSV files of indicators and recession flags.

    Each source is a file or a folder of files. Each line has the month followed by the indicators
    or the flag. Multiple areas require an ``area_id`` field or ``area_id=<n>`` partition folders.
    The imported lines are stored in ``tables/``, which other jobs can use as their ``data_dir``.
    """
    tables_dir = join_path(output_dir, "tables")
    if rejected_count := import_csv_files(spark, indicator_csv, label_csv, tables_dir):
        log.warning(
            "Set aside %d lines with unreadable ids in %s.", rejected_count, tables_dir
        )
    return prepare_training_set(
        spark, tables_dir, output_dir, single_csv_file=single_csv_file
    )


def publish_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training rows as Parquet and CSV with the catalog's titles, and profile both.

    Returns each indicator column's counts, range and mean as read back from each format. The
    profiles match unless an output lost values, precision, or the distinction between null and NaN.
    """
    folder = output_folder(spark, output_dir, "publish_training_set")
    rows, names = read_wide_table(spark, data_dir, "training_rows")
    catalog = collect_fixed_table(spark, data_dir, "indicator_catalog")
    title_by_name = {entry.indicator_name: entry.title for entry in catalog}
    titles = [title_by_name.get(name, name) for name in names]
    renamed = unpack_indicators(
        materialize(pack(rows, names).orderBy("obs_date", "sample_id")), titles
    )
    parquet_df, csv_df = run_concurrently(
        spark,
        lambda: store_parquet(renamed, join_path(folder, TRAINING_SET)),
        lambda: write_and_read_csv(renamed, join_path(folder, TRAINING_SET_CSV)),
    )
    return _profile_columns(parquet_df, titles, "parquet").unionByName(
        _profile_columns(csv_df, titles, "csv")
    )


def _describe_training_set(training_set: DataFrame) -> list[str]:
    preview_columns = ["date", "area_id", *LABELS]
    earliest_rows = (
        training_set.orderBy(*PAIR_ORDER).select(*preview_columns).take(PREVIEW_ROWS)
    )
    return [
        f"rows: {training_set.count()}",
        f"columns: {len(training_set.columns)}",
        f"earliest rows ({', '.join(preview_columns)}):",
        *("  " + ", ".join(map(str, row)) for row in earliest_rows),
    ]


def _profile_columns(df: DataFrame, titles: list[str], file_format: str) -> DataFrame:
    finite_value = finite(F.col("value"))
    stats = (
        melt(pack(df, titles))
        .groupBy("position")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count(finite_value).alias("finite_values"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
        )
    )
    profile = add_missing_indicators(
        stats, titles, "records", "null_values", "finite_values"
    )
    return profile.withColumnRenamed("indicator_name", "title").select(
        F.lit(file_format).alias("file_format"), "*"
    )
