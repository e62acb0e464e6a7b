"""Chronological train/test splits. A random split would leak future data into training."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warnpanel.functions.numbers import ratio
from warnpanel.operators.split import TRAIN_PERCENT, number_and_split, split_by_time
from warnpanel.plans.preparation.training_set import PREVIEW_ROWS
from warnpanel.schema import TARGET
from warnpanel.sources.tables import read_table

TIME_ORDER = ["date", "sample_id"]


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs, ``date`` and labels from ``training_rows``."""
    return read_table(spark, data_dir, "training_rows").withColumnRenamed(
        "obs_date", "date"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all samples by date and ID, and mark the first 80% ``train`` and the rest ``test``.

    The training row count is rounded down, and rows with the same date may span both splits.
    """
    numbered_df = number_and_split(read_samples(spark, data_dir), [], TIME_ORDER)
    return numbered_df.select("sample_id", "date", "row_no", "split")


def chronological_split_by_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and split rows within each economy, so that every economy has its own test period."""
    numbered_df = number_and_split(
        read_samples(spark, data_dir), ["economy_id"], TIME_ORDER
    )
    economy_rows = F.col("series_rows").alias("economy_rows")
    return numbered_df.select(
        "sample_id", "economy_id", "date", "row_no", economy_rows, "split"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, date range and class balance for ``train``, ``test`` and ``all`` rows."""
    samples = read_samples(spark, data_dir)
    is_train = split_by_time(samples, TIME_ORDER).is_train
    area_stats = samples.groupBy("area_id", is_train.alias("is_train")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col(TARGET) == 1).alias("positives"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )

    def summarise_split(split: str, in_split: Column) -> Column:
        def mask_to_split(column: str) -> Column:
            return F.when(in_split, F.col(column))

        records, positives = (
            F.zeroifnull(F.sum(mask_to_split(c))) for c in ("records", "positives")
        )
        return F.struct(
            F.lit(split).alias("split"),
            records.alias("records"),
            F.count_distinct(mask_to_split("area_id")).alias("areas"),
            positives.alias("positives"),
            ratio(positives, records).alias("positive_share"),
            F.min(mask_to_split("first_date")).alias("first_date"),
            F.max(mask_to_split("last_date")).alias("last_date"),
        )

    split_filters = {
        "train": F.col("is_train"),
        "test": ~F.col("is_train"),
        "all": F.lit(True),
    }
    summaries = F.array(
        *(summarise_split(split, in_split) for split, in_split in split_filters.items())
    )
    return area_stats.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def preview_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest training rows with their labels."""
    preview_cols = ["sample_id", "area_id", "date", "recession", TARGET]
    earliest_df = read_samples(spark, data_dir).orderBy(*TIME_ORDER).limit(PREVIEW_ROWS)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*TIME_ORDER, F.struct(*preview_cols).alias("row")))
    )
    return (
        earliest_df.agg(sorted_rows["row"].alias("rows"))
        .select(F.posexplode("rows").alias("index", "row"))
        .select((F.col("index") + 1).alias("row_no"), "row.*")
    )


def approx_split_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first date on which each economy's cumulative row count reaches 80% of its total.

    Splitting on a date boundary gives roughly 80/20 and keeps each month within a single split.
    Only the row counts per date are needed.
    """
    date_counts = read_samples(spark, data_dir).groupBy("economy_id", "date").count()
    economy_window = Window.partitionBy("economy_id")
    cumulative_counts = date_counts.withColumns(
        {
            "records": F.sum("count").over(economy_window),
            "so_far": F.sum("count").over(economy_window.orderBy("date")),
        }
    )
    return (
        cumulative_counts.filter(
            F.col("so_far") * 100 >= F.col("records") * TRAIN_PERCENT
        )
        .groupBy("economy_id", "records")
        .agg(F.min("date").alias("cut_date"), F.min("so_far").alias("train_rows"))
        .withColumn("test_rows", F.col("records") - F.col("train_rows"))
    )
