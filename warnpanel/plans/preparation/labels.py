"""Build target labels from the recession flag a fixed number of rows ahead."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warnpanel.operators.blocks import BlockLayout
from warnpanel.operators.joins import join_many_to_many
from warnpanel.operators.series import with_lead, with_row_numbers
from warnpanel.plans.inputs import (
    AREA_DATE_KEY,
    read_current_flags,
    read_dated_flags,
    read_row_dates,
)
from warnpanel.schema import HORIZON, TARGET
from warnpanel.sources.storage import materialize
from warnpanel.sources.tables import read_table

PAIR_ORDER = ["date", "row_id", "flag_id"]
ROW_HORIZONS = (1, 3, 6, 12)


def build_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join indicator and flag rows on area and date, and label each pair with a later pair's flag.

    The join is many-to-many, so duplicate keys fan out. The target is the flag `HORIZON` pairs
    later in the same area, at ``target_date``; pairs without one are dropped. Only ids and dates
    are sorted, so the wide rows can be joined back afterwards on their unique ``row_id``.
    """
    rows = read_row_dates(spark, data_dir).select(*AREA_DATE_KEY, "row_id")
    flags = read_dated_flags(spark, data_dir).select(
        *AREA_DATE_KEY, "flag_id", "recession"
    )
    pairs = materialize(
        join_many_to_many(rows, flags, AREA_DATE_KEY, "row_id", "flag_id")
    )
    layout = BlockLayout.of(pairs, ["area_id"], PAIR_ORDER)
    return (
        with_lead(pairs, layout, F.struct("date", "recession"), HORIZON, "ahead")
        .select(
            *pairs.columns,
            F.col("ahead.date").alias("target_date"),
            F.col("ahead.recession").alias(TARGET),
        )
        .filter(F.col(TARGET).isNotNull())
    )


def label_ahead_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's current flags with target columns for 1, 3, 6 and 12 rows ahead.

    Horizons are row offsets, so a missing month lengthens them. Targets past the end of the
    series are null.
    """
    window = Window.partitionBy("area_id").orderBy("date")
    targets = {
        f"target_{offset}": F.lead("recession", offset).over(window)
        for offset in ROW_HORIZONS
    }
    return read_current_flags(spark, data_dir).withColumns(targets)


def label_ahead_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label three rows ahead in a series that has no partition key and is too large for one task.

    The series consists of the ``events`` with a timestamp, with errors flagged as 1. ``row_no`` is
    assigned before rows without a target are dropped.
    """
    events = (
        read_table(spark, data_dir, "events")
        .filter(F.col("ts").isNotNull())
        .select(
            "ts",
            "event_id",
            (F.col("event_type") == "error").cast("int").alias("flag"),
            # Deterministic tiebreaker that lets duplicate rows be split across blocks.
            F.col("_metadata.row_index").alias("copy"),
        )
        .withColumn("flag_nulls_last", F.coalesce("flag", F.lit(2)))
    )
    layout = BlockLayout.of(events, [], ["ts", "event_id", "flag_nulls_last", "copy"])
    labelled = with_lead(
        with_row_numbers(events, layout), layout, F.col("flag"), HORIZON, "target"
    )
    return labelled.dropna(subset="target").select(
        "row_no", "event_id", "flag", "target"
    )
