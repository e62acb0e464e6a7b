"""Group recessions and alarms into episodes, and measure warning lead times.

These jobs use the latest version of each flag and forecast dated the first of a month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.months import is_month_start
from warnpanel.operators.joins import shuffled
from warnpanel.operators.monthly import (
    aggregate_consecutive_months,
    value_at_month_offset,
)
from warnpanel.plans.inputs import (
    AREA_DATE_KEY,
    get_current_forecasts,
    read_current_flags,
    read_usable_forecasts,
)
from warnpanel.schema import TARGET

WARNING_MONTHS = 6


def recession_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive recession months into episodes with a start, end and duration.

    A missing month also ends an episode, but ``ended`` is true only if the next month's flag is 0.
    """
    flags_df = _read_monthly_flags(spark, data_dir)
    with_next_flag_df = flags_df.withColumn(
        "next_flag", value_at_month_offset("recession", ["area_id"], 1)
    )
    has_ended = F.bool_or(F.col("next_flag").eqNullSafe(0)).alias("ended")
    return aggregate_consecutive_months(
        with_next_flag_df.filter(F.col("recession") == 1), ["area_id"], has_ended
    )


def alarm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive monthly alarms into spells per model and area.

    A spell is a ``hit`` if any of its forecasts has target 1, a ``false_alarm`` if all have
    target 0, and ``unknown`` if the outcome depends on a missing target.
    """
    forecasts_df = _read_monthly_forecasts(
        spark, data_dir, "prediction", "prob_recession", TARGET
    )
    outcome = (
        F.when(F.bool_or(F.col(TARGET) == 1), "hit")
        .when(F.bool_and(F.col(TARGET).eqNullSafe(0)), "false_alarm")
        .otherwise("unknown")
    )
    return aggregate_consecutive_months(
        forecasts_df.filter(F.col("prediction") == 1),
        ["model_name", "area_id"],
        F.max("prob_recession").alias("peak_probability"),
        outcome.alias("outcome"),
    )


def warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model raised an alarm in the six months before each recession onset.

    An onset is a flag of 1 directly after a 0. ``lead_months`` is measured from the earliest alarm
    and is null if there was none. Models with no forecasts in that window are omitted.
    """
    onsets_df = (
        _read_monthly_flags(spark, data_dir)
        .withColumn(
            "previous_flag", value_at_month_offset("recession", ["area_id"], -1)
        )
        .filter((F.col("recession") == 1) & (F.col("previous_flag") == 0))
    )
    lookback_df = onsets_df.select(
        "area_id",
        F.col("date").alias("onset_date"),
        F.explode(F.sequence(F.lit(1), F.lit(WARNING_MONTHS))).alias("lead"),
    ).withColumn("date", F.add_months("onset_date", -F.col("lead")))
    is_alarm = F.col("prediction") == 1
    return (
        lookback_df.join(
            shuffled(_read_monthly_forecasts(spark, data_dir, "prediction")),
            AREA_DATE_KEY,
        )
        .groupBy("area_id", "onset_date", "model_name")
        .agg(
            F.count("*").alias("forecasts"),
            F.count_if(is_alarm).alias("alarms"),
            F.max(F.when(is_alarm, F.col("lead"))).alias("lead_months"),
        )
    )


def _read_monthly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_current_flags(spark, data_dir).filter(is_month_start("date"))


def _read_monthly_forecasts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    monthly_df = read_usable_forecasts(spark, data_dir).filter(is_month_start("date"))
    return get_current_forecasts(monthly_df, *columns)
