"""Data quality checks for invalid, conflicting or stale stored forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.classification import predict_label
from warnpanel.operators.joins import LookupTable
from warnpanel.operators.latest import mark_superseded
from warnpanel.plans.inputs import (
    AREA_DATE_KEY,
    FORECAST_ARRIVAL_ORDER,
    FORECAST_KEY,
    get_current_forecasts,
    read_forecasts,
    read_usable_forecasts,
)
from warnpanel.schema import FOREST, LOGISTIC, TARGET
from warnpanel.sources.storage import join_path, output_folder, store_parquet
from warnpanel.sources.tables import read_table

SUM_TOLERANCE = 1e-9


def validate_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate stored forecasts before they reach a dashboard, returning one row per violation.

    The rules are ``date`` (not null), ``label`` and ``prediction`` (0 or 1), ``range`` and ``sum``
    (of the probabilities), ``decision`` (the prediction is consistent with the probability) and
    ``superseded`` (its month was rescored). Invalid rows are written with their violations to
    ``forecasts/verdict=broken``, and valid rows to ``forecasts/verdict=sound``.
    """
    forecasts_df = read_forecasts(spark, data_dir)
    dated_df = forecasts_df.filter(F.col("date").isNotNull())
    violations = F.array(
        *(
            F.when(condition, rule)
            for rule, condition in _violation_conditions().items()
        )
    )
    validated_df = (
        mark_superseded(forecasts_df, dated_df, FORECAST_KEY, FORECAST_ARRIVAL_ORDER)
        .withColumn("rules", F.array_compact(violations))
        .withColumn("verdict", F.when(F.size("rules") > 0, "broken").otherwise("sound"))
        .drop("superseded")
    )
    output_path = output_folder(spark, output_dir, "validate_forecasts")
    return (
        store_parquet(validated_df, join_path(output_path, "forecasts"), "verdict")
        .filter(F.col("verdict") == "broken")
        .select("forecast_id", F.explode("rules").alias("rule"), "area_id")
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the areas and months where the two models' latest predictions differ or one is missing.

    ``kind`` identifies the missing model or, if both are present, the one that raised the alarm.
    """

    def get_latest_forecast(model_name: str) -> Column:
        forecast = F.struct(*FORECAST_ARRIVAL_ORDER, "prediction", "prob_recession")
        return F.max(F.when(F.col("model_name") == model_name, forecast))

    forest = F.col("forest")
    logistic = F.col("logistic")
    kind = (
        F.when(forest.isNull(), "forest_missing")
        .when(logistic.isNull(), "logistic_missing")
        .when(forest["prediction"] == 1, "forest_alarm")
        .otherwise("logistic_alarm")
    )
    return (
        read_usable_forecasts(spark, data_dir)
        .filter(F.col("model_name").isin(FOREST, LOGISTIC) & F.col("date").isNotNull())
        .groupBy(*AREA_DATE_KEY)
        .agg(
            get_latest_forecast(FOREST).alias("forest"),
            get_latest_forecast(LOGISTIC).alias("logistic"),
        )
        .filter(~forest["prediction"].eqNullSafe(logistic["prediction"]))
        .select(
            *AREA_DATE_KEY,
            kind.alias("kind"),
            forest["prob_recession"].alias("forest_probability"),
            logistic["prob_recession"].alias("logistic_probability"),
        )
    )


def forecasts_outdated_by_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current forecasts that need rescoring because their month was revised after scoring.

    Revisions are deduplicated. A revision to an unknown indicator also makes a forecast stale.
    """
    forecasts_df = get_current_forecasts(
        read_usable_forecasts(spark, data_dir), *FORECAST_ARRIVAL_ORDER
    )
    revisions_df = (
        read_table(spark, data_dir, "indicator_revisions")
        .withColumnRenamed("obs_date", "date")
        .select("revision_id", *AREA_DATE_KEY, "published_at", "indicator_name")
        .distinct()
    )
    return (
        LookupTable(forecasts_df, AREA_DATE_KEY, row_bytes=96)
        .join_to(revisions_df, ["revision_id"])
        .filter(F.col("published_at") > F.col("scored_at"))
        .groupBy("forecast_id", "model_name", *AREA_DATE_KEY)
        .agg(
            F.count("*").alias("revisions"),
            F.count_distinct("indicator_name").alias("indicators"),
            F.max("published_at").alias("last_published_at"),
        )
    )


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. Null and NaN fail every value check."""

    def null_as_false(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    prob_negative = F.col("prob_no_recession")
    prob_positive = F.col("prob_recession")
    has_valid_prediction = null_as_false(F.col("prediction").isin(0.0, 1.0))
    in_range = null_as_false(prob_negative.between(0, 1) & prob_positive.between(0, 1))
    return {
        "date": F.col("date").isNull(),
        "label": ~null_as_false(
            F.col("recession").isin(0, 1) & F.col(TARGET).isin(0, 1)
        ),
        "prediction": ~has_valid_prediction,
        "range": ~in_range,
        "sum": in_range & (F.abs(prob_negative + prob_positive - 1) > SUM_TOLERANCE),
        "decision": in_range
        & has_valid_prediction
        & (F.col("prediction") != predict_label(prob_positive)),
        "superseded": F.col("superseded"),
    }
