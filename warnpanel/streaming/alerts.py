"""Raise and clear recession alerts for each area as its indicator rows arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warnpanel.functions.classification import PREDICTION_THRESHOLD
from warnpanel.functions.numbers import sigmoid
from warnpanel.models.stored import StoredLogistic
from warnpanel.operators.joins import LookupTable
from warnpanel.plans.inputs import (
    AREA_DATE_KEY,
    ROW_ARRIVAL_ORDER,
    current_rows,
    parse_indicator_rows,
)
from warnpanel.session import cached
from warnpanel.sources.keyed_table import KeyedTable, estimate_bucket_count
from warnpanel.sources.storage import join_path, output_folder
from warnpanel.streaming.runner import process_available, stream_wide_table

_SCORE_SCHEMA = """
    area_id BIGINT, date DATE, received_at TIMESTAMP_NTZ, row_id BIGINT, prob_recession DOUBLE"""
_ALERT_SCHEMA = (
    "area_id BIGINT, date DATE, row_id BIGINT, alert STRING, prob_recession DOUBLE"
)
_ALERT_COLUMNS = ["row_id", "alert", "prob_recession"]


def stream_recession_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming rows with the stored logistic model and record alert state changes.

    Within each area, in date order, an alert is ``raised`` when the probability rises above 0.5 and
    ``cleared`` when it falls back. A late or corrected row can shift these transitions, so each
    batch recomputes its areas from ``scores/`` and deletes stale alerts from ``alerts/``.
    """
    folder = output_folder(spark, output_dir, "stream_recession_alerts")
    num_buckets = estimate_bucket_count(spark, data_dir, "indicator_rows")
    make_table = partial(KeyedTable, spark, keys=AREA_DATE_KEY, buckets=num_buckets)
    scores_table = make_table(
        join_path(folder, "scores"), _SCORE_SCHEMA, combine=current_rows
    )
    alerts_table = make_table(
        join_path(folder, "alerts"), _ALERT_SCHEMA, live=F.col("alert").isNotNull()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            scores_table.upsert(current_rows(batch_df), batch_id)
            areas = LookupTable(
                batch_df.select("area_id").distinct(), ["area_id"], row_bytes=32
            )
            current_df = _detect_state_changes(
                areas.join_to(scores_table.read(areas=areas.table))
            )
            previous_df = areas.join_to(
                alerts_table.read(before=batch_id, areas=areas.table)
            )
            alerts_table.upsert(_diff_alerts(previous_df, current_df), batch_id)

    raw_df, indicator_cols = stream_wide_table(
        spark, data_dir, "indicator_rows", "STRING"
    )
    probability = sigmoid(
        StoredLogistic.read(spark, data_dir, indicator_cols).log_odds()
    )
    scored_df = parse_indicator_rows(raw_df, indicator_cols).withColumn(
        "prob_recession", probability
    )
    process_available(
        scored_df.select(*AREA_DATE_KEY, *ROW_ARRIVAL_ORDER, "prob_recession"),
        folder,
        process_batch,
    )
    return alerts_table.read()


def _detect_state_changes(scores_df: DataFrame) -> DataFrame:
    is_high = F.col("prob_recession") > PREDICTION_THRESHOLD
    was_high = F.lag(is_high, default=False).over(
        Window.partitionBy("area_id").orderBy("date")
    )
    return (
        scores_df.withColumn("was_high", was_high)
        .filter(is_high != F.col("was_high"))
        .withColumn("alert", F.when(is_high, "raised").otherwise("cleared"))
        .select(*AREA_DATE_KEY, *_ALERT_COLUMNS)
    )


def _diff_alerts(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return new and changed alerts, plus a tombstone (null ``alert``) for each deleted one."""
    packed_df = previous_df.select(
        *AREA_DATE_KEY, F.struct(*_ALERT_COLUMNS).alias("earlier")
    )
    joined_df = current_df.join(packed_df, AREA_DATE_KEY, "full")
    return joined_df.filter(
        ~F.col("earlier").eqNullSafe(F.struct(*_ALERT_COLUMNS))
    ).drop("earlier")
