"""Label indicator rows as their recession flags arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.operators.joins import LookupTable
from warnpanel.plans.inputs import (
    AREA_DATE_KEY,
    current_flags,
    filter_dated_rows,
    filter_valid_flags,
    parse_flag_rows,
)
from warnpanel.schema import HORIZON, TARGET
from warnpanel.session import cached
from warnpanel.sources.keyed_table import KeyedTable, estimate_bucket_count
from warnpanel.sources.storage import join_path, output_folder
from warnpanel.streaming.runner import process_available, stream_table

_FLAG_SCHEMA = "area_id BIGINT, date DATE, flag_id BIGINT, received_at TIMESTAMP_NTZ, recession INT"
_ROW_SCHEMA = f"""
    row_id BIGINT, area_id BIGINT, date DATE, target_date DATE, flag_id BIGINT, {TARGET} INT"""
_ROW_COLUMNS = ["row_id", "area_id", "date", "target_date"]
_TARGET_KEY = ["area_id", "target_date"]


def stream_label_maturity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each dated indicator row with the latest flag for three calendar months later.

    A row is stored in ``labelled_rows/`` with a null label until that flag arrives, and a corrected
    flag relabels it. Flags may also arrive first, and are stored in ``flags/``. A stream-stream join
    could handle neither corrections nor unbounded lateness, so both sides are persisted as tables.
    """
    folder = output_folder(spark, output_dir, "stream_label_maturity")
    make_table = partial(
        KeyedTable,
        spark,
        buckets=estimate_bucket_count(spark, data_dir, "indicator_rows"),
    )
    flags_table = make_table(
        join_path(folder, "flags"), _FLAG_SCHEMA, AREA_DATE_KEY, current_flags
    )
    labelled_table = make_table(
        join_path(folder, "labelled_rows"), _ROW_SCHEMA, ["row_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_flag = F.col("flag_id").isNotNull()
        with cached(batch_df):
            new_flags_df = batch_df.filter(is_flag).drop("row_id", "target_date")
            flags_table.upsert(current_flags(new_flags_df), batch_id)

            batch_keys = LookupTable(
                batch_df.groupBy(*_TARGET_KEY).agg(
                    F.bool_or(is_flag).alias("flag_came")
                ),
                _TARGET_KEY,
            )
            existing_df = labelled_table.read(before=batch_id, areas=batch_keys.table)
            to_relabel_df = batch_keys.join_to(existing_df, ["row_id"]).filter(
                "flag_came"
            )
            to_label_df = (
                batch_df.filter(~is_flag)
                .select(*_ROW_COLUMNS)
                .unionByName(to_relabel_df.select(*_ROW_COLUMNS))
            )
            flags_df = flags_table.read(areas=batch_keys.table)
            labels_df = flags_df.withColumnsRenamed(
                {"date": "target_date", "recession": TARGET}
            )
            joined_df = LookupTable(batch_keys.join_to(labels_df), _TARGET_KEY).join_to(
                to_label_df, ["row_id"], "left"
            )
            labelled_table.upsert(
                joined_df.select(*_ROW_COLUMNS, "flag_id", TARGET), batch_id
            )

    row_stream = filter_dated_rows(stream_table(spark, data_dir, "indicator_rows"))
    row_stream = row_stream.withColumn(
        "target_date", F.add_months("date", HORIZON)
    ).select(*_ROW_COLUMNS)
    flag_stream = filter_valid_flags(
        parse_flag_rows(stream_table(spark, data_dir, "recession_flags"))
    )
    flag_stream = flag_stream.withColumn("target_date", F.col("date"))
    process_available(
        row_stream.unionByName(flag_stream, allowMissingColumns=True),
        folder,
        process_batch,
    )
    return labelled_table.read()
