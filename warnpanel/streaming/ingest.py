"""Incrementally update the typed panel and the revised cell values."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.columns import columns_ddl
from warnpanel.functions.text import parse_numbers
from warnpanel.operators.joins import LookupTable, shuffled
from warnpanel.operators.panel import pack, unpack_indicators
from warnpanel.plans.inputs import AREA_DATE_KEY, ROW_ARRIVAL_ORDER, with_row_date
from warnpanel.plans.preparation.revisions import REVISION_ORDER, parse_revisions
from warnpanel.schema import TABLE_COLUMNS
from warnpanel.session import cached
from warnpanel.sources.keyed_table import KeyedTable, estimate_bucket_count
from warnpanel.sources.storage import join_path, output_folder
from warnpanel.sources.tables import collect_fixed_table
from warnpanel.streaming.runner import (
    process_available,
    stream_table,
    stream_wide_table,
)

_PANEL_SCHEMA = """
    area_id BIGINT, date DATE, row_id BIGINT, economy_id BIGINT, received_at TIMESTAMP_NTZ,
    versions BIGINT, indicators ARRAY<DOUBLE>"""
_CELL_KEY = [*AREA_DATE_KEY, "indicator_name"]
_REVISION_TYPE = (
    "STRUCT<published_at: TIMESTAMP_NTZ, revision_id: BIGINT, value: DOUBLE>"
)
_CELL_SCHEMA = f"""
    area_id BIGINT, date DATE, indicator_name STRING, revisions BIGINT,
    earliest {_REVISION_TYPE}, latest {_REVISION_TYPE}"""


def stream_ingest_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming indicator rows and keep the latest received row for each area and date.

    ``versions`` counts all rows received for the key. The panel is stored in ``panel/``, and rows
    without a date are quarantined unchanged in ``undated_rows/``.
    """
    folder = output_folder(spark, output_dir, "stream_ingest_indicators")
    raw_df, indicator_cols = stream_wide_table(
        spark, data_dir, "indicator_rows", "STRING"
    )
    make_table = partial(
        KeyedTable,
        spark,
        buckets=estimate_bucket_count(spark, data_dir, "indicator_rows"),
    )
    panel_table = make_table(
        join_path(folder, "panel"), _PANEL_SCHEMA, AREA_DATE_KEY, _combine_versions
    )
    raw_schema = (
        f"{TABLE_COLUMNS['indicator_rows']}, {columns_ddl(indicator_cols, 'STRING')}"
    )
    undated_table = KeyedTable(
        spark, join_path(folder, "undated_rows"), raw_schema, keys=[]
    )
    has_date = F.col("date").isNotNull()
    indicators = F.col("indicators")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.filter(has_date).withColumn("versions", F.lit(1))
        undated_df = batch_df.filter(~has_date).withColumn("indicators", F.col("text"))
        with cached(batch_df):
            panel_table.upsert(_combine_versions(dated_df), batch_id)
            undated_table.upsert(
                unpack_indicators(undated_df.drop("date", "text"), indicator_cols),
                batch_id,
            )

    parsed_df = with_row_date(pack(raw_df, indicator_cols, "string")).withColumns(
        {
            "text": F.when(~has_date, indicators),
            "indicators": F.when(has_date, parse_numbers(indicators)),
        }
    )
    process_available(parsed_df, folder, process_batch)
    return panel_table.read()


def stream_latest_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the revision feed and keep each cell's first and latest published value in ``cells/``.

    The feed may redeliver a revision at any time, so revisions are deduplicated against a table of
    IDs, ``seen_revisions/``, rather than streaming state that could never be evicted.
    """
    folder = output_folder(spark, output_dir, "stream_latest_revisions")
    catalog = collect_fixed_table(spark, data_dir, "indicator_catalog")
    make_table = partial(
        KeyedTable,
        spark,
        buckets=estimate_bucket_count(spark, data_dir, "indicator_revisions"),
    )
    cells_table = make_table(
        join_path(folder, "cells"), _CELL_SCHEMA, _CELL_KEY, _combine_revisions
    )
    seen_table = make_table(
        join_path(folder, "seen_revisions"),
        "area_id BIGINT, revision_id BIGINT",
        keys=[],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        revision = F.struct(*REVISION_ORDER, "value")
        incoming = LookupTable(batch_df.distinct(), ["revision_id"], row_bytes=96)
        seen_ids_df = seen_table.read(before=batch_id, areas=incoming.table).select(
            "revision_id"
        )
        duplicates_df = incoming.join_to(seen_ids_df, how="left_semi")
        new_df = incoming.table.join(
            shuffled(duplicates_df), "revision_id", "left_anti"
        )
        updates_df = new_df.withColumns(
            {"revisions": F.lit(1), "earliest": revision, "latest": revision}
        )
        with cached(new_df):
            cells_table.upsert(_combine_revisions(updates_df), batch_id)
            seen_table.upsert(new_df.select("area_id", "revision_id"), batch_id)

    raw_df = stream_table(spark, data_dir, "indicator_revisions")
    parsed_df = parse_revisions(raw_df, [entry.indicator_name for entry in catalog])
    valid_df = parsed_df.filter(F.col("reason").isNull()).select(
        *_CELL_KEY, *REVISION_ORDER, "value"
    )
    process_available(valid_df, folder, process_batch)
    return cells_table.read().selectExpr(
        *_CELL_KEY,
        "revisions",
        "latest.revision_id",
        "earliest.value AS earliest_value",
        "latest.value AS latest_value",
    )


def _combine_versions(rows: DataFrame) -> DataFrame:
    metadata_cols = ["row_id", "economy_id", "received_at"]
    latest_row = F.max_by("row", F.struct(*ROW_ARRIVAL_ORDER))
    return (
        rows.select(
            *AREA_DATE_KEY,
            "versions",
            *ROW_ARRIVAL_ORDER,
            F.struct(*metadata_cols, "indicators").alias("row"),
        )
        .groupBy(*AREA_DATE_KEY)
        .agg(latest_row.alias("row"), F.sum("versions").alias("versions"))
        .select(
            *AREA_DATE_KEY,
            *(f"row.{name}" for name in metadata_cols),
            "versions",
            "row.indicators",
        )
    )


def _combine_revisions(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*_CELL_KEY).agg(
        F.sum("revisions").alias("revisions"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )
