"""Merge published cell-level revisions into a stored wide panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.columns import columns_ddl, array_literal
from warnpanel.functions.text import is_rejected, parse_number
from warnpanel.operators.joins import LookupTable, shuffled
from warnpanel.operators.latest import get_latest_records
from warnpanel.operators.panel import pack, unpack_indicators
from warnpanel.plans.inputs import AREA_DATE_KEY, ROW_ARRIVAL_ORDER, read_panel
from warnpanel.session import run_concurrently
from warnpanel.sources.keyed_table import KeyedTable, estimate_bucket_count
from warnpanel.sources.storage import join_path, output_folder, store_parquet
from warnpanel.sources.tables import read_table

REVISION_ORDER = ["published_at", "revision_id"]

# Maps the position of each revised cell to the revision that last set it.
_REVISION_MAP_TYPE = (
    "MAP<INT, STRUCT<published_at: TIMESTAMP_NTZ, revision_id: BIGINT>>"
)


def parse_revisions(raw: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse revisions into ``date``, ``position`` and ``value``, with a ``reason`` if invalid."""
    name_position = F.array_position(
        array_literal(names, "array<string>"), F.col("indicator_name")
    )
    reason = (
        F.when(F.col("date").isNull(), "no_date")
        .when(F.col("position") < 0, "unknown_indicator")
        .when(is_rejected(F.col("new_value"), F.col("value")), "rejected_value")
    )
    return (
        raw.withColumnRenamed("obs_date", "date")
        .withColumn("position", (F.zeroifnull(name_position) - 1).cast("int"))
        .withColumn("value", parse_number(F.col("new_value")))
        .withColumn("reason", reason)
    )


def get_latest_revisions(valid_revisions: DataFrame) -> DataFrame:
    """Deduplicate valid parsed revisions to the latest published per area, date and ``position``."""
    return get_latest_records(
        valid_revisions,
        [*AREA_DATE_KEY, "position"],
        REVISION_ORDER,
        [*REVISION_ORDER, "value"],
    )


class RevisedPanel:
    """Table of current parsed rows, one column per indicator, with the revisions applied so far.

    The ``revised`` column tracks which revision set each cell. This makes the merge result
    independent of duplicates, arrival order and how the feed is batched.
    """

    def __init__(
        self, spark: SparkSession, path: str, names: Sequence[str], buckets: int = 1
    ):
        self.names = names
        schema = f"""
            area_id BIGINT, date DATE, row_id BIGINT, received_at TIMESTAMP_NTZ,
            revised {_REVISION_MAP_TYPE}, {columns_ddl(names, "DOUBLE")}"""
        self.table = KeyedTable(spark, path, schema, AREA_DATE_KEY, buckets=buckets)

    def read(self, areas: DataFrame | None = None) -> DataFrame:
        """Read the panel, or only the buckets containing ``areas``, with indicators as one array."""
        return pack(self.table.read(areas=areas), self.names)

    def merge(self, rows: DataFrame, revisions: DataFrame) -> None:
        """Merge parsed indicator rows and valid parsed revisions, upserting changes in one commit.

        A row replaces the stored row for its date if it was received later. A cell's latest
        published revision applies if it is newer than both the row and the cell's current revision.
        """
        stored = self.read(rows.select("area_id").union(revisions.select("area_id")))
        newer_keys = LookupTable(
            _find_newer_rows(rows, stored), [*AREA_DATE_KEY, "row_id"]
        )
        new_row = F.struct(*ROW_ARRIVAL_ORDER, "indicators").alias("new")
        entry = F.struct(
            "position", F.struct(F.struct(*REVISION_ORDER).alias("stamp"), "value")
        )
        revision_map = F.map_from_entries(F.collect_list(entry)).alias("offered")
        candidate_revisions = (
            get_latest_revisions(revisions).groupBy(*AREA_DATE_KEY).agg(revision_map)
        )
        dates = (
            newer_keys.table.select(*AREA_DATE_KEY)
            .union(revisions.select(*AREA_DATE_KEY))
            .distinct()
        )
        affected_keys = LookupTable(dates, AREA_DATE_KEY)
        new_rows = newer_keys.join_to(rows).select(*AREA_DATE_KEY, new_row)
        joined = affected_keys.table
        for right in (candidate_revisions, new_rows, affected_keys.join_to(stored)):
            joined = joined.join(shuffled(right), AREA_DATE_KEY, "left")
        self.table.upsert(
            unpack_indicators(_apply_row_updates(joined, len(self.names)), self.names)
        )


def merge_indicator_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the panel of current parsed rows and merge the revision feed into it.

    A revision for a date with no row inserts one, and a missing value clears the cell. Revisions
    without a date, a known indicator or a parseable value are written to ``ignored_revisions/``
    with the reason. Returns the merged ``panel/`` with the number of revised cells per row.

    Rows and revisions are committed atomically, and reruns apply only new data.
    """
    rows, names = read_panel(spark, data_dir)
    revisions = parse_revisions(
        read_table(spark, data_dir, "indicator_revisions"), names
    )
    folder = output_folder(spark, output_dir, "merge_indicator_revisions")
    buckets = estimate_bucket_count(spark, data_dir, "indicator_rows")
    panel = RevisedPanel(spark, join_path(folder, "panel"), names, buckets)
    ignored = revisions.filter(F.col("reason").isNotNull()).drop("position", "value")
    run_concurrently(
        spark,
        lambda: panel.merge(rows, revisions.filter(F.col("reason").isNull())),
        lambda: store_parquet(ignored, join_path(folder, "ignored_revisions")),
    )
    revised_cells = F.size("revised").alias("revised_cells")
    return panel.read().select(*AREA_DATE_KEY, "row_id", revised_cells, "indicators")


def _find_newer_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the keys and ids of the latest rows that are new or newer than the stored row.

    Indicator values are not read.
    """
    version = F.struct(*ROW_ARRIVAL_ORDER)
    stored_versions = stored.select(*AREA_DATE_KEY, version.alias("held"))
    return (
        get_latest_records(rows, AREA_DATE_KEY, ROW_ARRIVAL_ORDER, ROW_ARRIVAL_ORDER)
        .join(shuffled(stored_versions), AREA_DATE_KEY, "left")
        .filter(F.col("held").isNull() | (version > F.col("held")))
        .select(*AREA_DATE_KEY, "row_id")
    )


def _apply_row_updates(joined: DataFrame, num_indicators: int) -> DataFrame:
    """Apply ``new`` rows and ``offered`` revisions to the stored rows, returning those updated."""
    is_new = F.col("new").isNotNull()

    def is_newer_than_row(version: Column) -> Column:
        return F.col("row_id").isNull() | (
            version["published_at"] > F.col("received_at")
        )

    def should_apply(position: Column, revision: Column) -> Column:
        version = revision["stamp"]
        stored_version = F.try_element_at("revised", position)
        return is_newer_than_row(version) & (
            stored_version.isNull() | (version > stored_version)
        )

    def resolve_value(position: Column) -> Column:
        revision = F.try_element_at("applied", position)
        from_new_row = is_new & F.try_element_at("revised", position).isNull()
        return (
            F.when(revision.isNotNull(), revision["value"])
            .when(from_new_row, F.get("new.indicators", position))
            .otherwise(F.get("indicators", position))
        )

    def resolve_version(_: Column, stored_version: Column, revision: Column) -> Column:
        return F.coalesce(revision["stamp"], stored_version)

    stored_versions = F.coalesce("revised", F.create_map().cast(_REVISION_MAP_TYPE))
    values = F.transform(F.sequence(F.lit(0), F.lit(num_indicators - 1)), resolve_value)
    is_unrevised = F.col("applied").isNull() & (F.size("revised") == 0)
    return (
        joined.withColumns(
            {name: F.coalesce(f"new.{name}", name) for name in ROW_ARRIVAL_ORDER}
        )
        .withColumn(
            "revised",
            F.map_filter(
                stored_versions, lambda _, version: is_newer_than_row(version)
            ),
        )
        .withColumn("applied", F.map_filter("offered", should_apply))
        .filter(is_new | (F.size("applied") > 0))
        .select(
            *AREA_DATE_KEY,
            "row_id",
            "received_at",
            F.coalesce(
                F.map_zip_with("revised", "applied", resolve_version), "revised"
            ).alias("revised"),
            F.when(is_unrevised, F.col("new.indicators"))
            .otherwise(values)
            .alias("indicators"),
        )
    )
