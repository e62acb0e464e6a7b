"""Incrementally refresh a stored labelled panel with new and late-arriving rows and flags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warnpanel.functions.columns import columns_ddl
from warnpanel.operators.joins import LookupTable, shuffled
from warnpanel.operators.panel import pack, unpack_indicators
from warnpanel.plans.inputs import (
    AREA_DATE_KEY,
    read_flags,
    read_panel,
    filter_valid_flags,
)
from warnpanel.schema import HORIZON, TARGET
from warnpanel.sources.keyed_table import KeyedTable, estimate_bucket_count
from warnpanel.sources.storage import join_path, output_folder

FIRST_LOAD_BEFORE = "2025-01-01"

# Column order matters: the leading columns of each group determine which version is the latest.
_ROW_COLUMNS = ["row_received_at", "row_id"]
_FLAG_COLUMNS = ["flag_received_at", "flag_id", "recession"]
_STATE_COLUMNS = [*_ROW_COLUMNS, *_FLAG_COLUMNS, TARGET]


class LabelledPanel:
    """Table of the current row, flag and target per area and date, with unimputed indicators.

    Dates that still lack a row, a flag or a target are stored too, since a later merge may
    complete them. Each merge is therefore a single atomic upsert.
    """

    def __init__(
        self, spark: SparkSession, path: str, names: Sequence[str], buckets: int = 1
    ):
        self.names = names
        schema = f"""
            area_id BIGINT, date DATE, row_received_at TIMESTAMP_NTZ, row_id BIGINT,
            flag_received_at TIMESTAMP_NTZ, flag_id BIGINT, recession INT, {TARGET} INT,
            {columns_ddl(names, "DOUBLE")}"""
        self.table = KeyedTable(spark, path, schema, AREA_DATE_KEY, buckets=buckets)

    def labelled(self, merges: int | None = None) -> DataFrame:
        """Return dates with a row, flag and target, optionally as of the first ``merges`` merges."""
        return self.table.read(before=merges).filter(F.col(TARGET).isNotNull())

    def merge(self, new_rows: DataFrame, new_flags: DataFrame) -> None:
        """Upsert parsed indicator and flag rows. The operation is idempotent.

        Affected areas are relabelled using only ids and dates. Indicators are then fetched, and
        rows written, only for the dates that changed.
        """
        candidates = _build_update_candidates(new_rows, new_flags)
        affected_areas = LookupTable(
            candidates.select("area_id").distinct(), ["area_id"], row_bytes=32
        )
        stored = pack(self.table.read(areas=affected_areas.table), self.names)
        changed_dates = _get_changed_dates(affected_areas.join_to(stored), candidates)
        changes = LookupTable(changed_dates, ["row_id", "keeps_row"], row_bytes=96)
        stored_indicators = stored.select(
            "row_id", "indicators", F.lit(True).alias("keeps_row")
        )
        new_indicators = new_rows.select("row_id", "indicators", F.lit(False))
        indicators = stored_indicators.union(new_indicators)
        flags_only = changes.table.filter(F.col("row_id").isNull())
        updates = changes.join_to(indicators).unionByName(
            flags_only, allowMissingColumns=True
        )
        self.table.upsert(
            unpack_indicators(
                updates.select(*AREA_DATE_KEY, *_STATE_COLUMNS, "indicators"),
                self.names,
            )
        )


def refresh_labelled_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_load_before: str = FIRST_LOAD_BEFORE,
) -> DataFrame:
    """Load the labelled panel from data received before ``first_load_before``, then merge the rest.

    Returns the final panel, with ``change`` indicating whether the second merge ``inserted`` a
    date, ``updated`` its row, flag or target, or left it ``unchanged``. A late-arriving month also
    updates the dates before it, because targets use row offsets. The panel is stored in
    ``labelled_panel/``.

    Reruns merge any new data and still compare against the initial load.
    """
    rows, names = read_panel(spark, data_dir)
    flags = read_flags(spark, data_dir)
    folder = output_folder(spark, output_dir, "refresh_labelled_months")
    buckets = estimate_bucket_count(spark, data_dir, "indicator_rows")
    panel = LabelledPanel(spark, join_path(folder, "labelled_panel"), names, buckets)
    in_initial_load = F.col("received_at") < F.lit(first_load_before).cast(
        "timestamp_ntz"
    )
    tracked_columns = ["row_id", "recession", TARGET]

    if not panel.table.has_version(0):
        panel.merge(rows.filter(in_initial_load), flags.filter(in_initial_load))
        rows = rows.filter(~in_initial_load)
        flags = flags.filter(~in_initial_load)
    panel.merge(rows, flags)

    baseline = panel.labelled(merges=1).select(
        *AREA_DATE_KEY, F.struct(*tracked_columns).alias("before")
    )
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.struct(*tracked_columns), "unchanged")
        .otherwise("updated")
    )
    joined = panel.labelled().join(shuffled(baseline), AREA_DATE_KEY, "left")
    return joined.select(*AREA_DATE_KEY, *tracked_columns, change_type.alias("change"))


def _build_update_candidates(new_rows: DataFrame, new_flags: DataFrame) -> DataFrame:
    """Union new rows and valid flags into update candidates with the stored state's column names."""
    rows = new_rows.withColumnRenamed("received_at", "row_received_at")
    flags = filter_valid_flags(new_flags).withColumnRenamed(
        "received_at", "flag_received_at"
    )
    return rows.select(*AREA_DATE_KEY, *_ROW_COLUMNS).unionByName(
        flags, allowMissingColumns=True
    )


def _get_changed_dates(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the new state of each changed date; ``keeps_row`` marks an unchanged ``row_id``."""
    stored_state = stored.select(
        *AREA_DATE_KEY,
        *_ROW_COLUMNS,
        *_FLAG_COLUMNS,
        F.struct(*_STATE_COLUMNS).alias("before"),
    )
    latest_state = (
        stored_state.unionByName(candidates, allowMissingColumns=True)
        .groupBy(*AREA_DATE_KEY)
        .agg(
            F.max(F.struct(*_ROW_COLUMNS)).alias("row"),
            F.max(F.struct(*_FLAG_COLUMNS)).alias("flag"),
            F.max("before").alias("before"),
        )
        .select(*AREA_DATE_KEY, "row.*", "flag.*", "before")
    )
    is_paired = F.col("row_id").isNotNull() & F.col("flag_id").isNotNull()
    # Sort unpaired dates first so that lead() from a paired date never reaches one.
    window = Window.partitionBy("area_id").orderBy(is_paired, "date")
    before = F.col("before")
    return (
        latest_state.withColumn(
            TARGET, F.when(is_paired, F.lead("recession", HORIZON).over(window))
        )
        .filter(~before.eqNullSafe(F.struct(*_STATE_COLUMNS)))
        .withColumn(
            "keeps_row",
            before.isNotNull() & before["row_id"].eqNullSafe(F.col("row_id")),
        )
        .drop("before")
    )
