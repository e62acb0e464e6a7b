"""Build a point-in-time training set for backtesting without look-ahead bias."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.arrow import as_matrix
from warnpanel.operators.joins import LookupTable, shuffled
from warnpanel.operators.latest import get_latest_records
from warnpanel.operators.panel import pack, unpack_indicators
from warnpanel.plans.inputs import (
    AREA_DATE_KEY,
    ROW_ARRIVAL_ORDER,
    read_current_flags,
    read_panel,
    read_row_dates,
)
from warnpanel.plans.preparation.revisions import REVISION_ORDER, parse_revisions
from warnpanel.plans.preparation.training_set import TRAINING_SET
from warnpanel.schema import HORIZON, TARGET
from warnpanel.sources.storage import (
    join_path,
    materialize,
    output_folder,
    store_parquet,
)
from warnpanel.sources.tables import read_table

DUE_AFTER_MONTHS = 2

# Event kinds, numbered in the order in which simultaneous events are applied.
_REVISION, _ROW, _FORECAST = range(3)
_EVENT_ORDER = ["known_from", "at", "kind", "id"]
_VINTAGE_SCHEMA = f"""
    area_id BIGINT, date DATE, as_of DATE, indicators ARRAY<DOUBLE>, carried_cells INT,
    {TARGET} INT"""


def point_in_time_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each month's features from only the values published before its forecast was due.

    The cutoff is ``as_of``, two months after the date; data arriving on or after it is excluded.
    Each indicator is the area's latest finite value up to the date, and ``carried_cells`` counts
    the values forward-filled from earlier dates. The target is the current flag three calendar
    months later. Dates without a target or an indicator row are dropped. Overwrites
    ``training_set/``, sorted by date.

    Each area's history is replayed in a single task. Versions are first deduplicated to the latest
    per cell and day, so the date range bounds the history's size however often a month is resent.
    """
    panel, names = read_panel(spark, data_dir)
    dates = read_row_dates(spark, data_dir).withColumn(
        "known_from", _known_from("received_at")
    )
    versions = get_latest_records(
        dates, [*AREA_DATE_KEY, "known_from"], ROW_ARRIVAL_ORDER, ["row_id"]
    )
    rows = LookupTable(versions.select("row_id", "known_from"), ["row_id"]).join_to(
        panel
    )
    feed = parse_revisions(read_table(spark, data_dir, "indicator_revisions"), names)
    valid_revisions = feed.filter("reason IS NULL").withColumn(
        "known_from", _known_from("published_at")
    )
    revisions = get_latest_records(
        valid_revisions, [*AREA_DATE_KEY, "position", "known_from"], REVISION_ORDER
    )

    def build_event_columns(
        kind: int, time_column: str, id_column: str
    ) -> list[Column | str]:
        sort_keys = (
            F.col(time_column).alias("at"),
            F.lit(kind).alias("kind"),
            F.col(id_column).alias("id"),
        )
        return [*AREA_DATE_KEY, "known_from", *sort_keys]

    events = rows.select(*build_event_columns(_ROW, *ROW_ARRIVAL_ORDER), "indicators")
    revision_events = revisions.select(
        *build_event_columns(_REVISION, *REVISION_ORDER), "position", "value"
    )
    for other_events in (
        revision_events,
        _get_due_forecasts(dates, read_current_flags(spark, data_dir)),
    ):
        events = events.unionByName(other_events, allowMissingColumns=True)
    num_indicators = len(names)
    vintages = events.groupBy("area_id").applyInArrow(
        lambda group: _replay_versions(group, num_indicators), _VINTAGE_SCHEMA
    )
    ordered = unpack_indicators(materialize(vintages).orderBy("date", "area_id"), names)
    folder = output_folder(spark, output_dir, "point_in_time_training_set")
    return pack(store_parquet(ordered, join_path(folder, TRAINING_SET)), names)


def _known_from(time_column: str) -> Column:
    """Return the earliest ``as_of`` at which a version is visible to a forecast.

    This is the later of the day after it arrived and its date's forecast due date, since no
    earlier forecast reads that date.
    """
    next_day = F.date_add(F.col(time_column).cast("date"), 1)
    return F.greatest(next_day, F.add_months("date", DUE_AFTER_MONTHS))


def _get_due_forecasts(dates: DataFrame, flags: DataFrame) -> DataFrame:
    targets = flags.withColumnsRenamed({"date": "target_date", "recession": TARGET})
    as_of = F.add_months("date", DUE_AFTER_MONTHS)
    return (
        dates.select(*AREA_DATE_KEY, F.add_months("date", HORIZON).alias("target_date"))
        .distinct()
        .join(shuffled(targets), ["area_id", "target_date"])
        .select(
            *AREA_DATE_KEY,
            as_of.alias("known_from"),
            F.lit(_FORECAST).alias("kind"),
            TARGET,
        )
    )


def _replay_versions(area_events: pa.Table, num_indicators: int) -> pa.Table:
    """Apply an area's versions in order and snapshot the indicators at each forecast due date."""
    events = area_events.sort_by([(name, "ascending") for name in _EVENT_ORDER])
    kinds = events["kind"].to_numpy()
    values = events["value"].to_numpy()
    dates, date_indices = np.unique(events["date"].to_numpy(), return_inverse=True)
    indicator_rows = events["indicators"].drop_null()
    row_iter = iter(as_matrix(indicator_rows) if len(indicator_rows) else ())
    forecasts = events.filter(kinds == _FORECAST)

    state = np.full((len(dates), num_indicators), np.nan)
    snapshots = []
    carried_counts = []
    for kind, date_index, position, value in zip(
        kinds, date_indices, events["position"].to_pylist(), values
    ):
        if kind == _ROW:
            state[date_index] = next(row_iter)
        elif kind == _REVISION:
            state[date_index, position] = value
        else:
            lags = np.isfinite(state[date_index::-1]).argmax(axis=0)
            snapshots.append(state[date_index - lags, np.arange(num_indicators)])
            carried_counts.append(np.count_nonzero(lags))

    flat_values = np.array(snapshots, float).ravel()
    finite_values = pa.array(flat_values, mask=~np.isfinite(flat_values))
    offsets = np.arange(len(forecasts) + 1, dtype=np.int32) * num_indicators
    return pa.table(
        {
            "area_id": forecasts["area_id"],
            "date": forecasts["date"],
            "as_of": forecasts["known_from"],
            "indicators": pa.ListArray.from_arrays(offsets, finite_values),
            "carried_cells": pa.array(carried_counts, pa.int32()),
            TARGET: forecasts[TARGET],
        }
    )
