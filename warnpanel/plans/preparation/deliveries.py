"""Read and prepare delivered CSV files, each of which has its own header."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warnpanel.functions.arrow import as_matrix
from warnpanel.functions.columns import array_literal, evaluate_once
from warnpanel.functions.text import (
    parse_flag,
    parse_indicator_date,
    parse_iso_date,
    parse_numbers,
    split_fields,
    split_lines,
)
from warnpanel.operators.panel import melt, indicator_name_at
from warnpanel.plans.inputs import AREA_DATE_KEY
from warnpanel.schema import HORIZON, TARGET
from warnpanel.session import create_local_dataframe
from warnpanel.sources.file_text import explode_body_lines, parse_header_titles
from warnpanel.sources.storage import join_path, output_folder, store_parquet
from warnpanel.sources.tables import collect_fixed_table, read_table

_PREPARED_SCHEMA = f"""
    delivery_id BIGINT, row_no BIGINT, area_id BIGINT, date DATE, indicators ARRAY<DOUBLE>,
    recession INT, {TARGET} INT, titles ARRAY<STRING>"""
_PAIRS_PER_BATCH = 4_096


def read_indicator_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot wide indicator files with differing headers into one long table of observations.

    Emits one row per dated line and header title, with the catalog's ``indicator_name`` if the
    title matches exactly. Overwrites ``observations/`` and returns the stored rows.
    """
    lines = _parse_indicator_lines(
        read_table(spark, data_dir, "csv_deliveries", spread=True)
    )
    cells = melt(
        lines, "delivery_id", "line_no", "area_id", "date", "titles"
    ).withColumns(
        {"title": F.get("titles", "position"), "field_no": F.col("position") + 2}
    )
    entries = collect_fixed_table(spark, data_dir, "indicator_catalog")
    # If two indicators share a title, the one with the lower column_no takes precedence.
    name_by_title = {
        e.title: e.indicator_name for e in sorted(entries, key=lambda e: -e.column_no)
    }
    catalog = create_local_dataframe(
        spark, name_by_title.items(), "title STRING, indicator_name STRING"
    )
    observations = cells.join(F.broadcast(catalog), "title", "left").select(
        "delivery_id",
        "line_no",
        "field_no",
        "area_id",
        "date",
        "title",
        "indicator_name",
        "value",
    )
    folder = output_folder(spark, output_dir, "read_indicator_files")
    return store_parquet(observations, join_path(folder, "observations"))


def prepare_csv_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join, label and mean-impute each delivery's pair of files independently.

    ``indicators`` follows the order of the delivery's header. A null, empty or header-only file
    produces no rows. Overwrites ``prepared/``, which also stores the header's ``titles``.

    Each delivery is a single input row, so the job needs one scan and no shuffle.
    """
    deliveries = read_table(spark, data_dir, "csv_deliveries", spread=True)
    parsed = deliveries.withColumn(
        "titles", parse_header_titles(F.col("indicator_csv"))
    ).select(
        "delivery_id",
        "area_id",
        "titles",
        _parse_dated_lines("indicator_csv", _parse_indicator_fields).alias("lines"),
        _parse_dated_lines("label_csv", _parse_label_fields).alias("flags"),
    )
    prepared = parsed.mapInArrow(_prepare_delivery_batches, _PREPARED_SCHEMA)
    folder = output_folder(spark, output_dir, "prepare_csv_deliveries")
    return store_parquet(prepared, join_path(folder, "prepared")).drop("titles")


def revisions_from_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect cell-level changes between successive deliveries of an area's indicator file.

    A file reports a nullable value for each of its dates and each catalog title in its header.
    Duplicates resolve to the last line per date and the first column per title. A revision is a
    value that differs numerically from the previously reported one. Overwrites ``revisions/`` and
    returns the stored rows.

    Lines are parsed and shuffled once, with only the values they report. Only lines adjacent to a
    change are unpivoted into cells.
    """
    catalog = collect_fixed_table(spark, data_dir, "indicator_catalog")
    catalog_titles = array_literal((entry.title for entry in catalog), "array<string>")
    deliveries = read_table(spark, data_dir, "csv_deliveries", spread=True)
    matched = deliveries.withColumn(
        "columns", _match_known_columns(F.col("indicator_csv"), catalog_titles)
    )
    arrival_order = ["received_at", "delivery_id"]
    lines = explode_body_lines(
        matched, "indicator_csv", *arrival_order, "area_id", "columns"
    )
    values = parse_numbers(_fields_at(F.col("line"), F.col("columns.field")))
    payload_struct = F.struct(
        F.col("columns.indicator").alias("stated"), values.alias("indicators")
    )
    parsed_lines = (
        lines.withColumn("date", _parse_line_date(F.col("line")))
        .filter(F.col("date").isNotNull())
        .withColumn("statement", payload_struct)
    )

    history_window = Window.partitionBy(*AREA_DATE_KEY).orderBy(
        *arrival_order, "line_no"
    )
    payload = F.col("statement")
    delivery_id = F.col("delivery_id")
    prev_payload = F.lag(payload).over(history_window)
    next_payload = F.lead(payload).over(history_window)
    changed_lines = (
        parsed_lines.withColumn(
            "overruled",
            delivery_id.eqNullSafe(F.lead(delivery_id).over(history_window)),
        )
        .filter("NOT overruled")
        .withColumn("at_change", (payload != prev_payload) | (payload != next_payload))
        .filter("at_change")
        .select(*AREA_DATE_KEY, *arrival_order, "statement.*")
    )
    cell_window = Window.partitionBy(*AREA_DATE_KEY, "indicator").orderBy(
        *arrival_order
    )
    revisions = (
        melt(changed_lines, *AREA_DATE_KEY, *arrival_order, "stated")
        .withColumn("indicator", F.get("stated", "position"))
        .select(
            "delivery_id",
            "date",
            indicator_name_at([entry.indicator_name for entry in catalog], "indicator"),
            "area_id",
            F.col("received_at").alias("published_at"),
            F.lag(delivery_id).over(cell_window).alias("previous_delivery_id"),
            F.lag("value").over(cell_window).alias("old_value"),
            F.col("value").alias("new_value"),
        )
        .filter(
            "previous_delivery_id IS NOT NULL AND old_value IS DISTINCT FROM new_value"
        )
    )
    folder = output_folder(spark, output_dir, "revisions_from_deliveries")
    return store_parquet(revisions, join_path(folder, "revisions"))


def _parse_indicator_lines(deliveries: DataFrame) -> DataFrame:
    """Parse the dated lines, with one ``indicators`` element per entry in the header's ``titles``."""
    with_titles = deliveries.withColumn(
        "titles", parse_header_titles(F.col("indicator_csv"))
    )
    lines = explode_body_lines(
        with_titles, "indicator_csv", "delivery_id", "area_id", "titles"
    )
    parsed = lines.withColumns(_parse_indicator_fields(F.col("line")))
    return parsed.filter(F.col("date").isNotNull()).drop("line")


def _match_known_columns(csv_text: Column, catalog_titles: Column) -> Column:
    """Return each matched title's catalog index (``indicator``) and first position (``field``)."""

    def match_titles(header_titles: Column) -> Column:
        def locate_title(title: Column, index: Column) -> Column:
            field_index = F.array_position(header_titles, title).cast("int")
            return F.struct(index.alias("indicator"), field_index.alias("field"))

        return F.filter(
            F.transform(catalog_titles, locate_title), lambda entry: entry["field"] > 0
        )

    return evaluate_once(parse_header_titles(csv_text), match_titles)


def _fields_at(line: Column, indices: Column) -> Column:
    """Return the line's fields at the zero-based ``indices``, or null where out of range."""
    return evaluate_once(
        split_fields(line),
        lambda fields: F.transform(indices, lambda index: F.get(fields, index)),
    )


def _parse_line_date(line: Column) -> Column:
    # Dates never contain a comma, so there is no need to split the rest of the line.
    return parse_indicator_date(F.get(split_fields(F.substring_index(line, ",", 1)), 0))


def _parse_indicator_fields(line: Column) -> dict[str, Column]:
    cells = F.slice(split_fields(line), 2, F.size("titles"))
    # zip_with pads a short line with nulls.
    values = F.zip_with(parse_numbers(cells), "titles", lambda value, _: value)
    return {"date": _parse_line_date(line), "indicators": values}


def _parse_label_fields(line: Column) -> dict[str, Column]:
    fields = split_fields(line)
    return {
        "date": parse_iso_date(F.get(fields, 0)),
        "recession": parse_flag(F.get(fields, 1)),
    }


def _parse_dated_lines(
    csv_column: str, parse_fields: Callable[[Column], dict[str, Column]]
) -> Column:
    """Parse the dated lines after the header into an array of structs using ``parse_fields``."""

    def parse_line(line: Column) -> Column:
        return F.struct(
            *(value.alias(name) for name, value in parse_fields(line).items())
        )

    lines = F.transform(split_lines(F.col(csv_column)), parse_line)
    return F.filter(lines, lambda line, index: (index > 0) & line["date"].isNotNull())


def _prepare_delivery_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            lines, flags = (
                batch[name][row : row + 1].flatten() for name in ("lines", "flags")
            )
            pairs = _build_labelled_pairs(lines, flags)
            if not len(pairs):
                continue
            pairs_per_line = np.bincount(pairs["line"].to_numpy(), minlength=len(lines))
            imputed = _impute_means(lines.field("indicators"), pairs_per_line)
            metadata = batch.select(["delivery_id", "area_id", "titles"])
            for chunk in pairs.to_batches(_PAIRS_PER_BATCH):
                ids, areas, titles = metadata.take(np.full(len(chunk), row)).columns
                indicators = imputed.take(chunk["line"])
                labels = chunk["recession"], chunk[TARGET]
                columns = [
                    ids,
                    chunk["row_no"],
                    areas,
                    chunk["date"],
                    indicators,
                    *labels,
                    titles,
                ]
                yield pa.record_batch(columns, names=_PREPARED_SCHEMA.split()[::2])


def _build_labelled_pairs(lines: pa.StructArray, flags: pa.StructArray) -> pa.Table:
    """Return one delivery's pairs that have a target, each with its indicator ``line`` index."""
    dates = pa.table({"date": lines.field("date"), "line": np.arange(len(lines))})
    labels = pa.table(
        flags.flatten() + [np.arange(len(flags))], ["date", "recession", "flag"]
    )
    pairs = dates.join(labels, "date", join_type="inner", use_threads=False)
    pairs = pairs.sort_by([(name, "ascending") for name in ("date", "line", "flag")])
    targets = pairs["recession"][HORIZON:]
    numbered = pairs[: len(targets)].append_column(
        "row_no", [np.arange(len(targets)) + 1]
    )
    return numbered.append_column(TARGET, targets).filter(targets.is_valid())


def _impute_means(indicators: pa.ListArray, weights: np.ndarray) -> pa.ListArray:
    """Replace null and NaN cells with the weighted mean of their column's non-null values."""
    values = as_matrix(indicators)
    included = np.asarray(indicators.flatten().is_valid()).reshape(values.shape) & (
        weights[:, None] > 0
    )
    with np.errstate(invalid="ignore", over="ignore"):
        means = np.sum(values * weights[:, None], axis=0, where=included) / (
            weights @ included
        )
    # Use the exact value for constant columns to avoid rounding error.
    first_values = values[included.argmax(axis=0), np.arange(values.shape[1])]
    means = np.where(
        (values == first_values).all(axis=0, where=included), first_values, means
    )
    is_missing = np.isnan(values)
    null_mask = (is_missing & ~included.any(axis=0)).ravel()
    offsets = np.arange(len(indicators) + 1, dtype=np.int32) * values.shape[1]
    flat_values = pa.array(np.where(is_missing, means, values).ravel(), mask=null_mask)
    return pa.ListArray.from_arrays(offsets, flat_values)
