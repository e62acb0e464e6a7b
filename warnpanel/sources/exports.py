"""Write, locate and read forecast exports.

An export is a folder whose forecasts are read from all of its ``part-*.csv`` files. If it has none,
readers fall back to the semicolon-delimited, decimal-comma copy written for reporting tools.
"""

import posixpath
from collections.abc import Sequence
from fnmatch import fnmatchcase
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.columns import column_array
from warnpanel.functions.text import parse_iso_date, parse_number, split_fields
from warnpanel.operators.joins import shuffled
from warnpanel.schema import TARGET
from warnpanel.session import run_concurrently
from warnpanel.sources.csv_files import (
    LOCALE,
    STANDARD,
    read_csv,
    read_text_csv,
    write_csv,
)
from warnpanel.sources.file_text import explode_body_lines
from warnpanel.sources.storage import join_path, exists, list_names, materialize

PART_FILES = "part-*.csv"
LOCALE_FILE = "forecasts_bi.csv"
# Forecast file fields and their types, in file order. Integer fields are class labels (0 or 1).
FORECAST_FIELDS = {
    "date": "date",
    "recession": "int",
    TARGET: "int",
    "prediction": "int",
    "prob_no_recession": "double",
    "prob_recession": "double",
}


def write_export(
    forecasts: DataFrame,
    id_cols: Sequence[str],
    folder: str,
    locale_copy: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Overwrite an export and its decimal-comma copy, and return the exported rows.

    The copy defaults to a sibling of ``folder``. Read in file name order, both are sorted by date
    and then by ``id_cols``. ID columns with a leading underscore are used for sorting only and are
    not exported.
    """
    sort_only_cols = [name for name in id_cols if name.startswith("_")]
    # Also materialize before sorting, or range partition sampling would score every row twice.
    sorted_df = materialize(materialize(forecasts).orderBy("date", *id_cols)).drop(
        *sort_only_cols
    )
    write = partial(write_csv, sorted_df, single_file=single_file)
    spark, locale_copy = forecasts.sparkSession, locale_copy or _sibling_path(
        folder, LOCALE_FILE
    )
    run_concurrently(
        spark, lambda: write(folder, STANDARD), lambda: write(locale_copy, LOCALE)
    )
    return read_csv(spark, folder, sorted_df.schema)


def resolve_export_sources(files: DataFrame) -> DataFrame:
    """Return the forecast ``source`` per ``export_id``: ``parts``, ``locale`` or ``missing``."""
    source = (
        F.when(F.bool_or(_is_part_file()), "parts")
        .when(F.bool_or(_is_locale_file()), "locale")
        .otherwise("missing")
    )
    return files.groupBy("export_id").agg(source.alias("source"))


def parse_forecast_lines(files: DataFrame) -> DataFrame:
    """Parse each export's lines into a ``valid`` flag and six typed fields (null if invalid).

    Part files are always included and never shuffled. Only the fallback copies (at most one per
    export) are anti-joined against the exports that have part files.
    """
    part_files = files.filter(_is_part_file())
    exports_with_parts = part_files.select("export_id").distinct()
    fallback_files = files.filter(_is_locale_file()).join(
        shuffled(exports_with_parts), "export_id", "left_anti"
    )
    source_files = part_files.unionByName(fallback_files).withColumn(
        "is_locale", _is_locale_file()
    )
    lines = explode_body_lines(
        source_files, "file_text", "file_id", "export_id", "area_id", "is_locale"
    )
    fields = F.when(
        F.col("is_locale"),
        split_fields(_normalise_decimal_marks(F.col("line")), LOCALE.separator),
    ).otherwise(split_fields(F.col("line")))
    return _parse_fields(lines.withColumn("fields", fields).drop("is_locale"))


def read_export_folder(spark: SparkSession, folder: str, locale_file: str) -> DataFrame:
    """Read an export folder into a ``valid`` flag and six typed fields (null if invalid) per line.

    ``locale_file`` is a path, or a name looked up first in the folder and then in its parent.
    Fields are matched by header name. ``area_id`` is kept if present; other extras are ignored.
    ``recession`` may be empty, since the training job also exports months with an unparseable flag.
    """
    candidate_paths = [
        join_path(folder, locale_file),
        _sibling_path(folder, locale_file),
    ]
    candidate_paths = [locale_file] if urlsplit(locale_file).scheme else candidate_paths
    fields = column_array(FORECAST_FIELDS, "string")
    if any(fnmatchcase(name, PART_FILES) for name in list_names(spark, folder)):
        text = read_text_csv(spark, folder, pathGlobFilter=PART_FILES)
    elif locale_path := next(
        (path for path in candidate_paths if exists(spark, path)), None
    ):
        text = read_text_csv(spark, locale_path, LOCALE)
        fields = F.transform(fields, _normalise_decimal_marks)
    else:
        raise FileNotFoundError(
            f"Found neither {join_path(folder, PART_FILES)} nor {locale_file}."
        )
    area_cols = (
        [F.col("area_id").try_cast("bigint")] if "area_id" in text.columns else []
    )
    return _parse_fields(
        text.select(*area_cols, fields.alias("fields")), optional="recession"
    )


def _sibling_path(folder: str, name: str) -> str:
    return join_path(posixpath.dirname(str(folder).rstrip("/")), name)


def _parse_fields(lines: DataFrame, optional: str | None = None) -> DataFrame:
    """Replace the ``fields`` string array with ``valid`` and typed columns (null if invalid).

    ``optional`` names a class label field that may be empty.
    """
    parsed_cols = {}
    is_valid_row = F.size("fields") == len(FORECAST_FIELDS)
    for index, (name, data_type) in enumerate(FORECAST_FIELDS.items()):
        text = F.get("fields", index)
        parsed_cols[name] = (
            parse_iso_date(text) if data_type == "date" else parse_number(text)
        )
        is_valid_field = _is_valid_value(F.col(name), data_type)
        is_valid_row &= (
            (is_valid_field | text.isNull()) if name == optional else is_valid_field
        )

    typed_cols = [
        F.when(F.col("valid"), F.col(name)).cast(data_type).alias(name)
        for name, data_type in FORECAST_FIELDS.items()
    ]
    validated_df = lines.withColumns(parsed_cols).withColumn(
        "valid", F.coalesce(is_valid_row, F.lit(False))
    )
    return validated_df.select(*lines.drop("fields").columns, "valid", *typed_cols)


def _is_valid_value(value: Column, data_type: str) -> Column:
    if data_type == "date":
        return value.isNotNull()
    return value.isin(0.0, 1.0) if data_type == "int" else value.between(0, 1)


def _normalise_decimal_marks(text: Column) -> Column:
    return F.replace(text, F.lit(LOCALE.decimal_mark), F.lit("."))


def _is_part_file() -> Column:
    return F.col("file_name").like(PART_FILES.replace("*", "%"))


def _is_locale_file() -> Column:
    return F.col("file_name") == LOCALE_FILE
