"""Parse CSV files stored in a string column, one file per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.functions.text import first_line, split_fields, split_lines


def explode_body_lines(
    files: DataFrame, text_col: str, *passthrough_cols: str
) -> DataFrame:
    """Explode each file into one row per non-empty line after the header.

    Returns ``passthrough_cols``, ``line_no`` and ``line``. The header is line 1, and empty lines
    count towards the numbering.
    """
    lines = files.select(
        *passthrough_cols,
        F.posexplode(split_lines(F.col(text_col))).alias("index", "line")
    )
    return lines.filter((F.col("index") > 0) & (F.col("line") != "")).select(
        *passthrough_cols, (F.col("index") + 1).cast("bigint").alias("line_no"), "line"
    )


def parse_header_titles(text: Column) -> Column:
    """Return the header fields, excluding the leading date column."""
    fields = split_fields(first_line(text))
    return F.filter(fields, lambda _, index: index > 0)
