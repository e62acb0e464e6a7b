"""Expressions that parse raw text into dates, numbers, flags, lines and fields.

Text is validated with a regex before casting. Spark's casts alone are too permissive (``1d``,
``0x1p3``, ``2020-1``) and raise an exception per invalid value, which is slow on dirty files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from warnpanel.functions.columns import evaluate_once

# Case-sensitive missing-value markers used by statistical agencies.
MISSING_MARKERS = ("", ".", "NA", "#N/A")
# Date field value that marks the row of transformation codes after an indicator file's header.
TRANSFORM_MARKER = "transform:"

# Reject year 0000, which Spark would parse even though it is not a valid calendar year.
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER_PATTERN = rf"^ *+(?:[+-]?+(?:{_DECIMAL}|(?i:inf(?:inity)?))|(?i:nan)) *+\z"
# Characters used in ordinary numbers and missing-value markers. For text limited to these, a cast
# accepts exactly what `_NUMBER_PATTERN` does, and this pattern is much cheaper to match.
_FAST_PATH_PATTERN = r"^[-+.0-9eE #/NA]*+\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for invalid input."""
    return F.when(text.rlike(_ISO_DATE), text).try_cast("date")


def parse_indicator_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``M/d/yyyy`` date, returning null for invalid input."""
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_first = F.concat_ws("-", F.substring_index(text, "/", -1), month_and_day)
    return (
        F.when(text.contains("/"), F.when(text.rlike(_MONTH_FIRST_DATE), year_first))
        .when(text.rlike(_ISO_DATE), text)
        .try_cast("date")
    )


def parse_number(cell: Column) -> Column:
    """Parse a cell as a double, allowing NaN and infinities; return null if missing or invalid."""
    return F.when(
        cell.rlike(_FAST_PATH_PATTERN) | cell.rlike(_NUMBER_PATTERN), _cast_number(cell)
    )


def parse_numbers(cells: Column) -> Column:
    """Apply `parse_number` to each array element. Most rows need only one fast-path regex check."""

    def parse(values: Column) -> Column:
        use_fast_path = F.array_join(values, "").rlike(_FAST_PATH_PATTERN)
        slow_path = F.transform(values, parse_number)
        return F.when(use_fast_path, F.transform(values, _cast_number)).otherwise(
            slow_path
        )

    return evaluate_once(cells, parse)


def parse_flag(text: Column) -> Column:
    """Parse a 0/1 flag, ignoring surrounding spaces; return null for any other text."""
    return F.when(F.trim(text) == "0", 0).when(F.trim(text) == "1", 1)


def is_missing(cell: Column) -> Column:
    """Return whether a cell is null or a missing-value marker."""
    return cell.isNull() | F.trim(cell).isin(*MISSING_MARKERS)


def is_rejected(cell: Column, parsed: Column) -> Column:
    """Return whether a cell is neither a number nor missing, given its ``parsed`` value."""
    return parsed.isNull() & ~is_missing(cell)


def are_rejected(cells: Column) -> Column:
    """Classify each cell in an array: null if numeric, false if missing, true if rejected."""

    def classify(cell: Column, parsed: Column) -> Column:
        return F.when(parsed.isNull(), ~is_missing(cell))

    return evaluate_once(
        cells, lambda values: F.zip_with(values, parse_numbers(values), classify)
    )


def is_transform_row(date_text: Column) -> Column:
    """Return whether the date field marks a row of transformation codes rather than data."""
    return F.lower(F.trim(date_text)) == TRANSFORM_MARKER


def split_lines(text: Column) -> Column:
    """Split file contents into lines on LF or CRLF."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def first_line(text: Column) -> Column:
    """Return a file's header line without its line ending."""
    return F.regexp_extract(text, r"^([^\n]*?)(?:\r?\n|\z)", 1)


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a CSV line and unquote its fields. Quoted fields may contain separators but not quotes.

    ``from_csv`` needs the number of fields in advance, and that varies between delivered files.
    """
    field_pattern = f'("[^"]*"|[^{separator}]*){separator}'
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )
    unquoted = F.transform(
        fields, lambda field: F.regexp_replace(field, r'^"([^"]*)"\z', "$1")
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, separator))


def _cast_number(cell: Column) -> Column:
    starts_with_digit = (cell >= "0") & (cell < ":")
    return F.when(starts_with_digit | ~is_missing(cell), cell.try_cast("double"))
