"""Column expressions for words and row keys, and helpers for joining results back to rows."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.functions.columns import quoted
from warnpanel.operators.joins import LookupTable

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
KEY_TYPE = "struct<id: long, digest: long>"

_NULL_ID = 2**63 - 1


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(quoted_col(name), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, using ``lower`` as a fast path for pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def row_key(id_col: str, *content: Column) -> Column:
    """Build a non-null key that sorts by id, with a content hash to distinguish duplicate ids."""
    row_id = F.coalesce(quoted_col(id_col).cast("long"), F.lit(_NULL_ID))
    return F.struct(row_id.alias("id"), F.xxhash64(*content).alias("digest"))


def id_from_key(key: Column) -> Column:
    """Extract the original id from a `row_key`."""
    return F.nullif(key["id"], F.lit(_NULL_ID))


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select each row's ``key`` and ``text``."""
    return docs.select(
        row_key(id_col, quoted_col(text_col)), quoted_col(text_col)
    ).toDF("key", "text")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    struct_col = unused_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, struct)
    fields = {
        field: F.col(struct_col)[field]
        for field in struct_df.schema[struct_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(struct_col)


def join_results_by_key(
    df: DataFrame,
    key: Column,
    results_df: DataFrame,
    build_outputs: Callable[[Column], dict[str, Column]],
    item_bytes: int,
) -> DataFrame:
    """Left join ``results_df`` to ``df`` on ``key`` and add the columns from ``build_outputs``.

    ``results_df`` has two columns: a unique key and an array of items of at most ``item_bytes``
    each. ``build_outputs`` receives that array, which is null for unmatched rows.

    The results are materialized and, if small enough, broadcast to avoid shuffling ``df``.
    Otherwise both sides are shuffled, and adaptive query execution splits skewed partitions.
    """
    key_col = unused_column_name(df, "key")
    result_col = unused_column_name(df, "found")
    row_bytes = 128 + item_bytes * F.size(result_col).cast("long")
    lookup = LookupTable(results_df.toDF(key_col, result_col), [key_col], row_bytes)
    joined_df = lookup.join_to(df.withColumn(key_col, key), how="left")
    return joined_df.withColumns(build_outputs(F.col(result_col))).drop(
        key_col, result_col
    )
