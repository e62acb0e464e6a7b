"""Deduplication that keeps the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warnpanel.functions.columns import quoted
from warnpanel.operators.joins import LookupTable


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the keys and ``columns`` (default: all) of the latest record per key by ``order_by``.

    Uses an aggregation instead of a window, so each task shuffles only its latest record per key,
    regardless of the number of duplicates. List the highest-cardinality key first for faster sorts.
    """
    value_cols = ", ".join(
        quoted(column) for column in columns or df.columns if column not in keys
    )
    packed_df = df.select(
        *keys,
        F.struct(*order_by).alias("_order"),
        F.expr(f"struct({value_cols})").alias("_row"),
    )
    latest_df = packed_df.groupBy(*keys).agg(F.max_by("_row", "_order").alias("_row"))
    return latest_df.select(*keys, "_row.*")


def mark_superseded(
    df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``superseded``: for rows in ``candidates_df``, whether a later candidate has the same key.

    The last ``order_by`` column must be the unique row ID. Only duplicate keys are joined back.
    """
    row_id = order_by[-1]
    duplicate_keys_df = (
        candidates_df.groupBy(*keys)
        .agg(
            F.max_by(row_id, F.struct(*order_by)).alias("_winner"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    joined_df = LookupTable(duplicate_keys_df, keys, row_bytes=96).join_to(
        df, [row_id], "left"
    )
    is_superseded = F.col(row_id) != F.coalesce("_winner", row_id)
    return joined_df.select(*df.columns, is_superseded.alias("superseded"))
