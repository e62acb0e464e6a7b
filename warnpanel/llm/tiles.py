"""Partition pairwise comparisons within groups of any size into tiles that each fit in one task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.operators.joins import join_aggregate

TILE_KEYS = ["group", "meeting", "left_chunk", "right_chunk"]


def replicate_to_tiles(
    df: DataFrame, side_pairs: Sequence[tuple[int, int]], weight: Column
) -> DataFrame:
    """Replicate each row to every tile that holds rows it must be compared with.

    ``df`` has a ``group``, a zero-based ``side``, and a ``node`` that is unique within its side.
    Each of ``side_pairs`` gives two sides, possibly the same, to compare within every group. A side
    is hash-partitioned into chunks whose ``weight`` sums to about 1, and a tile is a pair of chunks.
    For each side pair, any two rows to compare share exactly one tile, and a skewed group produces
    more tiles rather than larger ones.

    Adds the `TILE_KEYS` columns, where ``meeting`` is the index into ``side_pairs``, and
    ``is_left`` and ``is_right`` for `get_tile_side_indices`.
    """
    sides = range(1 + max(map(max, side_pairs)))
    side_weights = [
        F.sum(F.when(F.col("side") == side, weight).otherwise(0)) for side in sides
    ]
    chunk_counts = df.groupBy("group").agg(
        F.array(*map(F.ceil, side_weights)).alias("chunks")
    )
    assignments = [
        _tile_assignments(index, *pair) for index, pair in enumerate(side_pairs)
    ]
    return (
        join_aggregate(df, chunk_counts, ["group"])
        .withColumn("chunk", F.pmod(F.xxhash64("node"), F.get("chunks", "side")))
        .select(
            *df.columns, F.inline(F.flatten(F.array_compact(F.array(*assignments))))
        )
    )


def get_tile_side_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices. A chunk paired with itself is on both sides."""
    return np.flatnonzero(tile["is_left"].to_numpy()), np.flatnonzero(
        tile["is_right"].to_numpy()
    )


def _tile_assignments(pair_index: int, left: int, right: int) -> Column:
    """Return a row's tile assignments for a side pair: one per opposite chunk, or null if none."""
    side, chunk = F.col("side"), F.col("chunk")

    def build_assignment(other_chunk: Column) -> Column:
        is_left = chunk <= other_chunk if left == right else side == left
        is_right = chunk >= other_chunk if left == right else side == right
        return F.struct(
            F.lit(pair_index).alias("meeting"),
            F.when(is_left, chunk).otherwise(other_chunk).alias("left_chunk"),
            F.when(is_left, other_chunk).otherwise(chunk).alias("right_chunk"),
            is_left.alias("is_left"),
            is_right.alias("is_right"),
        )

    num_opposite = F.col("chunks")[
        F.when(side == left, right).when(side == right, left)
    ]
    return F.when(
        num_opposite > 0,
        F.transform(F.sequence(F.lit(0), num_opposite - 1), build_assignment),
    )
