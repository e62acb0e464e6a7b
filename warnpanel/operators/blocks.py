"""Range partitioning of long ordered series into blocks that tasks can process independently.

A window sends all rows for a key to one task. `BlockLayout` detects keys that are too large for
that and splits them into ranges by sort order. Boundaries are sampled once and then fixed, so a
row's block depends only on its values. Task retries are therefore deterministic, and sampling
affects only load balancing, never results.

Up to several thousand boundaries are embedded in the query plan as literals. If the blocks would
still be too large, each range is subdivided using boundaries from a materialized table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from warnpanel.session import shuffle_partitions
from warnpanel.sources.storage import materialize

BLOCK = "_block"
BLOCK_ROWS = 4_000_000
# Caps the broadcast size. Blocks exceed `BLOCK_ROWS` only above eight trillion rows.
MAX_BLOCKS = 1 << 21

_MAX_RANGES = 16_384
# Blocks are hash-partitioned across tasks, so many small blocks balance the load better.
_BLOCKS_PER_TASK = 16
_MIN_BLOCK_ROWS = 64
_SAMPLES_PER_BLOCK = 8
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class BlockLayout:
    """Block boundaries for the series in a DataFrame.

    A row's sort key is ``(series, position)``, with schema ``place_type``. ``starts`` holds the
    ordered, JSON-encoded lower bounds of ranges 1, 2, ...; unsplit series belong to range 0.
    Without ``finer_cuts``, each range is one block. Otherwise, each range reserves
    ``2 ** finer_levels`` block IDs.
    """

    keys: Sequence[str]
    order: Sequence[str]
    starts: Sequence[str]
    place_type: StructType
    finer_cuts: DataFrame | None = None
    finer_levels: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> "BlockLayout":
        """Build a layout for ``rows``. Empty ``keys`` treats the input as a single series.

        ``row_count`` may be approximate. The layout also applies to any DataFrame with fewer rows
        over the same sort keys, so ``rows`` can be an aggregation's input, which is cheaper to
        compute than its result.
        """
        row_count = rows.count() if row_count is None else row_count
        num_tasks = shuffle_partitions(rows.sparkSession)
        min_blocks = math.ceil(row_count / BLOCK_ROWS)
        num_blocks = max(
            1,
            min_blocks,
            min(num_tasks * _BLOCKS_PER_TASK, row_count // _MIN_BLOCK_ROWS),
        )
        sample_size = min(num_blocks, _MAX_RANGES) * _SAMPLES_PER_BLOCK
        sort_keys_df = rows.select(_place(keys, order_by).alias("place"))
        sample = (
            sort_keys_df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
            .orderBy("place")
            .limit(2 * sample_size)
            .select(
                F.to_json("place.series", _JSON_OPTIONS),
                F.to_json("place", _JSON_OPTIONS),
            )
            .collect()
        )

        # Split a series if it exceeds one block or half the average rows per task.
        split_threshold = (
            max(len(sample) / max(2 * num_tasks, min_blocks), 2 * _SAMPLES_PER_BLOCK)
            if keys
            else 0
        )
        starts = []
        for series, series_sample in groupby(sample, key=lambda row: row[0]):
            candidates = [sort_key for _, sort_key in series_sample]
            if len(candidates) > split_threshold:
                starts.append(f'{{"series":{series},"position":null}}')
                starts.extend(candidates[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK])
        layout = cls(
            keys, order_by, starts, sort_keys_df.schema["place"].dataType.toNullable()
        )
        if num_blocks <= _MAX_RANGES or not starts:
            return layout
        fraction = min(
            1.0, min(num_blocks, MAX_BLOCKS) * _SAMPLES_PER_BLOCK / row_count
        )
        return layout._cut_finer(rows.select(*keys, *order_by).sample(fraction, seed=1))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `BLOCK` column by binary search, using one projection per search level."""
        if BLOCK in rows.columns:
            return rows
        if not self.starts:
            return rows.withColumn(BLOCK, F.lit(0))
        sort_key, block_id = F.col("_place"), F.col(BLOCK)
        assigned_df = rows.withColumns(
            {
                "_place": _place(self.keys, self.order).cast(self.place_type),
                BLOCK: F.lit(0),
            }
        )
        for level in reversed(range(len(self.starts).bit_length())):
            pivots = self._array(self.starts[2**level - 1 :: 2 ** (level + 1)])
            upper_half = F.when(F.get(pivots, block_id) <= sort_key, 1).otherwise(0)
            assigned_df = assigned_df.withColumn(BLOCK, 2 * block_id + upper_half)
        range_id = F.when(
            self._series_of_range(block_id) == sort_key["series"], block_id
        ).otherwise(0)
        assigned_df = _set_block_with_pushdown_barrier(assigned_df, range_id)
        return (
            self._search_finer(assigned_df) if self.finer_levels else assigned_df
        ).drop("_place")

    def run_of_blocks(self, num_buckets: int) -> Column:
        """Map the blocks of a single series to equal, contiguous buckets numbered from 0."""
        first_block = 1 << self.finer_levels
        num_blocks = max(len(self.starts), 1) << self.finer_levels
        return F.expr(
            f"int(greatest({BLOCK} - {first_block}, 0) * {num_buckets}L div {num_blocks})"
        )

    @property
    def within_block(self) -> WindowSpec:
        """Ordered window partitioned by series and block."""
        return Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """Window partitioned by series and ordered by block. Expects one row per block above 0."""
        series = self._series_of_range(F.shiftright(BLOCK, self.finer_levels))
        return Window.partitionBy(series).orderBy(BLOCK)

    def _cut_finer(self, sample_df: DataFrame) -> "BlockLayout":
        """Subdivide each range by materializing every nth sampled position as a boundary."""
        position = _place(self.keys, self.order).cast(self.place_type)["position"]
        sorted_positions = F.sort_array(F.collect_list(position))
        bounds = F.filter(
            sorted_positions,
            lambda _, index: (index > 0) & (index % _SAMPLES_PER_BLOCK == 0),
        )
        assigned_df = self.assign(sample_df).filter(F.col(BLOCK) > 0)
        bounds_df = materialize(assigned_df.groupBy(BLOCK).agg(bounds.alias("_cuts")))
        max_bounds = bounds_df.agg(F.max(F.size("_cuts"))).first()[0] or 0
        return replace(self, finer_cuts=bounds_df, finer_levels=max_bounds.bit_length())

    def _search_finer(self, df: DataFrame) -> DataFrame:
        """Convert range IDs to block IDs, evenly spaced over the IDs reserved for each range."""
        offset = F.col("_passed")
        df = df.join(F.broadcast(self.finer_cuts), BLOCK, "left")
        df = df.withColumn("_passed", F.lit(0))
        for level in reversed(range(self.finer_levels)):
            in_upper_half = F.get("_cuts", offset + (2**level - 1)) <= F.col(
                "_place.position"
            )
            df = df.withColumn(
                "_passed", offset + F.when(in_upper_half, 2**level).otherwise(0)
            )
        fraction = offset / (F.zeroifnull(F.array_size("_cuts")) + 1)
        block_id = ((F.col(BLOCK) + fraction) * 2**self.finer_levels).cast("int")
        return _set_block_with_pushdown_barrier(df, block_id).drop("_cuts", "_passed")

    def _series_of_range(self, range_id: Column) -> Column:
        return F.get(self._array(self.starts)["series"], range_id - 1)

    def _array(self, sort_keys: Sequence[str]) -> Column:
        json_array = F.lit(f"[{','.join(sort_keys)}]")
        return F.from_json(json_array, ArrayType(self.place_type), _JSON_OPTIONS)


def _set_block_with_pushdown_barrier(rows: DataFrame, block_id: Column) -> DataFrame:
    """Set the block column through an explode to prevent predicate pushdown on it.

    A predicate pushed through the binary search would double in size at every level.
    """
    return rows.withColumn(BLOCK, F.explode(F.array(block_id)))


def _place(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    series = F.struct(*keys) if keys else F.struct(F.lit(0).alias("whole"))
    return F.struct(series.alias("series"), F.struct(*order_by).alias("position"))
