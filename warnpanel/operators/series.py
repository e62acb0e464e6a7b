"""Row numbers, running totals and lead values over arbitrarily long series.

Each operator is equivalent to a window function over the whole series. It evaluates the window
within each block of a `BlockLayout`, then adjusts the result using a summary of the other blocks.
Summaries have one row per block and the block count is capped, so they are safe to broadcast.
Each summary rescans the input but shuffles only partial results. The full rows are shuffled once,
even when operators are chained, because the results retain the block column.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from warnpanel.operators.blocks import BLOCK, BlockLayout
from warnpanel.operators.joins import shuffled
from warnpanel.session import shuffle_partitions


def with_running_totals(df: DataFrame, layout: BlockLayout, *columns: str) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<c>`` and series total ``total_<c>`` per column."""
    assigned_df = layout.assign(df)
    result_df = assigned_df.withColumns(_window_sums(columns, layout.within_block))
    if not layout.starts:
        return result_df

    block_sums_df = (
        assigned_df.groupBy(BLOCK)
        .agg(*(F.sum(column).alias(column) for column in columns))
        .withColumns(_window_sums(columns, layout.across_blocks))
        .filter(F.col(BLOCK) > 0)
    )
    sum_cols = {
        f"{prefix}_{column}": column
        for prefix in ("running", "total")
        for column in columns
    }
    offsets = F.struct(*((F.col(s) - F.col(c)).alias(s) for s, c in sum_cols.items()))
    offsets_df = block_sums_df.select(BLOCK, offsets.alias("_carried"))
    return (
        result_df.join(F.broadcast(offsets_df), BLOCK, "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carried.{name}") for name in sum_cols}
        )
        .drop("_carried")
    )


def with_row_numbers(df: DataFrame, layout: BlockLayout) -> DataFrame:
    """Add a consecutive, 1-based ``row_no`` and the row count ``series_rows`` for each series."""
    numbered_df = with_running_totals(df.withColumn("one", F.lit(1)), layout, "one")
    renames = {"running_one": "row_no", "total_one": "series_rows"}
    return numbered_df.drop("one").withColumnsRenamed(renames)


def with_lead(
    df: DataFrame, layout: BlockLayout, value: Column, offset: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the ``value`` from ``offset`` rows ahead, or null past the series end.

    ``value`` must be small, because the first ``offset`` values of each block are broadcast.
    """
    assigned_df = layout.assign(df)
    window = layout.within_block
    result_df = assigned_df.withColumn(output_col, F.lead(value, offset).over(window))
    if not layout.starts:
        return result_df

    first_values = F.sort_array(
        F.collect_list(F.struct("_rank", value.alias("value")))
    )["value"]
    heads_df = (
        assigned_df.withColumn("_rank", F.row_number().over(window))
        .filter((F.col("_rank") <= offset) & (F.col(BLOCK) > 0))
        .groupBy(*layout.keys, BLOCK)
        .agg(first_values.alias("head"))
    )
    next_heads = F.collect_list("head").over(
        layout.across_blocks.rowsBetween(1, offset)
    )
    following_df = heads_df.select(BLOCK, F.flatten(next_heads).alias("_following"))

    rows_past_block = (
        F.row_number().over(window)
        + offset
        - F.count("*").over(_unbounded_window(window))
    )
    cross_block_value = F.get("_following", (F.col("_overshoot") - 1).cast("int"))
    return (
        result_df.withColumn("_overshoot", rows_past_block)
        .join(F.broadcast(following_df), BLOCK, "left")
        .withColumn(
            output_col,
            F.when(F.col("_overshoot") > 0, cross_block_value).otherwise(
                F.col(output_col)
            ),
        )
        .drop("_overshoot", "_following")
    )


def join_sorted(
    left: DataFrame, right: DataFrame, keys: list[str], *tiebreakers: str
) -> DataFrame:
    """Return the inner join globally sorted by the join keys, shuffling each side only once.

    Both sides are range-partitioned with the same boundaries, sampled from the key columns alone.
    Joining and then sorting would shuffle wide rows twice and recompute them to sample boundaries.
    """
    layout = BlockLayout.of(left.select(*keys).union(right.select(*keys)), [], keys)
    num_partitions = shuffle_partitions(left.sparkSession)

    def partition_by_range(df: DataFrame) -> DataFrame:
        assigned_df = layout.assign(df).withColumn(
            BLOCK, layout.run_of_blocks(num_partitions)
        )
        return assigned_df.repartitionById(num_partitions, BLOCK)

    joined_df = partition_by_range(left).join(
        shuffled(partition_by_range(right)), [BLOCK, *keys]
    )
    return joined_df.sortWithinPartitions(BLOCK, *keys, *tiebreakers).drop(BLOCK)


def _window_sums(columns: tuple[str, ...], window: WindowSpec) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_sums = {
        f"running_{column}": F.sum(column).over(running_window) for column in columns
    }
    totals = {
        f"total_{column}": F.sum(column).over(_unbounded_window(window))
        for column in columns
    }
    return running_sums | totals


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
