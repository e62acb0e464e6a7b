"""Stable shards by jump consistent hashing (Lamping and Veach, 2014), in built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warnpanel.llm.rows import quoted_col, unused_column_name
from warnpanel.session import shuffle_partitions

MAX_SHARDS = 1 << 20

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
# A key jumps about ln(shards) times. Over this many jumps have a chance below 1e-20.
_MAX_JUMPS = 64
_RANGES_PER_TASK = 16


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit key. One more shard takes keys only into itself.

    The generator's state is a decimal, since longs do not wrap around in ANSI mode.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS:,}")

    def unsigned(value: Column) -> Column:
        return F.pmod(value, F.expr(f"{2**64}BD")).cast("decimal(20, 0)")

    def leaving(shard: Column, state: Column) -> Column:
        advanced = unsigned(state * F.expr(f"{_MULTIPLIER}BD") + 1)
        return F.struct(shard.cast("long").alias("shard"), advanced.alias("state"))

    def jump(at: Column, _: Column) -> Column:
        stride = float(2**31) / (F.call_function("div", at["state"], F.lit(2**33)) + 1)
        target = F.floor((at["shard"] + 1) * stride)
        arrived = at.withField("state", F.lit(None).cast("decimal(20, 0)"))
        return F.when(target < shards, leaving(target, at["state"])).otherwise(arrived)

    jumps = F.sequence(F.lit(1), F.lit(min(shards, _MAX_JUMPS)))
    return F.aggregate(jumps, leaving(F.lit(0), unsigned(key)), jump)["shard"].cast(
        "int"
    )


def shard_for_key(key_col: str, shards: int) -> Column:
    """The shard of a key of any type. Keys that read the same as text share their shard."""
    return jump_hash(F.xxhash64(quoted_col(key_col).cast("string")), shards)


def assign_shards(
    rows: DataFrame, shards: int, key_col: str = "doc_id", tie_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard``, which the key and the shard count alone decide, and ``slot``.

    Slots number a shard's rows from 0 without gaps, in a fixed pseudo-random order. Null is a key
    like any other. Rows of one key share a shard and are ordered by ``tie_cols``; rows that tie in
    these too get neighbouring slots.

    No task sees a whole shard. Rows are numbered within ranges of their order and moved up by the
    sizes of the earlier ranges. Those sizes are broadcast: at most 32 for each shuffle partition
    and 2 for each shard.
    """
    part = unused_column_name(rows, "part")
    before = unused_column_name(rows, "before")
    order = [quoted_col(name) for name in (key_col, *tie_cols)]
    draw = F.xxhash64(F.lit("slot"), *order)
    ranges = shuffle_partitions(rows.sparkSession) * _RANGES_PER_TASK // max(shards, 1)
    leading_bits = F.shiftright(draw, 64 - max(1, ranges.bit_length()))
    placed = rows.withColumn(
        part,
        F.struct(
            shard_for_key(key_col, shards).alias("shard"), leading_bits.alias("range")
        ),
    )

    so_far = F.sum("count").over(Window.partitionBy(f"{part}.shard").orderBy(part))
    offsets = (
        placed.groupBy(part)
        .count()
        .select(part, (so_far - F.col("count")).alias(before))
    )
    in_range = F.row_number().over(Window.partitionBy(part).orderBy(draw, *order))
    return (
        placed.join(F.broadcast(offsets), part, "left")
        .withColumns(
            {"shard": F.col(part)["shard"], "slot": F.col(before) + in_range - 1}
        )
        .drop(part, before)
    )


def find_moved_rows(
    rows: DataFrame, shards: int, new_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """The rows that a change of the shard count moves, with their ``shard`` and ``new_shard``."""
    both = {
        "shard": shard_for_key(key_col, shards),
        "new_shard": shard_for_key(key_col, new_shards),
    }
    return rows.withColumns(both).filter(F.col("shard") != F.col("new_shard"))
