"""Explicit join strategies that do not rely on Spark's size estimates.

Spark estimates a DataFrame's size from its compressed files and assumes one element per array, so
it can underestimate a table by 100x and broadcast it. Every join therefore specifies a strategy:
``broadcast`` for a fixed-size side, `shuffled` when both sides grow with the input, and
`LookupTable` for cases in between.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.session import shuffle_partitions
from warnpanel.sources.storage import materialize

MAX_BROADCAST_BYTES = 64 << 20

_MAX_SALTS = 2_048
_SAMPLES_PER_TASK = 64
_GRID_SIDE_ROWS = 512
_SALT_COLUMNS = ["_left_part", "_right_part"]


def shuffled(side: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast."""
    return side.hint("merge")


def join_aggregate(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate grouped by ``keys``, allowing AQE skew join optimization.

    AQE splits a skewed partition only if both sides were shuffled for the join itself.
    ``greatest(key, key)`` hides the aggregate's existing partitioning to force that shuffle.
    """
    reshuffled_df = summary.withColumns({key: F.greatest(key, key) for key in keys})
    return rows.join(shuffled(reshuffled_df), list(keys), how)


class LookupTable:
    """A materialized lookup table with a few rows per key and a measured size.

    Small tables are broadcast. Larger ones use a shuffle join with hot keys salted, because
    Spark's built-in skew handling does not apply when one side comes from an aggregation.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        row_bytes: int | Column = 64,
        *,
        stored: bool = False,
    ):
        """Materialize ``table`` unless already ``stored``. ``row_bytes`` is the maximum row size."""
        self.table = table if stored else materialize(table)
        self.keys = list(keys)
        self.size = self.table.agg(F.sum(F.lit(row_bytes))).first()[0] or 0

    def join_to(
        self, rows: DataFrame, row_id: Sequence[str] = (), how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the lookup table. Supports inner and left join types.

        ``row_id`` distinguishes rows with the same key for salting. Omit it if no key can be hot.
        """
        if self.size <= MAX_BROADCAST_BYTES:
            return rows.join(F.broadcast(self.table), self.keys, how)

        num_salts = min(shuffle_partitions(rows.sparkSession), _MAX_SALTS)
        hot_hashes = self._hot_key_hashes(rows, num_salts) if row_id else []
        if not hot_hashes:
            return rows.join(shuffled(self.table), self.keys, how)
        num_replicas = F.when(self._key_hash().isin(hot_hashes), num_salts).otherwise(1)
        salted_df = rows.withColumn("_salt", F.pmod(F.hash(*row_id), num_replicas))
        replicated_df = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_replicas - 1))
        )
        return salted_df.join(shuffled(replicated_df), [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def _key_hash(self) -> Column:
        """Hash the join keys, casting first because equal values of different types hash differently."""
        types = dict(self.table.dtypes)
        return F.xxhash64(*(F.col(key).try_cast(types[key]) for key in self.keys))

    def _hot_key_hashes(self, rows: DataFrame, num_tasks: int) -> list[int]:
        """Return the hashes of keys with more than half the average rows per task.

        There are at most about ``2 * num_tasks`` such keys.
        """
        fraction = min(1.0, num_tasks * _SAMPLES_PER_TASK / max(rows.count(), 1))
        sample_df = rows.select(self._key_hash().alias("key")).sample(fraction, seed=0)
        hot_keys_df = (
            sample_df.groupBy("key")
            .count()
            .filter(F.col("count") > _SAMPLES_PER_TASK // 2)
        )
        return [row["key"] for row in hot_keys_df.collect()]


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run a salted many-to-many inner join. ``left_id`` and ``right_id`` are row ID columns.

    A key that is small on each side can still produce billions of output rows, which Spark does not
    anticipate. Frequent keys are therefore hashed into salt buckets on both sides, and each pair of
    buckets is joined independently. All matches are preserved.
    """
    keys_df = left.select(*keys, F.lit(True).alias("left")).union(
        right.select(*keys, F.lit(False))
    )
    counts = F.count_if("left"), F.count_if(~F.col("left"))
    salt_counts = [
        F.ceil(count / _GRID_SIDE_ROWS).alias(name)
        for count, name in zip(counts, _SALT_COLUMNS)
    ]
    salt_lookup = LookupTable(
        keys_df.groupBy(*keys)
        .agg(*salt_counts)
        .filter(f"{' * '.join(_SALT_COLUMNS)} > 1"),
        keys,
    )
    if not salt_lookup.size:
        return left.join(shuffled(right), list(keys))

    def add_salts(
        rows: DataFrame, row_id: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            salt_lookup.join_to(rows, [row_id], "left")
            .fillna(1, _SALT_COLUMNS)
            .withColumn(salt_col, F.pmod(F.xxhash64(row_id), salt_col))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
            # An explicit partition count stops AQE from coalescing the small input partitions.
            .repartition(shuffle_partitions(rows.sparkSession), *keys, *_SALT_COLUMNS)
        )

    left = add_salts(left, left_id, *_SALT_COLUMNS)
    right = add_salts(right, right_id, *reversed(_SALT_COLUMNS))
    return left.join(shuffled(right), [*keys, *_SALT_COLUMNS]).drop(*_SALT_COLUMNS)
