"""Input tables, each stored as a Parquet file or folder ``<name>.parquet`` in a data folder."""

import uuid
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warnpanel.schema import TABLE_COLUMNS
from warnpanel.sources.storage import join_path, exists, get_path_stats, move

# Below this size per core, Spark's size-based input splits are too few to use all cores.
_SMALL_BYTES_PER_CORE = 64 << 20
# Up to this size, shuffling is cheaper than checking whether a shuffle is needed.
_TINY_BYTES = 8 << 20
# Catalogs and stored models do not grow with the data, so more rows indicate the wrong table.
MAX_FIXED_ROWS = 1_000_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema. If ``spread``, apply `repartition_small_table`."""
    df = spark.read.schema(TABLE_COLUMNS[name]).parquet(table_path(data_dir, name))
    return repartition_small_table(df, data_dir, name) if spread else df


def read_wide_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> tuple[DataFrame, list[str]]:
    """Return a table with all its columns, and the names of its indicator (undeclared) columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    declared_cols = set(declared_schema(name).names)
    indicator_cols = [column for column in df.columns if column not in declared_cols]
    return repartition_small_table(df, data_dir, name) if spread else df, indicator_cols


def collect_fixed_table(spark: SparkSession, data_dir: str, name: str) -> list[Row]:
    """Collect a catalog or stored model to the driver, raising if it exceeds ``MAX_FIXED_ROWS``."""
    rows = read_table(spark, data_dir, name).take(MAX_FIXED_ROWS + 1)
    if len(rows) > MAX_FIXED_ROWS:
        raise ValueError(
            f"{name} has more than {MAX_FIXED_ROWS:,} rows; is it the right table?"
        )
    return rows


def replace_tables(
    spark: SparkSession, data_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Replace several tables together, archiving the previous versions in ``table_versions/``.

    All new tables are staged there first, then swapped in using only renames. If a rename fails,
    the earlier ones are rolled back.
    """
    version_dir = join_path(data_dir, "table_versions", uuid.uuid4().hex)
    moves = []
    for name, df in tables.items():
        live_path = table_path(data_dir, name)
        staging_path = table_path(version_dir, f"new_{name}")
        df.write.parquet(staging_path)
        if exists(spark, live_path):
            moves.append((live_path, table_path(version_dir, name)))
        moves.append((staging_path, live_path))
    with ExitStack() as rollback:
        for source, target in moves:
            move(spark, source, target)
            rollback.callback(move, spark, target, source)
        rollback.pop_all()


def declared_schema(name: str) -> StructType:
    """Return the schema of a table's declared columns."""
    return StructType.fromDDL(TABLE_COLUMNS[name])


def repartition_small_table(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a table with few input splits across all cores, ahead of expensive parsing.

    Larger tables already have enough splits and are not shuffled.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_files, size_bytes, _ = get_path_stats(spark, table_path(data_dir, name))
    if num_files >= num_cores or size_bytes >= num_cores * _SMALL_BYTES_PER_CORE:
        return rows
    if size_bytes > _TINY_BYTES:
        # Parquet splits only at row group boundaries, and file size does not reveal their number.
        partition_ids_df = (
            read_table(spark, data_dir, name).select(F.spark_partition_id()).distinct()
        )
        if 2 * partition_ids_df.count() >= num_cores:
            return rows
    return rows.repartition(num_cores, declared_schema(name).names[0])
