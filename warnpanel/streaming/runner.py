"""Read input tables as streams and process them with a micro-batch handler."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from warnpanel.functions.columns import columns_ddl
from warnpanel.schema import TABLE_COLUMNS
from warnpanel.sources.storage import join_path
from warnpanel.sources.tables import (
    read_wide_table,
    repartition_small_table,
    table_path,
)

_BATCH_BYTES_PER_CORE = 1 << 30


def stream_table(
    spark: SparkSession, data_dir: str, name: str, more_columns: str = ""
) -> DataFrame:
    """Read a table as a file stream, with its declared schema plus the ``more_columns`` DDL."""
    # The file source requires a plain path to be a folder, but a glob also matches a single file.
    escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", table_path(data_dir, name))
    glob_pattern = f"{escaped_path[:-1]}[{escaped_path[-1]}]"
    return (
        spark.readStream.schema(
            ", ".join(filter(None, [TABLE_COLUMNS[name], more_columns]))
        )
        .option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
        )
        # By default Spark ignores files more than a week older than the newest one seen.
        .option("maxFileAge", "36500d")
        .parquet(glob_pattern)
    )


def stream_wide_table(
    spark: SparkSession, data_dir: str, name: str, indicator_type: str
) -> tuple[DataFrame, list[str]]:
    """Return a stream and its indicator columns, fixed at startup and read as ``indicator_type``."""
    _, indicator_cols = read_wide_table(spark, data_dir, name)
    stream_df = stream_table(
        spark, data_dir, name, columns_ddl(indicator_cols, indicator_type)
    )
    return repartition_small_table(stream_df, data_dir, name), indicator_cols


def process_available(
    stream_df: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch since the checkpoint in ``folder``.

    On restart Spark replays the unfinished batch with the same ID and rows. Handlers use the batch
    ID as the version of their upserts, which makes the replay idempotent.
    """
    query = (
        stream_df.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", join_path(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
