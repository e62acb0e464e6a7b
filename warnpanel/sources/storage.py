"""File system helpers for any storage Spark uses: local disk, HDFS or an object store."""

import logging
import posixpath
import tempfile
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("warnpanel")


class PathStats(NamedTuple):
    """File count, size in bytes and modification time of a file or folder."""

    files: int
    size: int
    modified: int


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto a folder path or URI."""
    return posixpath.join(str(folder), *parts)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach and that outlives them: ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder, which is
    removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = _create_temp_folder(
            spark, tempfile.mkdtemp(prefix="warnpanel-")
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def output_folder(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if given, else a unique path in the shared folder so runs never collide."""
    return str(
        output_dir or join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder in the shared folder. It is deleted when the application exits."""
    return _create_temp_folder(spark, output_folder(spark, None, prefix))


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_columns(frame: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet for compression and column pruning."""
    return store_parquet(
        frame, join_path(scratch_folder(frame.sparkSession, "columns"), "rows")
    )


def store_parquet(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    frame.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_report(spark: SparkSession, folder: str, lines: Iterable[str]) -> None:
    """Log a job's summary and write it to ``report.txt`` in its output folder."""
    text = "\n".join(lines)
    log.info("%s", text)
    write_text(spark, join_path(folder, "report.txt"), text + "\n")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_path_stats(spark: SparkSession, path: str) -> PathStats:
    """Return a path's recursive file count and size in bytes, and its own modification time."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return PathStats(summary.getFileCount(), summary.getLength(), modified_at)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _create_temp_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder that is deleted on exit. Its path must be newly generated by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _get_fs_and_path(spark: SparkSession, path: str):
    """Get the Hadoop ``FileSystem`` and ``Path`` from the JVM, as PySpark does not wrap them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
