"""Load downloaded indicator and label CSV files into the raw input tables."""

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.columns import quoted
from warnpanel.session import run_concurrently
from warnpanel.sources.csv_files import read_text_csv
from warnpanel.sources.storage import join_path, store_parquet
from warnpanel.sources.tables import declared_schema, table_path


def import_csv_files(
    spark: SparkSession, indicator_csv: str, label_csv: str, data_dir: str
) -> int:
    """Overwrite ``indicator_rows`` and ``recession_flags`` in ``data_dir`` from CSV files.

    Each source is a file, or a folder of files with identical headers. A row holds the month
    followed by the indicators or the flag; the month and flag columns may have any name. All of
    these values are kept as strings.

    The IDs and ``received_at`` come from CSV columns or ``name=value`` partition folders with those
    names. If absent, row IDs are generated, the economy and area IDs default to 1, and
    ``received_at`` is the file modification time. Rows where any of these fails to parse, such as
    the continuation of a multiline note, are quarantined in ``unreadable_lines/``. Returns the
    number of quarantined rows.
    """

    def load_table(path: str, table_name: str) -> int:
        raw_df = read_text_csv(spark, path)
        metadata_cols = _parse_metadata_columns(raw_df, table_name)
        not_null_checks = (
            metadata_cols[name].isNotNull()
            for name in metadata_cols
            if name in raw_df.columns
        )
        is_valid = reduce(and_, not_null_checks, F.lit(True))
        valid_df = raw_df.select(
            *_table_projection(raw_df, table_name, metadata_cols)
        ).dropna(subset=list(metadata_cols))
        store_parquet(valid_df, table_path(data_dir, table_name))
        quarantine_path = join_path(data_dir, "unreadable_lines", table_name)
        return store_parquet(raw_df.filter(~is_valid), quarantine_path).count()

    sources = {"indicator_rows": indicator_csv, "recession_flags": label_csv}
    return sum(
        run_concurrently(
            spark, *(partial(load_table, path, name) for name, path in sources.items())
        )
    )


def _parse_metadata_columns(raw_df: DataFrame, table_name: str) -> dict[str, Column]:
    """Return the ID and ``received_at`` expressions by name; malformed values become null."""
    schema = declared_schema(table_name)
    defaults = {
        schema.names[0]: F.monotonically_increasing_id(),
        "economy_id": F.lit(1),
        "area_id": F.lit(1),
        "received_at": F.col("_metadata.file_modification_time"),
    }
    return {
        name: (F.col(name) if name in raw_df.columns else default).try_cast(
            schema[name].dataType
        )
        for name, default in defaults.items()
    }


def _table_projection(
    raw_df: DataFrame, table_name: str, metadata_cols: dict[str, Column]
) -> list[Column | str]:
    data_cols = [quoted(name) for name in raw_df.columns if name not in metadata_cols]
    required_cols = declared_schema(table_name).names[len(metadata_cols) :]
    if len(data_cols) < len(required_cols):
        raise ValueError(
            f"The files for {table_name} need a field for each of {', '.join(required_cols)}."
        )
    exprs = metadata_cols | {
        name: F.col(source_col) for source_col, name in zip(data_cols, required_cols)
    }
    return [
        *(expr.alias(name) for name, expr in exprs.items()),
        *data_cols[len(required_cols) :],
    ]
