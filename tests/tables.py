"""Helpers for writing small Parquet input tables in tests."""

import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from warnpanel.schema import TABLE_COLUMNS

_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_INDICATOR_TYPES = {"indicator_rows": pa.string(), "training_rows": pa.float64()}
_NOON = datetime.datetime(2024, 6, 1, 12)
_DEFAULTS = {
    "economy_id": 1,
    "area_id": 1,
    "received_at": _NOON,
    "scored_at": _NOON,
    "published_at": _NOON,
}


def month(offset: int) -> datetime.date:
    """Return the first day of the month `offset` months after January 2020."""
    return datetime.date(2020 + offset // 12, offset % 12 + 1, 1)


class Tables:
    """A test data directory. Each `add` call appends one file to a table, like a feed delivery."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.dir = str(folder)
        self._rows_added = 0

    def add(self, name: str, rows: list[dict], indicators=None) -> None:
        """Append rows to a table as a new Parquet file.

        Omitted row IDs auto-increment, other IDs and timestamps fall back to `_DEFAULTS`,
        and any remaining missing values are null.
        """
        column_defs = (column.split() for column in TABLE_COLUMNS[name].split(","))
        column_types = {column: _TYPES[sql_type] for column, sql_type in column_defs}
        if indicators is None:
            indicators = [
                column for row in rows for column in row if column not in column_types
            ]
        if name in _INDICATOR_TYPES:
            column_types |= dict.fromkeys(indicators, _INDICATOR_TYPES[name])
        id_col = next(iter(column_types))
        rows = [
            {id_col: row_id} | _DEFAULTS | row
            for row_id, row in enumerate(rows, start=self._rows_added + 1)
        ]
        self._rows_added += len(rows)
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, pa.schema(column_types)), part_path)
