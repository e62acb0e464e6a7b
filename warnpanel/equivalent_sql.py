"""DuckDB reference queries that define job results independently of the Spark code.

Each query is stored in ``<job name>.sql`` next to the job's module and builds on the common table
expressions in ``typed_inputs.sql``. Fitted models and estimates have no reference query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

# Substituted for ``$number`` in the shared CTEs. Matches a numeric string.
_NUMBER_PATTERN = (
    r"'(?i) *([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan) *'"
)
# Substituted for ``$year``. Matches any four digits except 0000.
_YEAR_PATTERN = r"([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])"


def equivalent_sql(job: Callable) -> str | None:
    """Return the job's query over views named after the input tables, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    input_ctes = (
        Path(__file__).with_name("typed_inputs.sql").read_text(encoding="utf-8")
    )
    query = sql_path.read_text(encoding="utf-8")
    input_ctes = input_ctes.replace("$number", _NUMBER_PATTERN).replace(
        "$year", _YEAR_PATTERN
    )
    return f"{input_ctes}SELECT * FROM (\n{query})"
