"""Helpers for detecting query plan antipatterns that do not scale to large inputs."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

_ANTIPATTERNS = {
    "a join of all pairs": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a Python function per row": r"BatchEvalPython",
    "a window over the whole table": r"Arguments: SinglePartition.*\n\n\(\d+\) (Sort|Window)\n",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan, before Spark has collected runtime statistics."""
    with redirect_stdout(io.StringIO()) as output:
        df.select("*").explain("formatted")
    return output.getvalue()


def find_antipatterns(dfs: list[DataFrame]) -> set[str]:
    """Return the names of the antipatterns in the DataFrames' physical plans."""
    antipatterns = set()
    for df in dfs:
        plan = get_physical_plan(df)
        antipatterns |= {
            name for name, pattern in _ANTIPATTERNS.items() if re.search(pattern, plan)
        }
        num_broadcasts = plan.count("BroadcastExchange")
        if num_broadcasts and num_broadcasts > _count_hinted_broadcasts(df):
            antipatterns.add("a broadcast that rests on an estimated size")
    return antipatterns


def _count_hinted_broadcasts(df: DataFrame) -> int:
    df.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return get_physical_plan(df).count("BroadcastExchange")
    finally:
        df.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")
