"""Removing the lines that many documents share, in built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.functions.columns import evaluate_once
from warnpanel.llm.rows import (
    ascii_lower,
    quoted_col,
    row_key,
    text_or_empty,
    join_results_by_key,
)
from warnpanel.operators.joins import join_aggregate
from warnpanel.sources.storage import materialize_columns

# Two 64-bit halves: one alone would collide among the lines of a large corpus.
_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    *,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rewrite each text without its common lines, and add ``n_lines`` and ``n_dropped``.

    Lines end at a line feed and compare without outer ASCII white space and the case of A to Z. A
    line is common if it then has ``min_chars`` code points and is in ``min_documents`` documents.
    With ``keep_first``, the smallest id that holds it keeps it, however often it has it.

    A null or empty text is one empty line, and a text that loses nothing stays as it is, null
    included. Rows that share an id, or have none, count as one document; each gets its own result.

    Only hashes and positions are shuffled to find the common lines.
    """
    key = row_key(id_col, quoted_col(text_col))
    lines = F.split(text_or_empty(text_col), "\n")
    hashed = materialize_columns(
        docs.select(key.alias("key"), lines.alias("lines"))
        .select("key", F.posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(" \t\n\v\f\r")))
        .filter(F.length("line") >= min_chars)
        .withColumn("line", ascii_lower(F.col("line")))
        .select("key", "position", F.xxhash64("line"), F.xxhash64(F.lit(1), "line"))
        .toDF("key", "position", *_HASH_COLUMNS)
    )
    common = (
        hashed.select(*_HASH_COLUMNS, "key.id")
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .agg(F.count("*").alias("documents"), F.min("id").alias("first_id"))
        .filter(F.col("documents") >= min_documents)
    )
    dropped = join_aggregate(hashed, common, _HASH_COLUMNS)
    if keep_first:
        dropped = dropped.filter(F.col("key.id") != F.col("first_id"))

    def outputs(positions: Column) -> dict[str, Column]:
        rewritten = evaluate_once(
            lines, lambda all_lines: _concat_remaining_lines(all_lines, positions)
        )
        return {
            text_col: F.when(positions.isNull(), quoted_col(text_col)).otherwise(
                rewritten
            ),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.zeroifnull(F.array_size(positions)).cast("long"),
        }

    positions = dropped.groupBy("key").agg(F.collect_set("position"))
    return join_results_by_key(docs, key, positions, outputs, item_bytes=4)


def _concat_remaining_lines(lines: Column, positions: Column) -> Column:
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    return F.array_join(F.transform(kept, lambda position: lines[position]), "\n")
