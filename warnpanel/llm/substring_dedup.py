"""Exact substring deduplication using super-k-mer partitioning.

Identical windows share a minimiser, so partitioning super-k-mers by minimiser co-locates all
duplicates. This shuffles about three copies of the text instead of one copy per word in a window.
Buckets compare the actual words, so hash collisions cannot cause false removals.

A minimiser that is too frequent for one bucket (a hot key) is salted across several. Those buckets
count their windows locally, and their distinct windows are then aggregated globally by window.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warnpanel.functions.columns import evaluate_once
from warnpanel.llm.batches import iter_slices, split_words
from warnpanel.llm.rows import (
    WHITESPACE_CHARS,
    quoted_col,
    select_keyed_texts,
    row_key,
    join_results_by_key,
)
from warnpanel.llm.super_kmers import (
    COUNTED_SCHEMA,
    PACKED_SCHEMA,
    HotKeys,
    Packer,
    find_super_kmers,
)
from warnpanel.operators.joins import join_aggregate
from warnpanel.session import shuffles_released
from warnpanel.sources.storage import materialize, materialize_columns

_MAX_HOT_KEYS = 1 << 20
# Number and length of the text samples used to train the compression dictionary.
_EXAMPLES, _EXAMPLE_CHARS = 4096, 400


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    repeats within one text, and duplicates are detected on the original input. Remaining words keep
    their trailing whitespace. Adds ``removed_spans`` (see `find_repeated_spans`) and ``n_removed``,
    the number of words removed.

    Texts with nothing to remove are unchanged, including nulls and texts shorter than a window.
    Every row counts as an occurrence regardless of id, so identical rows are duplicates.
    """
    text = quoted_col(text_col)

    def build_outputs(matched_spans: Column) -> dict[str, Column]:
        spans = F.coalesce(matched_spans, F.array())
        tokens = F.regexp_extract_all(
            text, F.lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0
        )
        deduped_text = evaluate_once(
            tokens, lambda all_tokens: _concat_outside_spans(all_tokens, matched_spans)
        )
        zero = F.lit(0).cast("long")
        return {
            text_col: F.when(matched_spans.isNull(), text).otherwise(deduped_text),
            "removed_spans": spans,
            "n_removed": F.aggregate(
                spans, zero, lambda acc, span: acc + span["end"] - span["start"]
            ),
        }

    spans = find_repeated_spans(
        select_keyed_texts(docs, id_col, text_col), window, bucket_rows
    )
    return join_results_by_key(
        docs, row_key(id_col, text), spans, build_outputs, item_bytes=32
    )


def find_repeated_spans(texts: DataFrame, window: int, bucket_rows: int) -> DataFrame:
    """Return the word ``spans`` covered by repeated windows, for each ``key`` that has any.

    Spans are sorted, disjoint, half-open ranges ``[start, end)`` of zero-based word positions.
    ``bucket_rows`` roughly limits the super-k-mers per bucket and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    samples = (
        texts.dropna().select(F.left("text", F.lit(_EXAMPLE_CHARS))).take(_EXAMPLES)
    )
    packer = Packer.tuned_on(window, [row[0].encode() for row in samples])
    hot_keys = _find_hot_keys(texts, window, bucket_rows)

    def pack_batches(batches):
        for batch in batches:
            yield from (
                packer.pack(batch[row_slice], hot_keys)
                for row_slice in iter_slices(batch["text"])
            )

    # This is by far the largest shuffle, and must be released before joining texts to their spans.
    with shuffles_released(texts.sparkSession):
        counted_df = materialize_columns(
            texts.mapInArrow(pack_batches, PACKED_SCHEMA)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: map(packer.count, batches), COUNTED_SCHEMA)
        )
    unresolved_df = counted_df.filter(F.col("window").isNotNull())
    duplicate_windows = (
        unresolved_df.groupBy("window")
        .count()
        .filter(F.col("count") > 1)
        .select("window")
    )
    confirmed_df = counted_df.filter(F.col("window").isNull())
    return _merge_spans(
        confirmed_df.unionByName(
            join_aggregate(unresolved_df, duplicate_windows, ["window"])
        )
    )


def _find_hot_keys(texts: DataFrame, window: int, bucket_rows: int) -> HotKeys:
    """Count super-k-mers by minimiser and collect the hot keys to the driver.

    Each must exceed ``1 / _MAX_HOT_KEYS`` of the total, so fewer than `_MAX_HOT_KEYS` are collected.
    """

    def count_minimisers(batches):
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                super_kmers = find_super_kmers(
                    *split_words(batch["text"][row_slice]), window
                )
                counts = np.unique(super_kmers.minimiser, return_counts=True)
                yield pa.record_batch(list(counts), names=["minimiser", "rows"])

    frequent_minimisers = materialize(
        texts.select("text")
        .mapInArrow(count_minimisers, "minimiser long, rows long")
        .groupBy("minimiser")
        .agg(F.sum("rows").alias("rows"))
        .filter(F.col("rows") > bucket_rows)
    )
    total_rows = frequent_minimisers.agg(F.sum("rows")).first()[0] or 0
    hot_keys = (
        frequent_minimisers.filter(F.col("rows") > total_rows / _MAX_HOT_KEYS)
        .select("minimiser", F.ceil(F.col("rows") / bucket_rows).alias("buckets"))
        .toArrow()
        .sort_by("minimiser")
    )
    return HotKeys(hot_keys["minimiser"].to_numpy(), hot_keys["buckets"].to_numpy())


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("key").orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _concat_outside_spans(tokens: Column, spans: Column) -> Column:
    gap_starts = F.array_prepend(spans["end"], 0)
    gap_ends = F.array_append(spans["start"], F.size(tokens))
    gaps = F.zip_with(
        gap_starts, gap_ends, lambda start, end: F.slice(tokens, start + 1, end - start)
    )
    return F.array_join(F.flatten(gaps), "")
