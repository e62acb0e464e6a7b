"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.llm.batches import use_small_batches
from warnpanel.llm.jobs import pack_for_training, read_corpus_table
from warnpanel.llm.language_id import filter_known_languages, fit_language_profiles
from warnpanel.llm.line_dedup import drop_common_lines
from warnpanel.llm.minhash_dedup import SimilarityConfig, drop_near_duplicates
from warnpanel.llm.rows import WHITESPACE_CHARS, quoted_col
from warnpanel.llm.substring_dedup import remove_repeated_passages
from warnpanel.session import start_session
from warnpanel.sources.storage import join_path, scratch_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not match any of the languages labelled in the corpus.

    Documents whose text is null or has no letters are dropped. A document does not need its own
    ``lang`` label to be kept.
    """
    use_small_batches(spark)
    return filter_known_languages(docs, fit_language_profiles(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of 10 or more characters, keeping each in its lowest ``doc_id``.

    Documents that lose all their words are dropped; those that had none to begin with are kept.
    Rows that share an ID count as one document.
    """
    return _apply_cleaned_text(
        docs, drop_common_lines(_wrap_metadata(docs)), F.col("n_dropped")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest ID in each cluster.

    Documents are clustered on five-word shingles with an 80% similarity threshold. Documents
    without words never match. Rows with the same ID and text are deduplicated.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of any repeated passage of 50 or more words.

    Documents that lose all their words are dropped; those that had none to begin with are kept.
    """
    use_small_batches(spark)
    return _apply_cleaned_text(
        docs,
        remove_repeated_passages(_wrap_metadata(docs), window=50),
        F.col("n_removed"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into segments packed into 2,048-token sequences.

    A row without text produces a single end token.
    """
    use_small_batches(spark)
    return pack_for_training(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("minhash_dedup", dedup_near_copies),
    ("substring_dedup", dedup_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage's output is written as Parquet to a new subdirectory named after the stage, then
    read back by the next stage. Without ``output_dir``, the outputs are temporary and last only
    for the lifetime of the application.
    """
    base_dir = output_dir or scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(join_path(base_dir, name))
        docs = spark.read.schema(result_df.schema).parquet(join_path(base_dir, name))
    return docs


def _wrap_metadata(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a struct of every column except ``text``.

    Nesting the original columns prevents columns added downstream from overwriting them.
    """
    metadata_cols = [quoted_col(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*metadata_cols).alias("others"))


def _apply_cleaned_text(
    docs: DataFrame, cleaned_df: DataFrame, removed_count: Column
) -> DataFrame:
    """Restore the columns of ``docs`` with cleaned text, dropping documents that lost all words."""
    updated_cols = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned_df.filter(
        (removed_count == 0) | F.col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    ).select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", metavar="DATA_DIR", help="the folder with documents.parquet"
    )
    parser.add_argument(
        "output_dir", metavar="OUTPUT_DIR", help="gets a new folder for each stage"
    )
    folders = vars(parser.parse_args())
    run(start_session("corpus pipeline"), **folders)
