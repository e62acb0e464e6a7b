"""Jobs that run each operator on a full table in a data directory, using production settings.

The jobs return digests instead of texts and token ids, so that runs are cheap to compare. Call the
operators directly for their full output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.llm.bpe import ByteBpe, encode_and_decode
from warnpanel.llm.embedding_dedup import near_duplicate_vectors
from warnpanel.llm.html_extraction import extract_main_text
from warnpanel.llm.language_id import identify_languages, fit_language_profiles
from warnpanel.llm.line_dedup import drop_common_lines
from warnpanel.llm.minhash_dedup import SimilarityConfig, near_duplicate_classes
from warnpanel.llm.packing import pack_documents
from warnpanel.llm.rows import text_or_empty, words
from warnpanel.llm.sharding import assign_shards, shard_for_key
from warnpanel.llm.substring_dedup import remove_repeated_passages
from warnpanel.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, and also compute its shard for ``shards + 1``."""
    text = text_or_empty("text")
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(doc_sizes, shards, tie_cols=["text_crc32", "size"])
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", shards + 1))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a 0.85 similarity threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_classes(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return word counts and a digest per document."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_removed", words(text_or_empty("text")).alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        _sha256(F.array_join("kept", " ")).alias("kept_sha256"),
    )


def texts_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in an earlier document and return line counts and a digest per document."""
    deduplicated = drop_common_lines(
        read_corpus_table(spark, data_dir, "documents"), 2, min_chars=10
    )
    digest = _sha256(text_or_empty("text")).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning token counts and digests."""
    bpe = ByteBpe.from_file(resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), bpe
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each chunk."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_for_training(docs, tokenizer_dir).drop("token_bytes")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack_documents` with the production vocabulary and add a checksum to each chunk."""
    vocab_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    checksum = F.crc32("token_bytes").alias("ids_crc32")
    return pack_documents(docs, vocab_path, end_id=1, capacity=2048).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_bytes",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the ids for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and cluster near-duplicate embeddings within each label at 0.93 cosine similarity."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.93, "label"
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
