"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm import decontamination, lexical_search, mixing, near_duplicates, packing, pii, quality, repeated_text, secrets, sharding, token_files
from paysentry.session import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in every document once passages of 35 words that occur more than once are removed."""
    return repeated_text.remove_repeated_passages(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix by source weights takes."""
    return mixing.mix_sources(documents(spark, tables_dir))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of benchmark items in the documents."""
    return decontamination.find_benchmark_passages(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by its terms."""
    return lexical_search.rank_documents(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.find_secrets(documents(spark, tables_dir))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes left in every document once strings of 100 bytes that occur earlier are removed."""
    return repeated_text.remove_repeated_strings(documents(spark, tables_dir))


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the token ids of every document lie in training sequences, with a checksum of each piece."""
    pieces = packing.pack_documents(documents(spark, tables_dir), _tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token ids with the tokenizer in ``TOKENIZER_DIR`` and summarise the files."""
    return token_files.encode_corpus(documents(spark, tables_dir), _tokenizer_file())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_verdicts(documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, for 16 shards and for one more."""
    return sharding.assign_shards(documents(spark, tables_dir))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 2-word shingles have a similarity of 0.8 or more."""
    return near_duplicates.near_duplicate_groups(documents(spark, tables_dir), shingle_words=2)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_personal_data(documents(spark, tables_dir))
