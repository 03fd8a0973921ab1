"""Turning raw documents into sharded training data, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns documents; its result is
written before the next stage reads it. All stages but the last return the
columns of ``docs`` unchanged. Documents are addressed by doc_id; repeated rows
share its fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm import decontamination, jobs, mixing, near_duplicates, quality, sharding
from paysentry.session import new_work_dir, table_path

SHARDS = 16


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those without a doc_id or text go."""
    kept = quality.quality_verdicts(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id, once."""
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    leaks = decontamination.find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the source mix takes it, which may be never."""
    copies = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    # The document travels as one value, so that none of its columns can clash.
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("document")).join(copies.where("copies > 0"), "doc_id")
    return whole.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def assign_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with the shard it belongs to, in place of any column of that name."""
    return docs.withColumn("shard", sharding.place(F.col("doc_id"), sharding.shard_tree(SHARDS)))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", assign_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.documents(spark, tables_dir)
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
