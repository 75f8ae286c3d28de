"""Prepare the documents of a folder for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on what the one before it
kept. ``run`` writes every stage's result to the shared folder and reads it
back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontaminate, near_dup, packing, personal_data, quality_rules
from tallyspark.llm.tables import with_row_key, written


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    trusted = quality_rules.trusted_documents(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_rules.accepted(docs, quality_rules.target_weights(docs, trusted))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_dup.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed, key = with_row_key(docs)
    found = decontaminate.contaminated(keyed.select(F.col(key).alias("doc_id"), "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return keyed.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data and count the characters anew."""
    return personal_data.without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences."""
    return packing.packed(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir))
    return docs
