"""Ready-made runs over the tables of one folder: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontaminate, licenses, line_quality, lm_score, near_dup, packing, pages, personal_data, quality_rules, vector_codes, vector_search


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets are at least 85 % alike."""
    return near_dup.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, threshold=0.85)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the fixed rules and its likeness to trusted documents."""
    docs = _table(spark, tables_dir, "documents")
    weights = quality_rules.target_weights(docs, quality_rules.trusted_documents(_table(spark, tables_dir, "labels")))
    return quality_rules.judged(docs, weights).select("row.doc_id", F.expr("* except (row)"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.license_scan(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontaminate.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 subword ids."""
    return packing.packed(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data(_table(spark, tables_dir, "documents"))


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by its lines, learned from the labelled documents."""
    return line_quality.line_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.page_texts(_table(spark, tables_dir, "pages"))


def language_model_document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under the attention model."""
    return lm_score.language_model_scores(_table(spark, tables_dir, "documents"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short codes of all embedding vectors."""
    return vector_codes.vector_codes(_table(spark, tables_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return vector_search.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
