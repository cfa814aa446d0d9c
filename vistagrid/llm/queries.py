"""The corpus jobs over stored tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vistagrid.llm.contamination import find_contamination
from vistagrid.llm.languages import identify_languages, train_languages
from vistagrid.llm.licences import scan_licences
from vistagrid.llm.line_quality import score_line_quality, train_line_quality
from vistagrid.llm.mixing import mix_sources
from vistagrid.llm.near_duplicates import near_duplicates
from vistagrid.llm.near_vectors import near_vectors
from vistagrid.llm.repeated_text import remove_repeated_text
from vistagrid.llm.sharding import assign_to_shards


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> Column:
    """A fifth of all documents, by a checksum of their id, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return scan_licences(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = train_languages(docs.filter(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, and whether it stays."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without text that repeats in the corpus."""
    return remove_repeated_text(_table(spark, tables_dir, "documents")).drop("kept_text")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of near-duplicates of every embedding, and whether it stays."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix with weighted sources takes each document."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document."""
    return assign_to_shards(_table(spark, tables_dir, "documents")).select("doc_id", "shard")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark question, with the question."""
    return find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled ones that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = train_line_quality(docs, _table(spark, tables_dir, "labels").filter(~held_out()))
    return score_line_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
