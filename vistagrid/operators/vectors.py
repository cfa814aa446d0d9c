"""Operators over extracted embeddings: current vector per frame, quality, scaling.

Extraction results arrive as (id, shard, embedding, encoder, extracted_at).
A frame may be extracted several times; the newest extraction is current.
All work is hash aggregation on the id and higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistagrid.functions import vectors as V

DEFAULT_DIM = 64
UNIT_TOLERANCE = 1e-3
VECTOR_COLUMNS = ("id", "shard", "embedding", "encoder", "extracted_at")


def upsert_frame_vectors(vectors: DataFrame) -> DataFrame:
    """One current row per id: latest extracted_at, ties to the greater encoder.

    Rows equal in (id, encoder, extracted_at) are copies, so the winner is
    unique. ``max`` is a partial aggregate: duplicates collapse map-side
    before the shuffle on id, and the rows stay distributed by id for later joins.
    """
    rec = F.struct("extracted_at", "encoder", "shard", "embedding")
    return vectors.groupBy("id").agg(F.max(rec).alias("r")).select(
        "id", *[F.col(f"r.{c}").alias(c) for c in VECTOR_COLUMNS if c != "id"])


def quality_status(dim: int = DEFAULT_DIM) -> F.Column:
    emb = F.col("embedding")
    non_finite = F.exists(emb, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    zero = F.forall(emb, lambda x: x == F.lit(0.0))
    return (
        F.when(emb.isNull(), F.lit("null"))
        .when(F.size(emb) != dim, F.lit("wrong_dim"))
        .when(non_finite, F.lit("non_finite"))
        .when(zero, F.lit("zero"))
        .when(F.abs(F.col("norm") - F.lit(1.0)) > UNIT_TOLERANCE, F.lit("not_unit"))
        .otherwise(F.lit("ok"))
    )


def with_quality(vectors: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Add ``norm`` (double, null for null or wrong-length vectors) and ``status``."""
    emb = F.col("embedding")
    staged = vectors.withColumn(
        "norm", F.when(emb.isNotNull() & (F.size(emb) == dim), V.l2_norm(emb)))
    return staged.withColumn("status", quality_status(dim))


def vector_quality_check(vectors: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Status and norm per distinct (id, encoder, extracted_at)."""
    distinct = vectors.dropDuplicates(["id", "encoder", "extracted_at"])
    return with_quality(distinct, dim).select("id", "encoder", "extracted_at", "status", "norm")


def usable_vectors(vectors: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Current vectors whose embedding passes the quality check, taken as stored."""
    return with_quality(upsert_frame_vectors(vectors), dim).filter(
        F.col("status") == "ok").select("id", "shard", "embedding")


def l2_normalize(df: DataFrame, col: str = "embedding") -> DataFrame:
    """Scale a vector column to unit length (double arithmetic, float result)."""
    staged = df.withColumn("_norm", V.l2_norm(col))
    return staged.withColumn(col, V.scale_to_unit(col, F.col("_norm"))).drop("_norm")


def l2_normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Each current, non-null embedding scaled to unit length."""
    current = upsert_frame_vectors(vectors).filter(F.col("embedding").isNotNull())
    return l2_normalize(current).select("id", "shard", "embedding")


def reextraction_drift(vectors: DataFrame, old_encoder: str = "enc-2026.01",
                       new_encoder: str = "enc-2026.04", dim: int = DEFAULT_DIM) -> DataFrame:
    """Per shard: how far a newer encoder moved the embeddings of frames extracted by both."""
    latest = vectors.filter(F.col("encoder").isin(old_encoder, new_encoder)).groupBy(
        "id", "encoder").agg(F.max_by(F.struct("shard", "embedding"), "extracted_at").alias("r"))
    rows = with_quality(latest.select("id", "encoder", "r.shard", "r.embedding"), dim).filter(
        F.col("status") == "ok")
    old = rows.filter(F.col("encoder") == old_encoder).select(
        "id", F.col("embedding").alias("e_old"), F.col("norm").alias("n_old"))
    new = rows.filter(F.col("encoder") == new_encoder).select(
        "id", "shard", F.col("embedding").alias("e_new"), F.col("norm").alias("n_new"))
    both = new.join(old, "id").withColumn(
        "cosine", V.dot("e_new", "e_old") / (F.col("n_new") * F.col("n_old")))
    return both.groupBy("shard").agg(
        F.count("*").alias("pairs"), F.avg("cosine").alias("mean_cosine"),
        F.min("cosine").alias("min_cosine"))
