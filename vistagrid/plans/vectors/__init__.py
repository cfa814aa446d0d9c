"""Jobs over extracted embeddings (the ``frame_vectors`` table).

A frame can be extracted several times; the current vector of an id is its
newest extraction. Quality is judged separately, so bad vectors stay visible
in the current table but are kept out of every index and search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistagrid.operators import graph, knn
from vistagrid.operators import vectors as VO
from vistagrid.plans.files import file_frames
from vistagrid.session import cut_lineage
from vistagrid.sources import embedding_files, frames_store, vector_store
from vistagrid.sources.tables import read_table

# Squared L2 distance at or below which two vectors of a shard are near-duplicates.
NEAR_DUPLICATE_EPS = 0.001


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "frame_vectors")


def current_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per id, computed without storing it."""
    return VO.upsert_frame_vectors(_vectors(spark, tables_dir))


def usable_vectors(spark: SparkSession, tables_dir: str, dim: int = VO.DEFAULT_DIM) -> DataFrame:
    """Current vectors whose embedding is 'ok', as stored (id, shard, embedding)."""
    return VO.usable_vectors(_vectors(spark, tables_dir), dim)


def upsert_frame_vectors(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Merge all extractions into the stored current-vector table and read it back."""
    out = output_dir or frames_store.job_output(spark, "current_vectors")
    vector_store.merge_into_store(spark, _vectors(spark, tables_dir), out)
    return vector_store.read_store(spark, out)


def vector_quality_check(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         dim: int = VO.DEFAULT_DIM) -> DataFrame:
    """Status and norm of every distinct extraction; bad ones also go to a quarantine table."""
    out = output_dir or frames_store.job_output(spark, "vector_quality")
    return frames_store.store_with_quarantine(
        VO.vector_quality_check(_vectors(spark, tables_dir), dim), out)


def export_embedding_matrices(spark: SparkSession, tables_dir: str,
                              root: str | None = None) -> DataFrame:
    """Write each shard's usable vectors as a matrix file with an id list, and read them back."""
    out = root or frames_store.job_output(spark, "embedding_matrices")
    embedding_files.write_embedding_matrices(cut_lineage(usable_vectors(spark, tables_dir)), out)
    return embedding_files.read_embedding_matrices(spark, out)


def l2_normalize_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current, non-null embedding scaled to unit length."""
    return VO.l2_normalize_vectors(_vectors(spark, tables_dir))


def reextraction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard: cosine between old- and new-encoder vectors of frames extracted by both."""
    return VO.reextraction_drift(_vectors(spark, tables_dir))


def frames_without_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame ids without a usable vector, and usable vectors whose frame is unknown."""
    frames = file_frames(spark, tables_dir).select("id").distinct()
    vecs = usable_vectors(spark, tables_dir).select("id")
    no_vector = frames.join(vecs, "id", "left_anti").select("id", F.lit("no_vector").alias("side"))
    no_frame = vecs.join(frames, "id", "left_anti").select("id", F.lit("no_frame").alias("side"))
    return no_vector.unionByName(no_frame)


def shard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames and usable vectors per shard, with a total row whose shard is null."""
    frames = file_frames(spark, tables_dir).groupBy("shard").agg(F.count("*").alias("frames"))
    vecs = usable_vectors(spark, tables_dir).groupBy("shard").agg(F.count("*").alias("vectors"))
    per_shard = frames.join(vecs, "shard", "full_outer").select(
        "shard", F.coalesce("frames", F.lit(0)).alias("frames"),
        F.coalesce("vectors", F.lit(0)).alias("vectors"))
    total = per_shard.agg(F.lit(None).cast("string").alias("shard"),
                          F.coalesce(F.sum("frames"), F.lit(0)).cast("long").alias("frames"),
                          F.coalesce(F.sum("vectors"), F.lit(0)).cast("long").alias("vectors"))
    return per_shard.select("shard", F.col("frames").cast("long"),
                            F.col("vectors").cast("long")).unionByName(total)


def shard_knn(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each usable vector, the k nearest usable vectors of its own shard."""
    return knn.shard_knn(usable_vectors(spark, tables_dir), k=k)


def global_knn(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each usable vector, the k nearest usable vectors of any shard."""
    return knn.global_knn(usable_vectors(spark, tables_dir), k=k)


def near_duplicate_frames(spark: SparkSession, tables_dir: str,
                          eps: float = NEAR_DUPLICATE_EPS) -> DataFrame:
    """Unordered pairs of ids of one shard whose vectors are within ``eps`` (squared L2)."""
    return knn.range_pairs(usable_vectors(spark, tables_dir), eps)


def near_duplicate_groups(spark: SparkSession, tables_dir: str,
                          eps: float = NEAR_DUPLICATE_EPS) -> DataFrame:
    """Clusters of near-duplicate frames: every id of a component of two or more ids,
    labelled by the component's smallest id, with the component size."""
    pairs = near_duplicate_frames(spark, tables_dir, eps)
    labels = graph.connected_components(pairs, "id_a", "id_b")
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("id"), F.col("label").alias("group_id"), "size")
