"""Upkeep of a stored collection: frames, vectors and search index in one folder.

The tables are versioned together (:mod:`vistagrid.sources.versions`), so a
job that changes several of them does so in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistagrid.operators import vectors as VO
from vistagrid.operators.files import FILE_FRAME_COLUMNS_DDL
from vistagrid.plans import files, vectors
from vistagrid.plans.files import BBOX
from vistagrid.plans.index import refresh_index, store_index
from vistagrid.session import cut_lineage
from vistagrid.sources import frames_store, vector_store
from vistagrid.sources.versions import Change, in_parts


def store_collection(spark: SparkSession, tables_dir: str, store_dir: str) -> None:
    """Ingest frame files, merge their vectors and build the index, all below ``store_dir``."""
    files.ingest_frame_files(spark, tables_dir, store_dir)
    vectors.upsert_frame_vectors(spark, tables_dir, store_dir)
    store_index(cut_lineage(_usable(vector_store.read_store(spark, store_dir))), store_dir)


def _usable(stored: DataFrame) -> DataFrame:
    return VO.with_quality(stored).filter("status = 'ok'").select("id", "shard", "embedding")


def _without(rows: DataFrame, ids: DataFrame, part: str = "geo_part") -> tuple[DataFrame, list[str]]:
    """Rows of the partitions that hold any of ``ids``, without those ids, and these partitions.

    There are at most 32 ** n partitions, for prefixes of n characters.
    """
    key = F.lower("id").alias("_id")
    touched = [r[0] for r in rows.select(key, part).join(ids, F.col("_id") == ids["id"], "left_semi")
               .select(part).distinct().collect()]
    held = rows.filter(in_parts(part, touched)).withColumn("_id", F.lower("id"))
    return held.join(ids.select(F.col("id").alias("_id")), "_id", "left_anti").drop("_id"), touched


def purge_frames(spark: SparkSession, store_dir: str, bbox: tuple = BBOX) -> DataFrame:
    """Remove every frame taken inside a box from the collection stored in ``store_dir``.

    ``bbox`` is (south, north, west, east), bounds inclusive. A frame is known
    by its id, in upper or lower case. With it go all its frame rows, also
    those outside the box, its vector and its place in the index. Shards that
    lose a vector get new cells. All three change in one step.

    Returns the removed ids in lower case with the number of ``frames`` and
    ``vectors`` removed. The files of earlier versions still hold the data
    until the owner of the storage deletes them; see
    :func:`vistagrid.sources.versions.unused_folders`.
    """
    frames = frames_store.read_frames(spark, store_dir, FILE_FRAME_COLUMNS_DDL, keep_part=True)
    stored = vector_store.read_store(spark, store_dir, keep_part=True)
    south, north, west, east = bbox
    inside = F.col("lat").between(south, north) & F.col("lon").between(west, east)
    purged = cut_lineage(frames.filter(inside).select(F.lower("id").alias("id")).distinct())
    counts = lambda rows, name: rows.groupBy(F.lower("id").alias("id")).agg(F.count("*").alias(name))
    removed = cut_lineage(purged.join(counts(frames, "frames"), "id").join(counts(stored, "vectors"), "id", "left")
                          .select("id", "frames", F.coalesce("vectors", F.lit(0)).cast("long").alias("vectors")))
    if removed.isEmpty():
        return removed
    kept_frames, frame_parts = _without(frames, purged)
    kept_vectors, vector_parts = _without(stored, purged)
    rest = stored.withColumn("_id", F.lower("id")).join(
        purged.select(F.col("id").alias("_id")), "_id", "left_anti")
    refresh_index(_usable(rest), store_dir, together=(
        Change(frames_store.TABLE, frames_store.laid_out(kept_frames), "geo_part", frame_parts),
        Change(vector_store.TABLE, vector_store.by_part(kept_vectors), "geo_part", vector_parts)))
    return removed


def purge_area(spark: SparkSession, tables_dir: str, store_dir: str | None = None, bbox: tuple = BBOX) -> DataFrame:
    """Remove every frame taken inside a protected area from all stores.

    ``store_dir`` is the folder of a stored collection. Without it, one is
    stored first from the frame files and vectors of ``tables_dir``.
    """
    if store_dir is None:
        store_dir = frames_store.job_output(spark, "collection")
        store_collection(spark, tables_dir, store_dir)
    return purge_frames(spark, store_dir, bbox)
