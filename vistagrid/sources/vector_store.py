"""The current-vector table: one embedding per frame id, stored per shard prefix.

Rows are partitioned by ``geo_part`` (the first characters of the shard).
A merge reads the stored rows of the partitions that the new rows belong to or
that hold their ids so far, keeps the newest row per id across both, and
replaces only those partitions, so other shards keep their stored vectors and
an empty batch writes nothing. The table is versioned
(:mod:`vistagrid.sources.versions`): a merge that stops half-way changes
nothing, and readers never see one half-done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vistagrid.operators.vectors import VECTOR_COLUMNS, upsert_frame_vectors
from vistagrid.session import cut_lineage
from vistagrid.sources import frames_store
from vistagrid.sources.versions import Change, commit, in_parts, read_version

TABLE = "vectors"
STORE_DDL = ("id string, shard string, embedding array<float>, encoder string, "
             "extracted_at timestamp, geo_part string")


def read_store(spark: SparkSession, path: str, keep_part: bool = False) -> DataFrame:
    """Stored vectors; none if nothing was stored yet."""
    df = read_version(spark, path, TABLE, STORE_DDL).drop("write")
    return df if keep_part else df.drop("geo_part")


def by_part(rows: DataFrame) -> DataFrame:
    """Rows laid out for writing: few folders per task, a crowded shard over several tasks."""
    return rows.repartitionByRange("geo_part", "shard", "id").sortWithinPartitions("geo_part", "shard", "id")


def _change_store(spark: SparkSession, new: DataFrame, path: str, part_length: int, merge) -> bool:
    """Store ``merge(new, stored)`` for the partitions that ``new`` or its ids' stored rows belong to."""
    new = frames_store.with_geo_part(new, part_length)
    held = read_store(spark, path, keep_part=True)
    moved = held.select("id", "geo_part").join(new.select("id"), "id", "left_semi").select("geo_part")
    # geo_part has at most 32 ** part_length values, so the touched ones are
    # listed as a literal filter and only those partitions are read.
    touched = [r[0] for r in new.select("geo_part").union(moved).distinct().collect()]
    if not touched:
        return False
    merged = merge(new.drop("geo_part"), held.filter(in_parts("geo_part", touched)).drop("geo_part"))
    commit(spark, path, Change(TABLE, by_part(frames_store.with_geo_part(merged, part_length)), "geo_part", touched))
    return True


def merge_into_store(spark: SparkSession, rows: DataFrame, path: str,
                     part_length: int = frames_store.DEFAULT_PART_LENGTH) -> bool:
    """Merge extraction rows into the stored table by id; False when there was nothing to merge.

    The newest extraction wins (latest ``extracted_at``, then the greater
    encoder), so replaying a row or merging an older one changes nothing.
    """
    new = cut_lineage(upsert_frame_vectors(rows.select(*VECTOR_COLUMNS)))
    return _change_store(spark, new, path, part_length,
                         lambda new, stored: upsert_frame_vectors(new.unionByName(stored)))


def replace_in_store(spark: SparkSession, rows: DataFrame, path: str,
                     part_length: int = frames_store.DEFAULT_PART_LENGTH) -> bool:
    """Store rows, one per id, in place of those ids' stored rows, whatever their age; False without rows."""
    return _change_store(spark, rows.select(*VECTOR_COLUMNS), path, part_length,
                         lambda new, stored: new.unionByName(stored.join(new.select("id"), "id", "left_anti")))
