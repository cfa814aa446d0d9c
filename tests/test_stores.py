"""Stored tables: merges keep untouched shards, reruns replace instead of appending."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from vistagrid.plans import segments
from vistagrid.sources import vector_store
from vistagrid.sources.tables import read_table


def test_merge_keeps_other_shards_and_ignores_older_rows(spark, small_dir):
    rows = read_table(spark, small_dir, "frame_vectors")
    first = rows.filter(F.substring("shard", 1, 1) < "9")
    second = rows.filter(F.substring("shard", 1, 1) >= "9")
    path = tempfile.mkdtemp(prefix="vectors-") + "/store"
    vector_store.merge_into_store(spark, first, path)
    vector_store.merge_into_store(spark, second, path)
    stored = vector_store.read_store(spark, path)
    whole_path = tempfile.mkdtemp(prefix="vectors-") + "/store"
    vector_store.merge_into_store(spark, rows, whole_path)
    whole = vector_store.read_store(spark, whole_path)
    assert stored.count() == whole.count() == rows.select("id").distinct().count()
    assert stored.exceptAll(whole).count() == 0
    older = rows.withColumn("extracted_at", F.col("extracted_at") - F.expr("INTERVAL 400 DAYS"))
    vector_store.merge_into_store(spark, older.limit(20), path)
    assert vector_store.read_store(spark, path).exceptAll(whole).count() == 0
    assert vector_store.merge_into_store(spark, rows.limit(0), path) is False


def test_ingest_rerun_replaces(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    n1 = segments.ingest_segment_frames(spark, small_dir, output_dir=out).count()
    n2 = segments.ingest_segment_frames(spark, small_dir, output_dir=out).count()
    assert n1 == n2 > 0
