"""Frame pairs written to a folder read back to the frames' values."""

from __future__ import annotations

import json
import os
import tempfile

from vistagrid.plans import segments


def test_export_round_trip(spark, small_dir):
    root = tempfile.mkdtemp(prefix="pairs-")
    written = segments.export_frame_pairs(spark, small_dir, root=root).collect()
    frames = {r["id"]: r for r in segments.ingest_segment_frames(spark, small_dir).collect()}
    assert len(written) == 2 * len(frames)
    for w in written:
        with open(w["path"], "rb") as fh:
            data = fh.read()
        assert len(data) == w["bytes"]
        f = frames[w["id"]]
        assert w["path"].startswith(os.path.join(root, f["shard"]) + "/")
        if w["kind"] == "jpg":
            assert data == bytes(f["image"])
        else:
            doc = json.loads(data)
            assert doc["lat"] == f["lat"] and doc["lon"] == f["lon"]
            assert doc["pose"] == [list(r) for r in f["pose"]]
            assert doc["intrinsics"] == [list(r) for r in f["intrinsics"]]
            assert doc["geohash"] == f["geohash"] and doc["id"] == f["id"]


def test_partitioned_rerun_keeps_rows(spark, small_dir):
    from vistagrid.plans import files
    out = tempfile.mkdtemp(prefix="parts-")
    first = files.write_partitioned_frames(spark, small_dir, output_dir=out).count()
    again = files.write_partitioned_frames(spark, small_dir, output_dir=out)
    assert again.count() == first
    assert dict(again.dtypes)["geo_part"] == "string"


def test_exported_tree_reads_back(spark, small_dir):
    from pyspark.sql import functions as F

    from vistagrid.sources.frame_tree import read_frame_pairs
    root = tempfile.mkdtemp(prefix="tree-")
    segments.export_frame_pairs(spark, small_dir, root=root).count()
    cols = ["id", "lat", "lon", "geohash", "shard", "pose", "intrinsics", "image"]
    back = read_frame_pairs(spark, root).select(*cols)
    want = segments.ingest_segment_frames(spark, small_dir).select(*cols)

    def rows(df):
        return sorted((r["id"], repr(r)) for r in df.collect())

    assert rows(back) == rows(want)
    one = want.select("shard").first()["shard"]
    assert read_frame_pairs(spark, root, shard=one).count() == want.filter(
        F.col("shard") == one).count()


def test_a_tree_of_many_folders_is_read_in_few_tasks(spark, tmp_path):
    from vistagrid.sources.frame_tree import list_tree
    for i in range(150):
        (tmp_path / f"s{i}").mkdir()
        (tmp_path / f"s{i}" / "a.json").write_text(f"body {i}")
        (tmp_path / f"s{i}" / "a.jpg").write_bytes(bytes([i]))
    (tmp_path / "_written").mkdir()
    (tmp_path / "_written" / "b.json").write_text("not a frame")
    sidecars, images = list_tree(spark, str(tmp_path))
    assert sorted(r["body"] for r in sidecars.collect()) == sorted(f"body {i}" for i in range(150))
    assert {(bytes(r["content"]), r["length"]) for r in images.collect()} == {(bytes([i]), 1) for i in range(150)}
    assert images.rdd.getNumPartitions() <= 3 * spark.sparkContext.defaultParallelism


def test_matrices_hold_every_vector_of_a_shard_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    from vistagrid.session import cut_lineage
    from vistagrid.sources.embedding_files import read_embedding_matrices, write_embedding_matrices
    root = tempfile.mkdtemp(prefix="matrices-")
    vectors = cut_lineage(spark.range(0, 4000, 1, 8).select(
        F.col("id").cast("string").alias("id"), F.concat(F.lit("s"), F.col("id") % 3).alias("shard"),
        F.array_repeat(F.col("id").cast("float"), 4).alias("embedding")))
    # Plans a few rows as Spark plans many, which it joins and reads anew when it knows their size.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "10KB"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert write_embedding_matrices(vectors, root, dim=4) == 3
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    back = read_embedding_matrices(spark, root).collect()
    assert sorted((r["id"], r["shard"], r["embedding"]) for r in back) == sorted(
        (str(i), f"s{i % 3}", [float(i)] * 4) for i in range(4000))
