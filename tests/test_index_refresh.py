"""A refreshed index equals a new one, and shards without changes keep their files."""

from __future__ import annotations

import pathlib

import numpy as np
from pyspark.sql import functions as F

from vistagrid.operators import index as IX
from vistagrid.operators import knn
from vistagrid.plans import index
from vistagrid.plans.vectors import usable_vectors


def cells(spark, path):
    centroids, members = index.read_index(spark, path)
    return (sorted((r["shard"], r["cell"], tuple(r["centroid"])) for r in centroids.collect()),
            sorted((r["shard"], r["cell"], r["id"], tuple(r["embedding"])) for r in members.collect()))


def files(path):
    return {f: f.stat().st_mtime_ns for f in pathlib.Path(path).glob("*/write=*/*.parquet") if "/shards/" not in str(f)}


def test_refreshed_index_equals_a_new_one(spark, small_dir, tmp_path):
    whole, refreshed = str(tmp_path / "whole"), str(tmp_path / "refreshed")
    vectors = usable_vectors(spark, small_dir)
    index.build_index(spark, small_dir, whole)
    # Earlier: some vectors lacked, one lay in another shard, and one shard has gone since.
    moved = F.when(F.xxhash64("id") % 40 == 0, "zzzzz").otherwise(F.col("shard"))
    earlier = vectors.filter(F.xxhash64("id") % 10 != 1).withColumn("shard", moved).repartition(7, "embedding")
    index.store_index(earlier, refreshed)
    before = files(refreshed)
    done = {r["shard"]: r for r in index.refresh_index(vectors, refreshed).collect()}
    assert done["zzzzz"]["action"] == "removed" and done["zzzzz"]["vectors_after"] == 0
    assert {r["action"] for r in done.values()} == {"added", "removed", "kept", "rebuilt"}
    assert cells(spark, refreshed) == cells(spark, whole)
    after = files(refreshed)
    assert before.items() <= after.items()
    again = index.refresh_index(vectors.unionByName(vectors).distinct(), refreshed)
    assert {r["action"] for r in again.collect()} == {"kept"} and files(refreshed) == after
    index.refresh_index(vectors.limit(0), refreshed)
    assert cells(spark, refreshed) == ([], [])


def test_centroids_are_the_means_of_their_vectors(spark, monkeypatch):
    monkeypatch.setattr(knn, "SPREAD_ROWS", 100)  # the large shard is cut into blocks
    rng = np.random.default_rng(3)
    points = np.round(rng.normal(size=(320, 3)), 2).astype(np.float32)
    shards = ["large"] * 300 + ["small"] * 20
    vectors = spark.createDataFrame([(f"{i:03d}", s, p.tolist()) for i, (s, p) in enumerate(zip(shards, points))],
                                    "id string, shard string, embedding array<float>")
    # Two centroids of a shard are equal: the lower cell gets the vectors.
    starts = {"large": points[[0, 1, 1, 2]].astype(float), "small": points[[300, 301]].astype(float)}
    centroids = spark.createDataFrame([(s, i, c.tolist()) for s, rows in starts.items() for i, c in enumerate(rows)],
                                      "shard string, cell int, centroid array<double>")
    found = {(r["shard"], r["cell"]): r["centroid"] for r in IX._means(vectors, centroids).collect()}
    want = {}
    for shard, rows in starts.items():
        own = points[[s == shard for s in shards]].astype(float)
        cells = ((own[:, None] - rows[None]) ** 2).sum(axis=2).argmin(axis=1)
        want |= {(shard, int(cell)): own[cells == cell].mean(axis=0) for cell in np.unique(cells)}
    assert found.keys() == want.keys() and ("large", 2) not in found
    assert all(np.allclose(found[at], want[at], atol=1e-8) for at in want)
