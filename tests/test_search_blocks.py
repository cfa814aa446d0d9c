"""Searches compare all pairs that matter and shuffle each vector a few times only."""

from __future__ import annotations

import numpy as np

from vistagrid.operators import knn


def test_tiles_find_what_a_full_comparison_finds(monkeypatch):
    monkeypatch.setattr(knn, "QUERY_TILE", 7)
    monkeypatch.setattr(knn, "CANDIDATE_TILE", 11)
    rng = np.random.default_rng(1)
    q, c = (rng.integers(-2, 3, (n, 3)).astype(float) for n in (30, 80))  # many ties and equal vectors
    ids = np.array([f"{i:02d}" for i in rng.permutation(80)], dtype=object)
    rows, cols, dist = knn._search_one("l2", "topk", 0.0, q, c, np.full(30, 4), np.arange(30), ids)
    want = [sorted((float(((a - b) ** 2).sum()), i) for b, i in zip(c, ids))[:4] for a in q]
    assert [[(d, ids[j]) for r, j, d in zip(rows, cols, dist) if r == i] for i in range(30)] == want


def test_a_large_key_has_few_blocks(spark):
    row = spark.range(1).selectExpr("1000000L as rows").select(
        knn._blocks("rows", knn.DEFAULT_BLOCK_SIZE).alias("n")).first()
    assert row["n"] <= 8


def test_close_pairs_meet_across_cells(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(60, 6)), 4, axis=0)
    points = (points + rng.normal(scale=0.012, size=points.shape)).astype(np.float32)
    shards = ["a:b" if i % 8 < 4 else "c" for i in range(len(points))]
    df = spark.createDataFrame([(f"{i:03d}", s, p.tolist()) for i, (s, p) in enumerate(zip(shards, points))],
                               "id string, shard string, embedding array<float>")
    exact = points.astype(float)
    want = {(s, f"{i:03d}", f"{j:03d}") for i, s in enumerate(shards) for j in range(i + 1, len(points))
            if s == shards[j] and ((exact[i] - exact[j]) ** 2).sum() <= 0.001}
    found = [(r["shard"], r["id_a"], r["id_b"]) for r in knn.range_pairs(df, 0.001).collect()]
    assert want and len(found) == len(want) and set(found) == want


def test_few_marks_are_found_eight_at_a_time():
    for shape in ((3, 5), (7, 13), (16, 64), (1, 1)):
        for share in (0.0, 0.02, 1.0):
            marks = np.random.default_rng(5).random(shape) < share
            assert knn._true_positions(marks).tolist() == np.flatnonzero(marks).tolist()
