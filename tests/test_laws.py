"""Laws of the jobs whose exact rows are left open: index, batches, sampling, ground search."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vistagrid.operators import geosearch
from vistagrid.operators import index as IX
from vistagrid.plans import index, search, vectors


def test_index_laws(spark, medium_dir):
    vecs = vectors.usable_vectors(spark, medium_dir)
    centroids, assignment, _ = index.build_index(spark, medium_dir)
    a = assignment.toPandas()
    c = centroids.toPandas()
    v = vecs.toPandas().set_index("id")
    assert a["id"].is_unique and len(a) == len(v)
    sizes = a.groupby("shard").size()
    cells = a.groupby("shard")["cell"].nunique()
    assert (cells <= np.ceil(np.sqrt(sizes))).all()
    assert (cells[sizes == 1] == 1).all()
    used = set(zip(a["shard"], a["cell"]))
    assert used == set(zip(c["shard"], c["cell"]))
    by_shard = {s: g.sort_values("cell") for s, g in c.groupby("shard")}
    for row in a.itertuples():
        g = by_shard[row.shard]
        x = np.asarray(v.loc[row.id, "embedding"], dtype=np.float64)
        d = [((np.asarray(cc) - x) ** 2).sum() for cc in g["centroid"]]
        best = int(g["cell"].iloc[int(np.argmin(d))])
        assert min(d) == pytest.approx(d[list(g["cell"]).index(row.cell)], abs=1e-9)
        assert row.cell <= best or d[list(g["cell"]).index(row.cell)] < min(d) + 1e-12


def test_full_probe_is_exact_and_recall_rises(spark, medium_dir):
    approx = index.approx_shard_knn(spark, medium_dir, n_probe=0)
    exact = vectors.shard_knn(spark, medium_dir)
    assert approx.exceptAll(exact).count() == 0 and exact.exceptAll(approx).count() == 0
    rec = {r["n_probe"]: r["true_recall"] for r in
           index.recall_by_probe_count(spark, medium_dir).collect()}
    assert rec[0] == pytest.approx(1.0)
    assert rec[1] <= rec[2] + 1e-12 <= rec[4] + 2e-12 <= rec[8] + 3e-12
    assert rec[index.DEFAULT_N_PROBE] >= 0.9


def test_sampling_is_exact_and_partition_free(spark, medium_dir):
    vecs = vectors.usable_vectors(spark, medium_dir)
    a = IX.sample_queries(vecs, per_shard=3)
    b = IX.sample_queries(vecs.repartition(7), per_shard=3)
    assert a.exceptAll(b).count() == 0
    got = a.groupBy("shard").count().join(vecs.groupBy("shard").count().withColumnRenamed(
        "count", "n"), "shard")
    assert got.filter(F.col("count") != F.least(F.col("n"), F.lit(3))).count() == 0


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_ground_search_against_brute_force(spark):
    # Made-up positions: clusters, points on the date line and near both poles.
    rnd = random.Random(5)
    pts = [(37.77 + rnd.gauss(0, 0.01), -122.42 + rnd.gauss(0, 0.01)) for _ in range(60)]
    pts += [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(60)]
    pts += [(89.999, 10.0), (89.9995, -170.0), (-89.999, 0.0), (0.0, 179.9999), (0.0, -179.9999)]
    cand = spark.createDataFrame([(f"c{i:03d}", la, lo, [float(i % 7), 1.0])
                                  for i, (la, lo) in enumerate(pts)],
                                 "id string, lat double, lon double, embedding array<float>")
    qs = [(1, 37.77, -122.42, 5), (2, 89.9999, 100.0, 3), (3, 0.0, 180.0, 4), (4, -45.0, 20.0, 2),
          (5, 37.7705, -122.4195, 200)]
    queries = spark.createDataFrame([(q, la, lo, [0.0, 1.0], k) for q, la, lo, k in qs],
                                    "query_id bigint, lat double, lon double, "
                                    "embedding array<float>, k int")
    got = geosearch.nearest_on_ground(queries, cand, k="k").toPandas()
    for q, la, lo, k in qs:
        d = sorted((_haversine((la, lo), p), f"c{i:03d}") for i, p in enumerate(pts))[:k]
        rows = got[got.query_id == q].sort_values("rank")
        assert list(rows["id"]) == [i for _, i in d]
        assert list(rows["metres"]) == pytest.approx([m for m, _ in d], rel=1e-9)
    near = geosearch.radius_top_k(queries, cand, 3000.0, k="k").toPandas()
    for q, la, lo, k in qs:
        inside = [(float((i % 7) ** 2), f"c{i:03d}") for i, p in enumerate(pts)
                  if _haversine((la, lo), p) <= 3000.0]
        want = [i for _, i in sorted(inside)[:k]]
        assert list(near[near.query_id == q].sort_values("rank")["id"]) == want


def test_rebalance_laws(spark, medium_dir):
    plan = search.shard_rebalance_plan(spark, medium_dir, max_vectors=5).toPandas()
    cells = list(plan["cell"])
    assert not any(a != b and b.startswith(a) for a in cells for b in cells)
    items = vectors.current_vectors(spark, medium_dir).join(
        search._positioned_frames(spark, medium_dir), "id").count()
    assert plan["vectors"].sum() == items


def test_index_summary_and_recall_bounds(spark, small_dir):
    summary = index.index_summary(spark, small_dir).toPandas()
    usable = vectors.usable_vectors(spark, small_dir).count()
    total = summary[summary["shard"].isna()].iloc[0]
    per = summary[summary["shard"].notna()]
    assert total["vectors"] == usable == per["vectors"].sum()
    assert total["cells"] == per["cells"].sum()
    assert (per["cells"] <= np.ceil(np.sqrt(per["vectors"]))).all()
    rec = index.evaluate_shard_recall(spark, small_dir).toPandas()
    assert rec["self_recall"].between(0, 1).all() and rec["true_recall"].between(0, 1).all()
    small = rec[rec["vectors"] <= 10]
    assert (small["true_recall"] == 1.0).all() and (small["self_recall"] == 1.0).all()
    assert (rec["queries"] == np.minimum(rec["vectors"], 100)).all()


def test_stored_index_answers_requests(spark, medium_dir, tmp_path):
    folder = str(tmp_path / "index")
    index.build_index(spark, medium_dir, folder)
    rows = lambda df: {(r["query_id"], r["rank"], r["id"]) for r in df.collect()}
    exact = rows(search.geo_search(spark, medium_dir))
    assert rows(index.search_stored_index(spark, medium_dir, folder, n_probe=0)) == exact
    wanted, found = ({(q, i) for q, _, i in answer} for answer in (
        exact, rows(index.search_stored_index(spark, medium_dir, folder))))
    shares = {}
    for pair in wanted:
        shares.setdefault(pair[0], []).append(pair in found)
    assert sum(sum(s) / len(s) for s in shares.values()) / len(shares) >= 0.9
