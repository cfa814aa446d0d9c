"""Search by ground position: radius search and exact k nearest on the ground.

Both use the cells of :mod:`vistagrid.functions.cells`. A candidate lives in
one cell; a query visits every cell that meets its search circle, and the
block kernel of :mod:`vistagrid.operators.knn` ranks candidates per cell
group, so no group holds more than a bounded block of rows and no pair list
is ever materialised.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistagrid.functions import cells
from vistagrid.functions.geo import EARTH_RADIUS_M
from vistagrid.operators import knn
from vistagrid.session import cut_lineage

# Search radii of the nearest-k levels, in metres; after the last, every
# remaining query searches all candidates.
NEAREST_LEVELS_M = (250.0, 2_500.0, 25_000.0, 250_000.0, 2_500_000.0)


def _cell_deg(radius_m: float) -> float:
    """Cell size that makes a search circle meet about nine cells."""
    return max(math.degrees(radius_m / EARTH_RADIUS_M), 1e-6)


def radius_top_k(queries: DataFrame, candidates: DataFrame, radius_m: float,
                 k: str | int = "k", query_id_type: str = "bigint",
                 block_size: int = knn.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per query, the k candidates of smallest squared L2 embedding distance among
    those at most ``radius_m`` away on the ground.

    ``queries``: query_id, lat, lon, embedding, and k (column or literal).
    ``candidates``: id, lat, lon, embedding. Returns query_id, rank, id,
    distance, metres.
    """
    deg = _cell_deg(radius_m)
    q = queries.select(
        F.explode(cells.cap_cells(F.col("lat"), F.col("lon"), radius_m, deg)).alias("_key"),
        F.col("query_id").alias("_qid"), F.col("embedding").alias("_qvec"),
        (F.col(k) if isinstance(k, str) else F.lit(k)).alias("_kq"),
        F.array(F.col("lat"), F.col("lon")).alias("_qpos"))
    c = candidates.select(
        cells.cell_key(F.col("lat"), F.col("lon"), deg).alias("_key"),
        F.col("id").alias("_cid"), F.col("embedding").alias("_cvec"),
        F.array(F.col("lat"), F.col("lon")).alias("_cpos"))
    rows = knn.block_search(q, c, k="_kq", metric="l2", query_id_type=query_id_type,
                            block_size=block_size, max_metres=radius_m)
    ranked = knn.top_k(rows, None)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "id", "distance",
                         "metres")


def nearest_on_ground(queries: DataFrame, candidates: DataFrame, k: str = "k",
                      query_id_type: str = "bigint", levels=NEAREST_LEVELS_M,
                      block_size: int = knn.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per query, the k candidates closest on the ground (haversine), ties by id.

    ``queries``: query_id, lat, lon, k. ``candidates``: id, lat, lon.
    Each level searches the cells within its radius; a query is settled when
    it found k candidates and the k-th is within that radius, because then no
    unseen candidate can be closer. Unsettled queries move to the next,
    wider level; the last pass searches all candidates for what remains.
    Returns query_id, rank, id, metres.
    """
    cand = cut_lineage(candidates.select("id", "lat", "lon"))
    pending = cut_lineage(queries.select("query_id", "lat", "lon", F.col(k).alias("_kq")))
    settled = []
    for radius in levels:
        deg = _cell_deg(radius)
        q = pending.select(
            F.explode(cells.cap_cells(F.col("lat"), F.col("lon"), radius, deg)).alias("_key"),
            F.col("query_id").alias("_qid"), F.array("lat", "lon").alias("_qvec"), "_kq")
        c = cand.select(cells.cell_key(F.col("lat"), F.col("lon"), deg).alias("_key"),
                        F.col("id").alias("_cid"), F.array("lat", "lon").alias("_cvec"))
        rows = knn.block_search(q, c, k="_kq", metric="haversine", query_id_type=query_id_type,
                                block_size=block_size)
        ranked = cut_lineage(knn.top_k(rows, None))
        done = ranked.groupBy("query_id").agg(
            F.count("*").alias("_n"), F.max("distance").alias("_kth"), F.first("_k").alias("_kq"))
        done = done.filter((F.col("_n") >= F.col("_kq")) & (F.col("_kth") <= F.lit(radius)))
        settled.append(ranked.join(done.select("query_id"), "query_id", "left_semi"))
        pending = cut_lineage(pending.join(done.select("query_id"), "query_id", "left_anti"))
        if pending.limit(1).count() == 0:
            break
    else:
        q = pending.select(F.lit("all").alias("_key"), F.col("query_id").alias("_qid"),
                           F.array("lat", "lon").alias("_qvec"), "_kq")
        c = cand.select(F.lit("all").alias("_key"), F.col("id").alias("_cid"),
                        F.array("lat", "lon").alias("_cvec"))
        rows = knn.block_search(q, c, k="_kq", metric="haversine", query_id_type=query_id_type,
                                block_size=block_size)
        settled.append(knn.top_k(rows, None))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("query_id", F.col("rank").cast("int").alias("rank"), "id",
                      F.col("distance").alias("metres"))
