"""Jobs over search requests (``geo_queries``) and the map cells (shards).

A request carries a position, an image embedding and k. Retried requests are
identical rows and are answered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistagrid.functions import geo
from vistagrid.operators import geo_requests, geosearch, knn
from vistagrid.operators.files import one_row_per_frame_id
from vistagrid.plans.files import file_frames
from vistagrid.plans.vectors import current_vectors, usable_vectors
from vistagrid.session import cut_lineage
from vistagrid.sources.tables import read_table

DEFAULT_PREFIX_LENGTH = 5
SHARD_PREFIX_LENGTHS = (3, 5, 7)
DEFAULT_K = 10
RADIUS_M = 500.0
MAX_VECTORS_PER_CELL = 2000
DIM = 64


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geo_queries").dropDuplicates(["query_id"])


def with_geohash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 12-character geohash of each request's position (null when invalid)."""
    req = _requests(spark, tables_dir).select("query_id", "lat", "lon")
    return geo.with_geohash(req).select("query_id", "geohash")


def assign_shards(spark: SparkSession, tables_dir: str,
                  prefix_lengths=SHARD_PREFIX_LENGTHS) -> DataFrame:
    """Each request's shard at several geohash prefix lengths."""
    hashed = with_geohash(spark, tables_dir).filter(F.col("geohash").isNotNull())
    lengths = F.array(*[F.lit(int(n)) for n in prefix_lengths])
    return hashed.select("query_id", F.explode(lengths).alias("prefix_length"), "geohash").select(
        "query_id", F.col("prefix_length").cast("int"),
        F.expr("substring(geohash, 1, prefix_length)").alias("shard"))


def search_requests(spark: SparkSession, tables_dir: str, dim: int = DIM,
                    prefix_length: int = DEFAULT_PREFIX_LENGTH) -> DataFrame:
    """Distinct requests that can be answered, with ``geohash``, ``shard`` and ``k``."""
    return geo_requests.answerable(_requests(spark, tables_dir), dim, prefix_length)


def answer_in_shard(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Top-k usable vectors of each request's own shard (query_id, shard, rank, id, distance)."""
    q = requests.select(F.col("shard").alias("_key"), F.col("query_id").alias("_qid"),
                        F.col("embedding").alias("_qvec"), "k")
    c = knn.vectors_as_candidates(vectors, "shard")
    rows = knn.block_search(q, c, k="k", query_id_type="bigint")
    ranked = knn.top_k(rows, None)
    return ranked.select("query_id", F.col("_key").alias("shard"),
                         F.col("rank").cast("int").alias("rank"), "id", "distance")


def geo_search(spark: SparkSession, tables_dir: str,
               prefix_length: int = DEFAULT_PREFIX_LENGTH) -> DataFrame:
    """Answer each request with the k most similar stored frames of its map cell."""
    requests = search_requests(spark, tables_dir, prefix_length=prefix_length)
    return answer_in_shard(requests, usable_vectors(spark, tables_dir))


def _positioned_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One frame record per id (smallest json_path) with its position and geohash."""
    frames = file_frames(spark, tables_dir).select("id", "json_path", "lat", "lon", "geohash")
    return one_row_per_frame_id(frames)


def geo_nearest_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each request with a valid position, the k stored frames closest on the ground."""
    req = _requests(spark, tables_dir).filter(geo.geohash_valid(F.col("lat"), F.col("lon")))
    req = req.select("query_id", "lat", "lon", F.coalesce("k", F.lit(DEFAULT_K)).alias("k"))
    return geosearch.nearest_on_ground(req, _positioned_frames(spark, tables_dir), k="k")


def geo_radius_search(spark: SparkSession, tables_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Answer requests from all frames within ``radius_m`` on the ground, across cell
    borders, ranked by embedding distance."""
    requests = search_requests(spark, tables_dir)
    cand = usable_vectors(spark, tables_dir).join(
        _positioned_frames(spark, tables_dir).select("id", "lat", "lon"), "id")
    return geosearch.radius_top_k(requests, cand, radius_m, k="k")


def shard_rebalance_plan(spark: SparkSession, tables_dir: str,
                         max_vectors: int = MAX_VECTORS_PER_CELL,
                         start_length: int = DEFAULT_PREFIX_LENGTH,
                         max_length: int = geo.GEOHASH_PRECISION) -> DataFrame:
    """Split crowded cells into longer geohash prefixes until each holds at most
    ``max_vectors`` vectors (or reaches full precision).

    One pass counts every item at every prefix length; an item's final cell is
    its shortest prefix, from ``start_length`` on, whose count is within the
    limit, provided every shorter prefix was over it. No loop over levels and
    no per-cell collection: two aggregations and a join.
    """
    items = current_vectors(spark, tables_dir).select("id").join(
        _positioned_frames(spark, tables_dir).select("id", "geohash"), "id").select("geohash")
    lengths = list(range(start_length, max_length + 1))
    per_prefix = items.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), F.substring("geohash", 1, n).alias("cell"))
        for n in lengths])).alias("p")).groupBy("p.n", "p.cell").agg(
        F.count("*").alias("vectors"))
    over = per_prefix.filter(F.col("vectors") > max_vectors).select(
        F.col("n").alias("over_n"), F.col("cell").alias("over_cell"))
    # A cell is final when it is within the limit (or at full precision) and its
    # parent was split (or it is a starting cell).
    parent = F.substring("cell", 1, F.col("n") - 1)
    candidates = per_prefix.filter((F.col("vectors") <= max_vectors) | (F.col("n") == max_length))
    with_parent = candidates.join(
        over, (F.col("over_n") == F.col("n") - 1) & (F.col("over_cell") == parent), "left")
    final = with_parent.filter((F.col("n") == start_length) | F.col("over_cell").isNotNull())
    return final.select("cell", F.col("vectors").cast("long"))
