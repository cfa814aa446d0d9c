"""Per-shard inverted-file index: k-means cells per shard, and search through them.

Every shard gets its own cells: up to ceil(sqrt(n)) centroids seeded from
the lowest-hashed ids of the shard and refined for a fixed number of rounds.
A round assigns each vector to its nearest centroid of the same shard (the
block kernel with k = 1, ties to the lower cell) and sums each cell's vectors
in the same task. A crowded shard is spread over many tasks, and only their
sums per cell are shuffled.
Sums are of whole numbers, so that a shard's cells only depend on its vectors
and not on the order or partitioning of the rows.
Only cells that end with members are kept, renumbered from 0 in order, which
keeps every vector's cell its nearest kept centroid.

Searching probes the ``n_probe`` nearest cells of a query's shard and ranks
their members exactly; probing every cell is the exact shard search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vistagrid.operators import knn
from vistagrid.operators.ordering import with_positions
from vistagrid.session import cut_lineage

DEFAULT_ROUNDS = 4
DEFAULT_SEED = 17
# Components are summed in units of this size: exact in any order, with room for 2**33 unit vectors.
SUM_UNIT = 2.0 ** -30


def _nearest_cells(vectors: DataFrame, centroids: DataFrame, k: int = 1,
                   vector_id_type: str = "string") -> DataFrame:
    """(shard, id, cell, distance, rank) of each vector's k nearest centroids in its shard."""
    q = vectors.select(F.col("shard").alias("_key"), F.col("id").alias("_qid"),
                       F.col("embedding").alias("_qvec"))
    c = centroids.select(F.col("shard").alias("_key"), F.col("cell").alias("_cid"),
                         F.col("centroid").alias("_cvec"))
    rows = knn.block_search(q, c, k=k, metric="l2", query_id_type=vector_id_type, id_type="int")
    return knn.top_k(rows, k).select(
        F.col("_key").alias("shard"), F.col("query_id").alias("id"), F.col("id").alias("cell"),
        "distance", "rank")


def _cell_sums(left: pa.Table, right: pa.Table) -> pa.Table:
    """Number and sum, in units, of the vectors nearest to each centroid of a group."""
    schema = pa.schema([("shard", pa.string()), ("cell", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])
    out = []
    for shard, vectors, cells in knn.nearest_of_each_key(left, right) if left.num_rows and right.num_rows else ():
        order = np.argsort(cells, kind="stable")
        used, starts, counts = np.unique(cells[order], return_index=True, return_counts=True)
        units = np.trunc(vectors[order] / SUM_UNIT + np.copysign(0.5, vectors[order])).astype(np.int64)
        out += zip([shard] * len(used), used.tolist(), counts.tolist(), np.add.reduceat(units, starts).tolist())
    return pa.Table.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*out) if out else [[]] * 4, schema)],
                                schema=schema)


def _means(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Mean of the vectors nearest to each centroid of their shard (shard, cell, centroid).

    Vectors are summed where they are compared, so only sums are shuffled after that.
    """
    c = centroids.select(F.col("shard").alias("_key"), F.col("cell").alias("_cid"), F.col("centroid").alias("_cvec"))
    # A shard has about as many centroids as the root of its vectors.
    parts = knn.cogrouped_blocks(knn.vectors_as_queries(vectors, "shard"), c, whole_candidates=True).applyInArrow(
        _cell_sums, "shard string, cell int, n bigint, sums array<bigint>")
    # One row for each block of the shard's vectors.
    whole = parts.groupBy("shard", "cell").agg(F.sum("n").alias("n"), F.collect_list("sums").alias("parts"))
    total = F.reduce(F.slice("parts", 2, F.size("parts")), F.col("parts")[0],
                     lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    return whole.select("shard", "cell", "n", total.alias("total")).select(
        "shard", "cell", F.transform("total", lambda x: x * SUM_UNIT / F.col("n")).alias("centroid"))


def build_cells(vectors: DataFrame, rounds: int = DEFAULT_ROUNDS,
                seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Centroids (shard, cell, centroid) and assignments (shard, id, cell) of every shard.

    ``vectors`` has ``id, shard, embedding`` with one row per id.
    """
    v = cut_lineage(vectors.select("id", "shard", "embedding"))
    hashed = v.withColumn("_h", F.xxhash64(F.lit(seed), F.col("id")))
    seeded = with_positions(hashed, ["_h", "id"], ["shard"], size_col="_n")
    centroids = seeded.filter(F.col("pos") < F.ceil(F.sqrt(F.col("_n")))).select(
        "shard", F.col("pos").cast("int").alias("cell"),
        F.transform("embedding", lambda x: x.cast("double")).alias("centroid"))
    centroids = cut_lineage(centroids)
    for _ in range(rounds):
        centroids = cut_lineage(_means(v, centroids))
    final = cut_lineage(_nearest_cells(v, centroids).select("shard", "id", "cell"))
    used = final.select("shard", "cell").distinct()
    renumber = used.withColumn(
        "_new", (F.row_number().over(Window.partitionBy("shard").orderBy("cell")) - 1)
        .cast("int"))
    cells = centroids.join(renumber, ["shard", "cell"]).select(
        "shard", F.col("_new").alias("cell"), "centroid")
    assignment = final.join(renumber, ["shard", "cell"]).select(
        "shard", "id", F.col("_new").alias("cell"))
    return cells, assignment


def shard_states(vectors: DataFrame) -> DataFrame:
    """Per shard: number of vectors and a digest of ids and embeddings, whatever their order."""
    digest = [F.expr(f"bit_xor(xxhash64(id, embedding, {salt}))") for salt in (0, 1)]
    return vectors.groupBy("shard").agg(F.count("*").alias("vectors"), F.array(*digest).alias("digest"))


def approx_search(queries: DataFrame, members: DataFrame, centroids: DataFrame,
                  k: int | str = 10, n_probe: int = 0, query_id_type: str = "string") -> DataFrame:
    """Top k of each query among members of its ``n_probe`` nearest cells (0 = all cells).

    ``queries``: id, shard, embedding (a query's own shard is searched) and,
    when ``k`` names a column, that column. ``members``: shard, cell, id,
    embedding, as an index stores them. Returns query_id, shard, rank, id,
    distance with exact distances.
    """
    own_k = [k] if isinstance(k, str) else []
    if n_probe and n_probe > 0:
        probes = _nearest_cells(queries, centroids, n_probe, query_id_type).select(
            F.col("id").alias("_qid"), "shard", "cell")
    else:
        probes = queries.select(F.col("id").alias("_qid"), "shard").join(
            centroids.select("shard", "cell"), "shard")
    key = F.concat_ws(":", "shard", F.col("cell").cast("string")).alias("_key")
    q = probes.join(queries.select(F.col("id").alias("_qid"), "embedding", *own_k), "_qid").select(
        key, "_qid", F.col("embedding").alias("_qvec"), *own_k)
    c = members.select(key, F.col("id").alias("_cid"), F.col("embedding").alias("_cvec"))
    rows = knn.block_search(q, c, k=k, metric="l2", query_id_type=query_id_type)
    ranked = knn.top_k(rows, None if own_k else k)
    return ranked.select(
        "query_id", F.split("_key", ":").getItem(0).alias("shard"),
        F.col("rank").cast("int").alias("rank"), "id", "distance")


def sample_queries(vectors: DataFrame, per_shard: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to ``per_shard`` ids per shard, chosen by a seeded hash of the id.

    The filter on a literal row number lets Spark keep only the first
    ``per_shard`` rows of each shard in every task before the shuffle.
    """
    w = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), F.col("id")), F.col("id"))
    return vectors.select("shard", "id").withColumn("_rn", F.row_number().over(w)).filter(
        F.col("_rn") <= per_shard).drop("_rn")


def recall_rows(approx: DataFrame, exact: DataFrame, sizes: DataFrame, k: int = 10) -> DataFrame:
    """Per query: shard, whether its own id was returned, and the share of exact ids found."""
    got = approx.select("query_id", "id").withColumn("_hit", F.lit(1))
    truth = exact.select("query_id", "shard", "id")
    overlap = truth.join(got, ["query_id", "id"], "left").groupBy("query_id", "shard").agg(
        F.count("_hit").alias("_found"))
    self_hit = approx.filter(F.col("query_id") == F.col("id")).select(
        "query_id", F.lit(True).alias("self_hit"))
    return overlap.join(sizes, "shard").join(self_hit, "query_id", "left").select(
        "query_id", "shard", F.coalesce("self_hit", F.lit(False)).alias("self_hit"),
        (F.col("_found") / F.least(F.lit(k), F.col("vectors"))).alias("true_recall"))
