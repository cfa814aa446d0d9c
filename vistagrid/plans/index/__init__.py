"""Jobs of the per-shard approximate index: build, summarise, search, evaluate."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vistagrid.operators import knn
from vistagrid.operators import index as IX
from vistagrid.operators import vectors as VO
from vistagrid.plans.search import search_requests
from vistagrid.plans.vectors import usable_vectors
from vistagrid.session import cut_lineage
from vistagrid.sources import frames_store
from vistagrid.sources.tables import read_table
from vistagrid.sources.versions import Change, commit, read_version, writes_in_use

LOG = logging.getLogger(__name__)

K = 10
# Cells probed per query by default; recall at this setting is reported by
# evaluate_shard_recall and recall_by_probe_count.
DEFAULT_N_PROBE = 4
# Requests ask for up to 50 frames, which may lie in more cells than a frame's ten neighbours.
REQUEST_N_PROBE = 16
PROBE_COUNTS = (1, 2, 4, 8, 0)
PER_SHARD_QUERIES = 100

CENTROIDS_DDL = "shard string, cell int, centroid array<double>"
MEMBERS_DDL = "shard string, cell int, id string, embedding array<float>"
# One row per indexed shard; ``built`` is the write that holds its centroids and members.
SHARDS_DDL = "shard string, vectors bigint, digest array<bigint>, built string"
# Start of the extractions that refresh_shard_index adds to an earlier index.
REFRESH_SINCE = "2026-06-01 00:00:00"


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable vectors, checkpointed: every index job reads them several times."""
    return cut_lineage(usable_vectors(spark, tables_dir))


def _index_changes(vectors: DataFrame, rounds: int, add: bool) -> list[Change]:
    """Centroids and members of the shards of ``vectors``, to store beside or instead of earlier ones."""
    cells, assignment = IX.build_cells(vectors, rounds=rounds)
    members = assignment.join(vectors.select("id", "embedding"), "id").select("shard", "cell", "id", "embedding")
    return [Change("centroids", cells, add=add),
            Change("members", members.repartitionByRange("shard", "cell", "id").sortWithinPartitions(
                "shard", "cell", "id"), add=add)]


def store_index(vectors: DataFrame, index_dir: str, rounds: int = IX.DEFAULT_ROUNDS) -> None:
    """Build the index of all shards of ``vectors`` (id, shard, embedding) and store it as a whole."""
    write = uuid.uuid4().hex[:12]
    shards = IX.shard_states(vectors).withColumn("built", F.lit(write))
    commit(vectors.sparkSession, index_dir, *_index_changes(vectors, rounds, add=False),
           Change("shards", shards), write=write)


def build_index(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                rounds: int = IX.DEFAULT_ROUNDS) -> tuple[DataFrame, DataFrame, float]:
    """Build, store and reload the index: (centroids, members, build seconds).

    Members are the vectors with their cell, so a search needs the stored
    folder and nothing else.
    """
    out = output_dir or frames_store.job_output(spark, "shard_index")
    start = time.time()
    store_index(_vectors(spark, tables_dir), out, rounds)
    seconds = time.time() - start
    return *read_index(spark, out), seconds


def read_index(spark: SparkSession, index_dir: str) -> tuple[DataFrame, DataFrame]:
    """Centroids and members of a stored index."""
    shards = read_version(spark, index_dir, "shards", SHARDS_DDL).select("shard", F.col("built").alias("write"))
    refreshed = writes_in_use(spark, index_dir, "members") > 1

    def current(name: str, ddl: str) -> DataFrame:
        # After a refresh, earlier writes still hold the cells of shards that were built again or removed.
        rows = read_version(spark, index_dir, name, ddl)
        return (rows.join(shards, ["shard", "write"], "left_semi") if refreshed else rows).select(
            *[column.split()[0] for column in ddl.split(", ")])
    return current("centroids", CENTROIDS_DDL), current("members", MEMBERS_DDL)


def refresh_index(vectors: DataFrame, index_dir: str, rounds: int = IX.DEFAULT_ROUNDS,
                  together: tuple[Change, ...] = ()) -> DataFrame:
    """Bring a stored index in line with ``vectors``, building only the shards that changed.

    A digest of ids and embeddings tells which shards changed. Their cells are
    stored in new files; the files of all other shards stay as they are.
    Changes of other tables of the same folder, given as ``together``, take
    effect in the same step. Returns per shard ``vectors_before``,
    ``vectors_after`` and ``action``: 'added', 'removed', 'rebuilt' or 'kept'.
    """
    spark = vectors.sparkSession
    vectors = cut_lineage(vectors.select("id", "shard", "embedding"))
    before = read_version(spark, index_dir, "shards", SHARDS_DDL).select(
        "shard", F.col("vectors").alias("vectors_before"), F.col("digest").alias("old"), "built")
    after = IX.shard_states(vectors).withColumnsRenamed({"vectors": "vectors_after", "digest": "new"})
    action = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when((F.col("old") == F.col("new")) & (F.col("vectors_before") == F.col("vectors_after")), "kept")
              .otherwise("rebuilt"))
    states = cut_lineage(before.join(after, "shard", "full_outer").withColumn("action", action))
    changed = states.filter("action <> 'kept'")
    if not changed.isEmpty():
        write = uuid.uuid4().hex[:12]
        shards = states.filter("action <> 'removed'").select(
            "shard", F.col("vectors_after").alias("vectors"), F.col("new").alias("digest"),
            F.when(F.col("action") == "kept", F.col("built")).otherwise(write).alias("built"))
        commit(spark, index_dir, *_index_changes(vectors.join(changed, "shard", "left_semi"), rounds, add=True),
               Change("shards", shards), *together, write=write)
    elif together:
        commit(spark, index_dir, *together)
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return states.select("shard", count("vectors_before"), count("vectors_after"), "action")


def refresh_shard_index(spark: SparkSession, tables_dir: str, since: str = REFRESH_SINCE,
                        index_dir: str | None = None) -> DataFrame:
    """Bring the stored search index up to date after new extractions.

    ``index_dir`` is the folder of an earlier index. Without it, the index of
    the vectors as they were before ``since`` is stored first. Returns what was
    done to each shard.
    """
    if index_dir is None:
        index_dir = frames_store.job_output(spark, "shard_index")
        extracted = read_table(spark, tables_dir, "frame_vectors")
        earlier = extracted.filter(F.col("extracted_at") < F.lit(since).cast("timestamp"))
        store_index(cut_lineage(VO.usable_vectors(earlier)), index_dir)
    return refresh_index(usable_vectors(spark, tables_dir), index_dir)


def build_shard_index(spark: SparkSession, tables_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Each usable vector's cell in its shard's index, as stored."""
    _, members, _ = build_index(spark, tables_dir, output_dir)
    return members.select("shard", "id", "cell")


def search_stored_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None,
                        n_probe: int = REQUEST_N_PROBE) -> DataFrame:
    """Answer each search request from the stored index of its map cell.

    ``index_dir`` is the folder of an index stored by :func:`build_index`;
    nothing is built then. Without it, an index is stored first. ``n_probe``
    cells are searched per request (0 = all, the exact answer).
    """
    if index_dir is None:
        index_dir = frames_store.job_output(spark, "shard_index")
        build_index(spark, tables_dir, index_dir)
    centroids, members = read_index(spark, index_dir)
    requests = cut_lineage(search_requests(spark, tables_dir).select(
        F.col("query_id").alias("id"), "shard", "embedding", "k"))
    return IX.approx_search(requests, members, centroids, k="k", n_probe=n_probe,
                            query_id_type="bigint")


def index_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors, cells and build seconds per shard, plus a total row whose shard is null.

    The index of all shards is built in one distributed pass, so its wall
    time is shared among shards in proportion to their vectors.
    """
    _, members, seconds = build_index(spark, tables_dir)
    per = members.groupBy("shard").agg(F.count("*").alias("vectors"),
                                          F.countDistinct("cell").alias("cells"))
    total_vectors = F.sum("vectors").over(Window.partitionBy())
    per = per.withColumn("build_seconds", F.lit(seconds) * F.col("vectors") / total_vectors)
    total = per.agg(F.lit(None).cast("string").alias("shard"),
                    F.sum("vectors").cast("long").alias("vectors"),
                    F.sum("cells").cast("long").alias("cells"),
                    F.sum("build_seconds").alias("build_seconds"))
    return per.select("shard", F.col("vectors").cast("long"), F.col("cells").cast("long"),
                      "build_seconds").unionByName(total)


def approx_shard_knn(spark: SparkSession, tables_dir: str, n_probe: int = DEFAULT_N_PROBE,
                     k: int = K, index_dir: str | None = None) -> DataFrame:
    """Top-k of every usable vector in its shard, searching ``n_probe`` cells (0 = all).

    With ``index_dir``, the index stored there is searched and none is built.
    The probe count is logged; recall_by_probe_count reports the recall it gives.
    """
    centroids, members = (read_index(spark, index_dir) if index_dir
                          else build_index(spark, tables_dir)[:2])
    LOG.info("approximate shard search: k=%d, n_probe=%s", k, n_probe or "all cells")
    return IX.approx_search(members, members, centroids, k=k, n_probe=n_probe)


def sample_recall_queries(spark: SparkSession, tables_dir: str,
                          per_shard: int = PER_SHARD_QUERIES, seed: int = IX.DEFAULT_SEED
                          ) -> DataFrame:
    """Up to ``per_shard`` vectors of every shard, drawn by a seeded hash."""
    return IX.sample_queries(_vectors(spark, tables_dir), per_shard, seed)


def _exact_for(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    res = knn.knn(knn.vectors_as_queries(queries, "shard"),
                  knn.vectors_as_candidates(vectors, "shard"), k=k)
    return res.select("query_id", F.col("_key").alias("shard"), "rank", "id", "distance")


def _recall_inputs(spark: SparkSession, tables_dir: str, index_dir: str | None):
    """The index, sampled queries, shard sizes and exact answers, each computed once."""
    centroids, vectors = (read_index(spark, index_dir) if index_dir
                          else build_index(spark, tables_dir)[:2])
    sampled = IX.sample_queries(vectors).select("id")
    queries = cut_lineage(vectors.join(sampled, "id", "left_semi"))
    sizes = vectors.groupBy("shard").agg(F.count("*").alias("vectors"))
    return centroids, vectors, queries, sizes, cut_lineage(_exact_for(queries, vectors))


def evaluate_shard_recall(spark: SparkSession, tables_dir: str,
                          n_probe: int = DEFAULT_N_PROBE, index_dir: str | None = None) -> DataFrame:
    """Per shard: self recall and true recall at 10 of the index, and search ms per query."""
    centroids, vectors, queries, sizes, exact = _recall_inputs(spark, tables_dir, index_dir)
    start = time.time()
    approx = IX.approx_search(queries, vectors, centroids, k=K, n_probe=n_probe)
    approx = frames_store.materialize(approx, frames_store.job_output(spark, "approx_results"))
    seconds = time.time() - start
    per_query = IX.recall_rows(approx, exact, sizes, K)
    n_queries = queries.count()
    per_shard = per_query.groupBy("shard").agg(
        F.count("*").alias("queries"),
        F.avg(F.col("self_hit").cast("double")).alias("self_recall"),
        F.avg("true_recall").alias("true_recall"))
    return per_shard.join(sizes, "shard").select(
        "shard", F.col("vectors").cast("long"), F.col("queries").cast("long"), "self_recall",
        "true_recall",
        F.lit(1000.0 * seconds / max(n_queries, 1)).alias("ms_per_query"))


def recall_by_probe_count(spark: SparkSession, tables_dir: str,
                          probe_counts=PROBE_COUNTS, index_dir: str | None = None) -> DataFrame:
    """Mean true recall at 10 over the sampled queries for several probe counts."""
    centroids, vectors, queries, sizes, exact = _recall_inputs(spark, tables_dir, index_dir)
    parts = None
    for n_probe in probe_counts:
        approx = IX.approx_search(queries, vectors, centroids, k=K, n_probe=n_probe)
        rows = IX.recall_rows(approx, exact, sizes, K).agg(
            F.count("*").cast("long").alias("queries"),
            F.avg("true_recall").alias("true_recall")).select(
            F.lit(int(n_probe)).alias("n_probe"), "queries", "true_recall")
        parts = rows if parts is None else parts.unionByName(rows)
    return parts
