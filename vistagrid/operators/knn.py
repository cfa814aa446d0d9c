"""Exact top-k and range search between a query table and a candidate table.

Search is always restricted to rows with equal ``key`` (a shard, a shard and
index cell, or a constant for global search). Work is split so that no task
ever holds a whole key:

1. Per key, count queries and candidates. A key with many rows on a side is cut
   into blocks of at most about ``block_size`` rows by a hash of the row id;
   keys that fit into one block on both sides are packed together into
   shared groups so tiny shards do not each cost a Python call.
2. Every query row is repeated once per candidate block of its key and every
   candidate row once per query block; the two sides are co-grouped on
   (pack, key, query block, candidate block). A hot key is therefore spread
   over blocks_q x blocks_c independent groups of bounded size.
3. Inside each group an Arrow kernel computes approximate distances with NumPy,
   a tile of queries and candidates at a time, keeps per query only the rows that
   can be in its top k (ties included), and recomputes those distances exactly
   from the input values.
4. A window ``row_number`` over the query merges the per-block winners. With a
   literal k Spark plans a partial per-group limit before the shuffle.

Distances are squared L2 in double from the float values, a dot product
(``metric='dot'``, largest first) or a haversine ground distance in metres
(``metric='haversine'``, vectors are ``[lat, lon]``). Ties break by id. With
``max_metres`` both sides also carry positions and only pairs within that
ground distance are ranked, which is how radius search combines place and
look. Self-searches checkpoint their input once, since both sides and the
block planning read it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vistagrid.functions.geo import EARTH_RADIUS_M
from vistagrid.session import cut_lineage

# Most rows of a side in one block. Each row travels once per block of the other side, so blocks are large.
DEFAULT_BLOCK_SIZE = 131_072
# The same where all close pairs are wanted, which may be as many as a block's rows squared.
RANGE_BLOCK_SIZE = 1024
# A key with more rows is cut into up to MIN_BLOCKS blocks all the same, to be searched by several tasks.
SPREAD_ROWS = 8192
MIN_BLOCKS = 4
# Rows of small keys that are searched together.
PACK_ROWS = 8192
# Queries and candidates whose scores are held at once, and pairs whose exact distances are.
QUERY_TILE = 512
CANDIDATE_TILE = 4096
PAIRS_AT_ONCE = 65_536
# Largest per-key block plan (one row per shard or cell) that is broadcast.
MAX_BROADCAST_KEYS = 2_000_000
_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}


def _vec_matrix(col: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    if n == 0:
        return np.zeros((0, 0))
    lengths = pc.list_value_length(col).to_numpy(zero_copy_only=False)
    d = int(lengths[0])
    if not np.all(lengths == d):
        raise ValueError("vectors of one search group differ in length")
    flat = pc.list_flatten(col).to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(n, d)


def _haversine(q: np.ndarray, c: np.ndarray, radius: float = EARTH_RADIUS_M) -> np.ndarray:
    lat1, lon1 = np.radians(q[:, 0])[:, None], np.radians(q[:, 1])[:, None]
    lat2, lon2 = np.radians(c[:, 0])[None, :], np.radians(c[:, 1])[None, :]
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2.0 * radius * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def _haversine_pairs(a: np.ndarray, b: np.ndarray, radius: float = EARTH_RADIUS_M) -> np.ndarray:
    """Ground distance between row i of ``a`` and row i of ``b``."""
    lat1, lon1 = np.radians(a[:, 0]), np.radians(a[:, 1])
    lat2, lon2 = np.radians(b[:, 0]), np.radians(b[:, 1])
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2.0 * radius * np.arcsin(np.minimum(1.0, np.sqrt(h)))


def _exact(metric: str, q: np.ndarray, c: np.ndarray, rows: np.ndarray,
           cols: np.ndarray) -> np.ndarray:
    if metric == "l2":
        return ((q[rows] - c[cols]) ** 2).sum(axis=1)
    if metric == "dot":
        return (q[rows] * c[cols]).sum(axis=1)
    return _haversine_pairs(q[rows], c[cols])


def _in_chunks(metric: str, q: np.ndarray, c: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """:func:`_exact` for many pairs, a bounded number at a time."""
    parts = [_exact(metric, q, c, rows[i:i + PAIRS_AT_ONCE], cols[i:i + PAIRS_AT_ONCE])
             for i in range(0, len(rows), PAIRS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _scorer(metric: str, q: np.ndarray, c: np.ndarray):
    """A function giving approximate scores of a tile, and how far each query's scores may be off.

    Smaller scores are better. For squared L2 they lack the query's own square,
    which does not change the order of its candidates.
    """
    if metric == "haversine":
        return (lambda rows, cols: _haversine(q[rows], c[cols])), np.full(len(q), 1e-2)
    q_square, c_square = (q * q).sum(axis=1), (c * c).sum(axis=1)
    largest = c_square.max(initial=0.0)
    # Single precision is twice as fast; its rounding is allowed for, and exact distances decide.
    kind = np.float32 if max(largest, q_square.max(initial=0.0)) < 1e30 else np.float64
    dot = metric == "dot"
    left = np.hstack([-q if dot else -2 * q, np.full((len(q), 1), 0.0 if dot else 1.0)]).astype(kind)
    right = np.hstack([c, c_square[:, None]]).astype(kind)
    off = (q.shape[1] + 8) * np.finfo(kind).eps * (2 * np.sqrt(q_square * largest) + largest + q_square)
    # One tile is scored after the other in the same memory, as new memory costs a third of the time.
    room = np.empty(min(len(q), QUERY_TILE) * min(len(c), CANDIDATE_TILE), dtype=kind)

    def score(rows: slice, cols: slice) -> np.ndarray:
        a, b = left[rows], right[cols]
        return np.matmul(a, b.T, out=room[:len(a) * len(b)].reshape(len(a), len(b)))
    return score, off


def _true_positions(marks: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` of booleans that are nearly all false, looking at eight of them at once."""
    flat = marks.ravel()
    whole = len(flat) // 8 * 8
    at = (np.flatnonzero(flat[:whole].view(np.uint64))[:, None] * 8 + np.arange(8)).ravel()
    return np.concatenate([at[flat[at]], np.flatnonzero(flat[whole:]) + whole])


def _first_copies(c: np.ndarray, k: int) -> np.ndarray:
    """Positions of all rows but those with ``k`` equal rows before them."""
    mark = c @ np.cos(np.arange(c.shape[1]) + 1.0)
    order = np.argsort(mark, kind="stable")
    new = np.r_[True, (c[order[1:]] != c[order[:-1]]).any(axis=1)]
    at = np.arange(len(c))
    return np.sort(order[at - np.maximum.accumulate(np.where(new, at, 0)) < k])


def _candidates_within(score, off, limit, rows: slice, m: int, k: int | None, allowed):
    """(rows, cols) of a tile of queries whose score can be within ``limit`` or among the best ``k``."""
    out_rows, out_cols = [], []
    off = off[rows]
    for start in range(0, m, CANDIDATE_TILE):
        cols = slice(start, min(m, start + CANDIDATE_TILE))
        found = score(rows, cols)
        if allowed is not None:
            found = np.where(allowed(rows, cols), found, found.dtype.type(np.inf))
        # Scores that are compared have one precision; infinite ones are never near.
        limit = np.minimum(limit, np.finfo(found.dtype).max).astype(found.dtype)
        near = found <= limit[:, None]
        if k is not None and k < found.shape[1] and np.count_nonzero(near) > 4 * k * len(found):
            kth = np.partition(found, k - 1, axis=1)[:, k - 1]
            limit = np.minimum(limit, np.where(np.isfinite(kth), kth + 2 * off, limit))
            near = found <= limit.astype(found.dtype)[:, None]
        at = _true_positions(near)
        out_rows.append(at // found.shape[1] + rows.start)
        out_cols.append(at % found.shape[1] + start)
    return np.concatenate(out_rows), np.concatenate(out_cols)


def _search_one(metric, mode, eps, q, c, kq, q_ids, c_ids, geo=None):
    """Top k (or all within ``eps``) candidates per query of one group, a tile of both at a time.

    ``geo`` is ``(query positions, candidate positions, max metres)``: pairs
    farther apart on the ground are excluded before ranking.
    """
    # Candidates in the order of their ids, so that their positions break ties.
    use = np.argsort(c_ids, kind="stable")
    use = use[np.isfinite(c[use]).all(axis=1)]
    k = int(kq.max(initial=0)) if mode == "topk" else None
    if k is not None and geo is None and len(use) > k:
        use = use[_first_copies(c[use], max(k, 1))]
    asked = np.flatnonzero(np.isfinite(q).all(axis=1))
    if len(asked) == 0 or len(use) == 0 or k == 0:
        return None
    q, c = q[asked], c[use]
    score, off = _scorer(metric, q, c)
    allowed = None
    if geo is not None:
        qp, cp, max_m = geo[0][asked], geo[1][use], geo[2]
        allowed = lambda rows, cols: _haversine(qp[rows], cp[cols]) <= max_m * (1 + 1e-9) + 1e-6
    found = []
    for start in range(0, len(q), QUERY_TILE):
        tile = slice(start, min(len(q), start + QUERY_TILE))
        if k is None:
            limit = eps - (q[tile] ** 2).sum(axis=1) * (metric == "l2") + 2 * off[tile]
        else:
            limit = np.full(tile.stop - start, np.finfo(np.float64).max)
        rows, cols = _candidates_within(score, off, limit, tile, len(c), k, allowed)
        if geo is not None:
            ok = _haversine_pairs(qp[rows], cp[cols]) <= max_m
            rows, cols = rows[ok], cols[ok]
        dist = _in_chunks(metric, q, c, rows, cols)
        if k is None:
            keep = dist <= eps
        else:
            order = np.lexsort((cols, -dist if metric == "dot" else dist, rows))
            rows, cols, dist = rows[order], cols[order], dist[order]
            keep = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") < kq[asked[rows]]
        found.append((asked[rows[keep]], use[cols[keep]], dist[keep]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _groups(keys: np.ndarray) -> dict:
    """Row positions of each distinct key, found with one sort."""
    if len(keys) == 0:
        return {}
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    starts = np.nonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]])[0]
    ends = np.r_[starts[1:], len(keys)]
    return {sorted_keys[s]: order[s:e] for s, e in zip(starts, ends)}


def nearest_of_each_key(left: pa.Table, right: pa.Table):
    """Per key of a group: (key, vectors of the queries, ids of their nearest candidates)."""
    q_all, c_all = _vec_matrix(left.column("_qvec"), left.num_rows), _vec_matrix(right.column("_cvec"), right.num_rows)
    q_ids, c_ids = left.column("_qid").to_numpy(), right.column("_cid").to_numpy()
    candidates = _groups(np.asarray(right.column("_key").to_pylist(), dtype=object))
    for key, qi in _groups(np.asarray(left.column("_key").to_pylist(), dtype=object)).items():
        if (ci := candidates.get(key)) is not None:
            found = _search_one("l2", "topk", 0.0, q_all[qi], c_all[ci], np.ones(len(qi), np.int64), q_ids[qi], c_ids[ci])
            if found is not None:
                yield key, q_all[qi[found[0]]], c_ids[ci[found[1]]]


def _make_kernel(metric: str, mode: str, eps: float, out_schema: pa.Schema,
                 max_metres: float | None):
    def kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return out_schema.empty_table()
        lkey = np.asarray(left.column("_key").to_pylist(), dtype=object)
        rkey = np.asarray(right.column("_key").to_pylist(), dtype=object)
        q_all = _vec_matrix(left.column("_qvec"), left.num_rows)
        c_all = _vec_matrix(right.column("_cvec"), right.num_rows)
        q_ids_all = np.asarray(left.column("_qid").to_pylist(), dtype=object)
        c_ids_all = np.asarray(right.column("_cid").to_pylist(), dtype=object)
        k_all = left.column("_k").to_numpy(zero_copy_only=False).astype(np.int64)
        geo = max_metres is not None
        if geo:
            qp_all = _vec_matrix(left.column("_qpos"), left.num_rows)
            cp_all = _vec_matrix(right.column("_cpos"), right.num_rows)
        out_key, out_q, out_c, out_d, out_k, out_m = [], [], [], [], [], []
        c_groups = _groups(rkey)
        for key, qi in _groups(lkey).items():
            ci = c_groups.get(key)
            if ci is None:
                continue
            geo_args = (qp_all[qi], cp_all[ci], max_metres) if geo else None
            found = _search_one(metric, mode, eps, q_all[qi], c_all[ci], k_all[qi],
                                q_ids_all[qi], c_ids_all[ci], geo_args)
            if found is None:
                continue
            rows, cols, dist = found
            out_key.append(np.full(len(rows), key, dtype=object))
            out_q.append(q_ids_all[qi][rows])
            out_c.append(c_ids_all[ci][cols])
            out_d.append(dist)
            out_k.append(k_all[qi][rows])
            out_m.append(_haversine_pairs(qp_all[qi][rows], cp_all[ci][cols]) if geo
                         else np.full(len(rows), np.nan))
        if not out_key:
            return out_schema.empty_table()
        metres = np.concatenate(out_m)
        return pa.Table.from_arrays(
            [pa.array(np.concatenate(out_key).tolist(), out_schema.field("_key").type),
             pa.array(np.concatenate(out_q).tolist(), out_schema.field("query_id").type),
             pa.array(np.concatenate(out_c).tolist(), out_schema.field("id").type),
             pa.array(np.concatenate(out_d), pa.float64()),
             pa.array(np.concatenate(out_k).astype(np.int32), pa.int32()),
             pa.array(metres, pa.float64(), mask=np.isnan(metres) if not geo else None)],
            schema=out_schema)
    return kernel


def _blocks(rows: str, block_size: int) -> F.Column:
    """Into how many blocks a side of ``rows`` rows is cut."""
    spread = F.least(F.lit(MIN_BLOCKS), F.ceil(F.col(rows) / SPREAD_ROWS))
    return F.greatest(F.ceil(F.col(rows) / block_size), spread).cast("int")


def cogrouped_blocks(q: DataFrame, c: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, whole_candidates: bool = False):
    """Queries (``_key, _qid``, ...) and candidates (``_key, _cid``, ...) cogrouped by blocks of each key.

    A group may hold several small keys. With ``whole_candidates``, every query meets all
    candidates of its key in one group; this is for keys with few of them.
    """
    q_counts = q.groupBy("_key").agg(F.count("*").alias("_nq"))
    c_counts = c.groupBy("_key").agg(F.count("*").alias("_nc"))
    sizes = q_counts.join(c_counts, "_key").select(
        "_key", _blocks("_nq", block_size).alias("_bq"), (F.lit(1) if whole_candidates else _blocks("_nc", block_size)).alias("_bc"),
        (F.col("_nq") + F.col("_nc")).alias("_rows"))
    sizes = cut_lineage(sizes)
    small = (F.col("_bq") == 1) & (F.col("_bc") == 1)
    stats = sizes.agg(F.sum(F.when(small, F.col("_rows"))).alias("small_rows"),
                      F.count("*").alias("keys")).first()
    n_packs = max(1, int(math.ceil((stats["small_rows"] or 0) / PACK_ROWS)))
    plan = sizes.select(
        "_key", "_bq", "_bc",
        F.when(small, F.pmod(F.xxhash64("_key"), F.lit(n_packs))).otherwise(F.lit(-1))
        .alias("_pack"))
    # The plan has one row per key; broadcast it only when that count is small.
    plan = F.broadcast(plan) if stats["keys"] <= MAX_BROADCAST_KEYS else plan

    big_key = F.when(F.col("_pack") < 0, F.col("_key").cast("string"))
    q_side = q.join(plan, "_key").select(
        *q.columns, "_pack", big_key.alias("_gkey"),
        F.pmod(F.xxhash64("_qid"), F.col("_bq")).cast("int").alias("_qb"),
        F.explode(F.sequence(F.lit(0), F.col("_bc") - 1)).alias("_cb"))
    plan_c = plan.select(*[F.col(n).alias(n) for n in plan.columns])
    c_side = c.join(plan_c, "_key").select(
        *c.columns, "_pack", big_key.alias("_gkey"),
        F.pmod(F.xxhash64("_cid"), F.col("_bc")).cast("int").alias("_cb"),
        F.explode(F.sequence(F.lit(0), F.col("_bq") - 1)).alias("_qb"))
    group = ["_pack", "_gkey", "_qb", "_cb"]
    return q_side.groupBy(*group).cogroup(c_side.groupBy(*group))


def block_search(queries: DataFrame, candidates: DataFrame, *, k: int | str | None = 10,
                 metric: str = "l2", mode: str = "topk", eps: float = 0.0,
                 query_id_type: str = "string", id_type: str = "string",
                 block_size: int = DEFAULT_BLOCK_SIZE,
                 max_metres: float | None = None) -> DataFrame:
    """Per-block search results before the final merge.

    ``queries`` has columns ``_key, _qid, _qvec`` (and ``_k`` when ``k`` is a
    column name); ``candidates`` has ``_key, _cid, _cvec``. With
    ``max_metres``, both sides also carry ``[lat, lon]`` in ``_qpos`` and
    ``_cpos`` and only pairs at most that far apart on the ground are ranked.
    Returns ``_key, query_id, id, distance, _k, metres`` with at most k rows
    per query and candidate block (all matches within ``eps`` for
    ``mode='range'``).
    """
    if isinstance(k, str):
        q = queries.withColumn("_k", F.col(k).cast("int"))
    else:
        q = queries.withColumn("_k", F.lit(int(k or 0)).cast("int"))
    geo = max_metres is not None
    q = q.select("_key", "_qid", "_qvec", "_k", *(["_qpos"] if geo else []))
    c = candidates.select("_key", "_cid", "_cvec", *(["_cpos"] if geo else []))

    key_type = dict(queries.dtypes)["_key"]
    out_schema = pa.schema([
        pa.field("_key", _ARROW_TYPES[key_type]),
        pa.field("query_id", _ARROW_TYPES[query_id_type]),
        pa.field("id", _ARROW_TYPES[id_type]),
        pa.field("distance", pa.float64()),
        pa.field("_k", pa.int32()),
        pa.field("metres", pa.float64()),
    ])
    ddl = (f"_key {key_type}, query_id {query_id_type}, id {id_type}, distance double, _k int, "
           "metres double")
    kernel = _make_kernel(metric, mode, eps, out_schema, max_metres)
    return cogrouped_blocks(q, c, block_size).applyInArrow(kernel, ddl)


def top_k(block_rows: DataFrame, k: int | None, largest: bool = False) -> DataFrame:
    """Merge per-block winners into each query's final top k with ``rank`` from 1.

    With a literal ``k`` the filter lets Spark apply a partial per-query limit
    before the shuffle; otherwise each query's own ``_k`` is used.
    """
    order = [F.col("distance").desc() if largest else F.col("distance").asc(), F.col("id").asc()]
    w = Window.partitionBy("query_id").orderBy(*order)
    ranked = block_rows.withColumn("rank", F.row_number().over(w))
    limit = F.lit(int(k)) if isinstance(k, int) else F.col("_k")
    return ranked.filter(F.col("rank") <= limit)


def knn(queries: DataFrame, candidates: DataFrame, k: int | str = 10, metric: str = "l2",
        query_id_type: str = "string", id_type: str = "string",
        block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Exact top-k per query among candidates of the same ``_key``.

    Returns ``_key, query_id, rank, id, distance``.
    """
    rows = block_search(queries, candidates, k=k, metric=metric, query_id_type=query_id_type,
                        id_type=id_type, block_size=block_size)
    merged = top_k(rows, k if isinstance(k, int) else None, largest=(metric == "dot"))
    return merged.select("_key", "query_id", F.col("rank").cast("int").alias("rank"), "id",
                         "distance")


def vectors_as_queries(df: DataFrame, key, id_col: str = "id",
                       vec_col: str = "embedding") -> DataFrame:
    key_col = F.col(key) if isinstance(key, str) else key
    return df.select(key_col.alias("_key"), F.col(id_col).alias("_qid"),
                     F.col(vec_col).alias("_qvec"))


def vectors_as_candidates(df: DataFrame, key, id_col: str = "id",
                          vec_col: str = "embedding") -> DataFrame:
    key_col = F.col(key) if isinstance(key, str) else key
    return df.select(key_col.alias("_key"), F.col(id_col).alias("_cid"),
                     F.col(vec_col).alias("_cvec"))


def _shared(vectors: DataFrame, key) -> DataFrame:
    """The vectors that feed both sides of a self-search, computed once.

    Both sides and the block planning read the same rows; checkpointing them
    keeps the upstream work (merging extractions, quality checks) from being
    repeated for each of those reads.
    """
    cols = ["id", "embedding"] + ([key] if isinstance(key, str) else [])
    return cut_lineage(vectors.select(*cols))


def shard_knn(vectors: DataFrame, k: int = 10, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """For each vector, the k nearest vectors of its own shard (itself included)."""
    vectors = _shared(vectors, "shard")
    res = knn(vectors_as_queries(vectors, "shard"), vectors_as_candidates(vectors, "shard"),
              k=k, block_size=block_size)
    return res.select("query_id", F.col("_key").alias("shard"), "rank", "id", "distance")


def global_knn(vectors: DataFrame, k: int = 10, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """For each vector, the k nearest vectors anywhere (itself included)."""
    vectors = _shared(vectors, None)
    res = knn(vectors_as_queries(vectors, F.lit("all")),
              vectors_as_candidates(vectors, F.lit("all")), k=k, block_size=block_size)
    return res.select("query_id", "rank", "id", "distance")


# Vector entries that place a row in a cell of the search for close pairs.
CELL_ENTRIES = 4


def _cells(low: float, high: float, width: float) -> F.Column:
    """The cells that the ranges from ``low`` to ``high`` around a vector's first entries touch, as texts."""
    entries = F.slice("embedding", 1, CELL_ENTRIES)
    touched = F.transform(entries, lambda x: F.sequence(
        F.floor((x.cast("double") + low) / width), F.floor((x.cast("double") + high) / width)))
    return F.aggregate(touched, F.array(F.lit("")), lambda cells, steps: F.flatten(F.transform(
        cells, lambda cell: F.transform(steps, lambda step: F.concat(cell, step.cast("string"), F.lit(" "))))))


def range_pairs(vectors: DataFrame, eps: float, key="shard",
                block_size: int = RANGE_BLOCK_SIZE) -> DataFrame:
    """Unordered pairs of distinct ids with equal key and squared L2 distance <= eps.

    No entry of two such vectors differs by more than the distance. So a vector
    is compared only with those near it in its first entries: it is a query in
    its own cell of these, and a candidate in every cell that it is close to.
    """
    vectors = _shared(vectors, key)
    reach = math.sqrt(eps) * (1 + 1e-6) + 1e-9
    width = 4 * reach

    def placed(low: float, high: float) -> DataFrame:
        return vectors.select("id", "embedding", F.col(key).alias("_group"), F.explode(_cells(low, high, width)).alias("_cell")
                              ).withColumn("_at", F.concat("_cell", F.lit(":"), "_group"))

    rows = block_search(vectors_as_queries(placed(0.0, 0.0), "_at"), vectors_as_candidates(placed(-reach, reach), "_at"),
                        k=None, mode="range", eps=eps, block_size=block_size)
    return rows.filter(F.col("query_id") < F.col("id")).select(
        F.expr("substring(_key, instr(_key, ':') + 1)").alias("shard"), F.col("query_id").alias("id_a"),
        F.col("id").alias("id_b"), "distance")
