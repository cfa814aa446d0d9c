"""Near-duplicate embeddings by an exact range join in metric space.

Cosine similarity of at least c between unit vectors is a distance of at most
``sqrt(2 - 2c)``, so close pairs can be found with the triangle inequality.

1. Equal vectors are merged and counted; each distinct vector is compared once.
2. Some vectors become pivots, their number growing with the square root of all
   vectors. Every vector belongs to the cell of its nearest pivot. It is also sent to another cell if it may lie within
   reach of a vector there: the border between two cells is the plane halfway
   between their pivots, and only vectors within reach of it can have
   partners beyond.
3. Cells are joined independently, in blocks of bounded size. A block returns
   the number of links per vector and a spanning forest of its links, never
   all pairs. All partners of a vector meet it in its own cell.

Candidates are confirmed by their cosine in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StructField,
                               StructType, ArrayType)

from vistagrid.operators.graph import connected_components
from vistagrid.session import cut_lineage

#: A pivot's share of the square root of all distinct vectors.
PIVOT_SHARE = 1 / 32
#: Allowance for rounding in differences of squared distances.
ROUNDING = 1e-7
#: Vectors on each side of one comparison task.
BLOCK_ROWS = 4096


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one without overflow or underflow on the way."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _place(pivots: dict[int, np.ndarray], reach: float):
    """Arrow function: one row per vector and cell, ``own`` in its nearest pivot's cell."""
    def run(batches):
        for batch in batches:
            sizes = np.asarray(batch.column("size"))
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                units = _units(_matrix(part.column("vector")))
                centres = pivots.get(int(size))
                if centres is None:
                    rows, cells = np.arange(len(units)), np.zeros(len(units), np.int64)
                    own = np.ones(len(units), bool)
                else:
                    square = np.maximum(2 - 2 * units @ centres.T, 0)
                    nearest = square.argmin(axis=1)
                    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[nearest]
                    gap = square - square[np.arange(len(units)), nearest][:, None]
                    near = gap <= 2 * apart * (reach + 1e-6) + ROUNDING
                    near[np.arange(len(units)), nearest] = True
                    rows, cells = np.nonzero(near)
                    own = cells == nearest[rows]
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [taken.column("size"), pa.array(cells.astype(np.int32)), pa.array(own),
                     taken.column("id"), taken.column("copies"), taken.column("vector")],
                    names=["size", "cell", "own", "id", "copies", "vector"])
    return run


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row index reachable from each of ``n`` rows over the links ``a - b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _join_block(cosine: float):
    """Links of one block of a cell's own vectors with one block of all its vectors."""
    def run(table: pa.Table) -> pa.Table:
        probe = np.asarray(table.column("probe"))
        ids = np.asarray(table.column("id"))
        copies = np.asarray(table.column("copies"))
        units = _units(_matrix(table.column("vector")))
        left, right = np.flatnonzero(probe), np.flatnonzero(~probe)
        links, found = np.zeros(len(left), np.int64), []
        narrow = units[right].astype(np.float32)
        for at in range(0, len(left), 512):
            rows = left[at:at + 512]
            x, y = np.nonzero(units[rows].astype(np.float32) @ narrow.T >= cosine - 1e-4)
            exact = np.einsum("ij,ij->i", units[rows[x]], units[right[y]]) >= cosine
            exact &= ids[rows[x]] != ids[right[y]]
            x, y = x[exact], y[exact]
            np.add.at(links, at + x, copies[right[y]])
            found.append((rows[x], right[y]))
        a, b = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, int) for i in (0, 1))
        # A vector can stand on both sides; its id is what ties the sides together.
        names, place = np.unique(ids, return_inverse=True)
        roots = names[_forest(len(names), place[a], place[b])]
        tied = np.unique(place[np.concatenate((a, b))]) if len(a) else np.zeros(0, int)
        tied = tied[roots[tied] != names[tied]]
        hit = links > 0
        return pa.table({
            "id": np.concatenate((ids[left][hit], names[tied])),
            "links": np.concatenate((links[hit], np.zeros(len(tied), np.int64))),
            "root": np.concatenate((ids[left][hit], roots[tied]))})
    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.95) -> DataFrame:
    """Links of every vector to others with at least the given cosine similarity.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable over links) and
    ``kept`` (true for the vector that stays). Vectors that are null, empty or
    all zero, or that hold null or non-finite components, link with nothing;
    neither do vectors of different lengths or without an id. Ids are expected
    to be distinct; rows that repeat an id and its vector count as linked
    copies. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    usable = rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    classes = cut_lineage(usable.groupBy("vector").agg(F.min("id").alias("class"), F.count("*").alias("copies")))
    distinct = classes.select(F.size("vector").alias("size"), F.col("class").alias("id"), "copies", "vector")

    wanted = int(PIVOT_SHARE * math.sqrt(distinct.count())) + 1
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(wanted).select("size", "vector").collect()
    by_size: dict[int, list] = {}
    for row in sample:
        by_size.setdefault(row["size"], []).append(row["vector"])
    # Of pivots that point the same way, one is enough.
    pivots = {size: np.unique(_units(np.array(v, dtype=np.float64)).round(9), axis=0) for size, v in by_size.items()}
    reach = math.sqrt(2 - 2 * cosine)
    cells = cut_lineage(distinct.mapInArrow(_place(pivots, reach), StructType([
        StructField("size", IntegerType()), StructField("cell", IntegerType()), StructField("own", BooleanType()),
        StructField("id", LongType()), StructField("copies", LongType()),
        StructField("vector", ArrayType(DoubleType()))])))

    extent = cells.groupBy("size", "cell").agg(
        F.ceil(F.count_if("own") / BLOCK_ROWS).cast("int").alias("probes"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("targets"))
    blocked = cells.join(extent, ["size", "cell"])
    slot = F.xxhash64("id")
    probes = blocked.filter("own").select(
        "size", "cell", F.pmod(slot, F.col("probes")).cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("targets") - 1)).alias("j"), F.lit(True).alias("probe"),
        "id", "copies", "vector")
    targets = blocked.filter("probes > 0").select(
        "size", "cell", F.explode(F.sequence(F.lit(0), F.col("probes") - 1)).alias("i"),
        F.pmod(slot, F.col("targets")).cast("int").alias("j"), F.lit(False).alias("probe"),
        "id", "copies", "vector")
    found = cut_lineage(probes.unionByName(targets).groupBy("size", "cell", "i", "j").applyInArrow(
        _join_block(cosine), "id long, links long, root long"))

    labels = connected_components(found.filter("id <> root"), "id", "root")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    placed = classes.join(linked.withColumnRenamed("id", "class"), "class", "left").join(
        labels.withColumnRenamed("node", "class"), "class", "left").select(
        "vector", F.coalesce("label", "class").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    members = usable.join(placed, "vector").groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return rows.select("id").join(members, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
