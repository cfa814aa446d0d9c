"""Hard negatives for contrastive training, found with exact integer scores.

An anchor's positives are its most similar rows of the same label; its hard
negatives are rows of other labels that score almost as high as a positive.
Scores are inner products of components rounded down to integers, so they are
exact and ties are real ties.

Scoring follows the method of the Four Russians. The dimensions are cut into
groups of eight. For every group, a table holds the sums of all 256 subsets of
an anchor's eight components. A candidate's components are written in binary;
the bits of one place value (a bit plane) make one byte a group, which picks
the subset sum to add. Planes are added from the highest to the lowest, with
the sum doubled in between, so no multiplication is needed.

Anchors and candidates meet in blocks of bounded size. First anchors meet the
rows of their own label, then all rows; a block returns a few rows per anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vistagrid.session import cut_lineage

#: Anchors and candidates that meet in one task, and anchors that share one set of tables.
ANCHOR_ROWS = 2048
BLOCK_ROWS = 4096
TABLE_ROWS = 128
#: Scaled components stay below this, so that scores fit 64 bits.
LARGEST = 1 << 24


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as rows, filled up with zeros to a common multiple of eight."""
    lists = column.combine_chunks()
    lengths = np.asarray(lists.value_lengths(), dtype=np.int64)
    out = np.zeros((len(lists), -(-int(lengths.max(initial=1)) // 8) * 8), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.asarray(lists.flatten())
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, the sum of the chosen components.

    ``anchors`` has one row per anchor; the result is indexed by group, byte and anchor.
    """
    groups = anchors.shape[1] // 8
    sums = np.zeros((groups, 256, len(anchors)), dtype=anchors.dtype)
    for group in range(groups):
        for bit in range(8):
            half = 1 << bit
            sums[group, half:2 * half] = sums[group, :half] + anchors[:, 8 * group + bit]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Two's complement bits of all components, one byte for eight dimensions.

    Indexed by plane (the lowest place value first), group and row.
    """
    places = max(int(rows.max(initial=0)).bit_length(), int(-1 - rows.min(initial=0)).bit_length()) + 1
    return np.stack([np.packbits((rows >> place & 1).astype(np.uint8), axis=1, bitorder="little").T
                     for place in range(places)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner product of every row (by its planes) with every anchor (by its sums)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), dtype=sums.dtype)
    picked = np.empty_like(total)
    for place in range(len(planes) - 1, -1, -1):
        total <<= 1
        for group, chosen in zip(sums, planes[place]):
            total += np.take(group, chosen, axis=0, out=picked, mode="clip")
        if place == len(planes) - 1:  # the sign's place counts negative
            np.negative(total, out=total)
    return total


def _scored(anchors: np.ndarray, rows: np.ndarray):
    """Yield the position of each anchor with its scores against ``rows``."""
    planes = bit_planes(rows)
    largest = np.abs(anchors).sum(axis=1).max(initial=0) << len(planes)
    kind = np.int32 if largest < 1 << 31 else np.int64
    for start in range(0, len(anchors), TABLE_ROWS):
        part = scores(subset_sums(anchors[start:start + TABLE_ROWS].astype(kind)), planes)
        for at, column in enumerate(np.ascontiguousarray(part.T), start):
            yield at, column.astype(np.int64)


def _sides(table: pa.Table):
    """Anchors and candidates of a block as (ids, labels, components, table), ids ascending."""
    table = table.sort_by("id")
    is_anchor = table.column("is_anchor")
    labels = table.column("label").combine_chunks().dictionary_encode().indices
    table = table.append_column("code", labels)
    for flag in (True, False):
        side = table.filter(is_anchor if flag else pc.invert(is_anchor))
        yield (np.asarray(side.column("id")), np.asarray(side.column("code")),
               _matrix(side.column("vector")) if side.num_rows else np.zeros((0, 8), np.int64), side)


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def _best(values: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` largest values, earlier positions first among equals."""
    if len(values) > count:
        least = np.partition(values, len(values) - count)[len(values) - count]
        at = np.flatnonzero(values >= least)
    else:
        at = np.arange(len(values))
    return at[np.argsort(-values[at], kind="stable")][:count]


def _find_positives(count: int):
    """Arrow function: the best rows of its own label for each anchor of a block."""
    def run(table: pa.Table) -> pa.Table:
        (ids, labels, anchors, _), (row_ids, row_labels, rows, _) = _sides(table)
        anchors, rows = _same_width(anchors, rows)
        found = [np.zeros((3, 0), np.int64)]
        for label in np.unique(labels):
            mine, same = np.flatnonzero(labels == label), np.flatnonzero(row_labels == label)
            for at, score in _scored(anchors[mine], rows[same]):
                other = np.flatnonzero(row_ids[same] != ids[mine[at]])
                best = other[_best(score[other], count)]
                found.append(np.stack([np.full(len(best), ids[mine[at]]), row_ids[same[best]], score[best]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found, axis=1))))
    return run


def _find_negatives(count: int, percent: int):
    """Arrow function: the best rows of other labels below each positive score of a block's anchors."""
    def run(table: pa.Table) -> pa.Table:
        (ids, labels, anchors, side), (row_ids, row_labels, rows, _) = _sides(table)
        anchors, rows = _same_width(anchors, rows)
        bounds = side.column("bounds").to_pylist()
        found = [np.zeros((4, 0), np.int64)]
        for at, score in _scored(anchors, rows):
            near = np.flatnonzero((row_labels != labels[at]) & (score <= max(bounds[at]))
                                  & (100 * score >= percent * min(bounds[at])))
            for bound in bounds[at]:
                fits = near[(score[near] <= bound) & (100 * score[near] >= percent * bound)]
                best = fits[_best(score[fits], count)]
                found.append(np.stack([np.full(len(best), ids[at]), np.full(len(best), bound),
                                       row_ids[best], score[best]]))
        return pa.table(dict(zip(("anchor_id", "positive_score", "negative_id", "negative_score"),
                                 np.concatenate(found, axis=1))))
    return run


def _first(rows: DataFrame, count: int, keys: list[str], score: str, row_id: str) -> DataFrame:
    """The ``count`` highest scores for each key, ties by the smaller id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 5,
                        percent: int = 80, scale: int = 256) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's best positives.

    ``anchors`` is a condition that tells which rows are anchors. Components
    count as ``floor(scale * x)``. An anchor's positives are its ``positives``
    best rows of the same label. For each of them, the ``negatives`` best rows
    of other labels are returned that score at most as much as the positive
    and at least ``percent`` % of it. Higher scores come first, ties by the
    smaller id; fewer rows are returned where there are not enough.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.

    Rows without an id, a label or a vector take no part, nor do vectors with
    null or non-finite components or with a scaled component of 2**24 or more.
    Shorter vectors count as filled up with zeros. Rows that repeat an id count
    once, by their smallest label and vector. Other columns are ignored.
    """
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * scale)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          scaled.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull()
                       & F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select(
        "id", "row.label", F.transform("row.vector", lambda x: F.floor(x).cast("int")).alias("vector"),
        "row.is_anchor")
    rows = cut_lineage(rows)
    slot = F.xxhash64("id")

    # Rare labels share a pack; a frequent one is a pack of its own, cut into blocks.
    extent = rows.groupBy("label").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"),
        F.ceil(F.count_if("is_anchor") / ANCHOR_ROWS).cast("int").alias("anchor_blocks")).filter("anchor_blocks > 0")
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    packs = sizes["rows"] // BLOCK_ROWS + 1
    placed = rows.join(extent, "label").withColumn("pack", F.when(
        (F.col("blocks") == 1) & (F.col("anchor_blocks") == 1), F.pmod(F.xxhash64("label"), F.lit(packs)).cast("string"))
        .otherwise(F.concat(F.lit("label "), F.col("label").cast("string"))))
    columns = ["pack", "id", "label", "vector"]
    meeting = placed.filter("is_anchor").select(
        *columns, F.lit(True).alias("is_anchor"), F.pmod(slot, "anchor_blocks").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j")).unionByName(placed.select(
            *columns, F.lit(False).alias("is_anchor"),
            F.explode(F.sequence(F.lit(0), F.col("anchor_blocks") - 1)).alias("i"),
            F.pmod(slot, "blocks").cast("int").alias("j")))
    best = _first(meeting.groupBy("pack", "i", "j").applyInArrow(
        _find_positives(positives), "anchor_id long, positive_id long, positive_score long"),
        positives, ["anchor_id"], "positive_score", "positive_id").drop("rank")
    # Nothing lies between a negative score and a part of it.
    best = cut_lineage(best.filter("positive_score >= 0"))

    bounds = best.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("bounds"))
    anchor_blocks = sizes["anchors"] // ANCHOR_ROWS + 1
    meeting = rows.join(bounds, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", "bounds", F.lit(True).alias("is_anchor"),
        F.pmod(slot, F.lit(anchor_blocks)).alias("i"),
        F.explode(F.sequence(F.lit(0), F.lit(packs - 1))).alias("j")).unionByName(rows.select(
            "id", "label", "vector", F.lit(None).cast("array<long>").alias("bounds"), F.lit(False).alias("is_anchor"),
            F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("i"),
            F.pmod(slot, F.lit(packs)).alias("j")))
    hard = _first(meeting.groupBy("i", "j").applyInArrow(
        _find_negatives(negatives, percent),
        "anchor_id long, positive_score long, negative_id long, negative_score long"),
        negatives, ["anchor_id", "positive_score"], "negative_score", "negative_id")
    return best.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id",
        "positive_score", "negative_score")
