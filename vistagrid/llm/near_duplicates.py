"""Near-duplicate documents by bottom-k sketches of their word shingles.

Each document becomes the set of hashes of its five-word shingles; its sketch
holds the k smallest. Because every document uses the same hash, two sketches
together hold the k smallest hashes of the union, and the share of those that
both documents have estimates their Jaccard similarity.

1. Documents with equal shingle sets form a class; one of them stands for it.
2. Retained values are turned into inverted lists. Two similar documents share
   many retained values, so each document only enters the lists of its rarest
   ones, few enough to leave out a common passage and many enough that two
   similar documents still meet.
3. In each list, the document with the most widespread values is the hub, and
   every member is compared with it. This ties a group of thousands of copies
   together with one comparison a member.
4. Documents that a list still holds in different components get larger
   sketches and new lists. Most documents drop out here: one with enough text
   of its own cannot be similar to any other. Of lists with the same members,
   one is kept. Members of different components meet in blocks of bounded size,
   together with their full shingle sets. A block only returns links that tie
   components together, at most one a member.

Every comparison passes the estimate from the union of both sketches before the
full shingle sets decide. The estimate keeps a pair at the threshold with a
probability above 0.99999.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, LongType, StringType, StructField,
                               StructType)

from vistagrid.llm.hashing import shingle_set
from vistagrid.operators.graph import connected_components
from vistagrid.session import cut_lineage

#: Values kept per document, in the first and the larger sketches, and the part of the wanted
#: similarity that a sample of so many values shows at least.
RETAINED, LEAST_SEEN = 32, 0.5
DETAILED, LEAST_DETAILED = 256, 0.8
#: Lists that a document enters by its smallest values in the second round. Of the smallest values
#: of two similar documents, each is common to both with a probability of at least 0.75.
LISTED = 12
#: Members of a list on each side of one comparison task, and bytes of their shingle sets.
BLOCK_ROWS = 2048
BLOCK_BYTES = 8 << 20
#: Values compared at a time within a block.
BLOCK_VALUES = 8192


def _profiler(width: int, retained: int):
    """Arrow function: number of shingles, digest of the whole set and sketch of each text."""
    import hashlib

    def run(batches):
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for text in batch.column(1):
                grams = shingle_set(text.as_py(), width)
                sizes.append(len(grams))
                digests.append(hashlib.md5(grams.tobytes()).hexdigest() if len(grams) else None)
                sketches.append(grams[:retained].view(np.int64))
            lengths = np.fromiter((len(s) for s in sketches), np.int32, len(sketches))
            offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            flat = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                names=["node", "n_shingles", "digest", "sketch"])
    return run


def _gram_sets(width: int):
    """Arrow function: the full shingle set of each text, and the larger sketch."""
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                grams = [shingle_set(t.as_py(), width) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(g) for g in grams], pa.int64()),
                     pa.array([g[:DETAILED].view(np.int64) for g in grams], pa.list_(pa.int64())),
                     pa.array([g.tobytes() for g in grams], pa.binary())],
                    names=["node", "n", "sketch", "grams"])
    return run


def _confirm(percent: int):
    """Arrow function keeping pairs with 100 * intersection >= percent * union of full sets."""
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a_grams"), batch.column("b_grams")):
                x = np.frombuffer(a.as_py(), np.uint64)
                y = np.frombuffer(b.as_py(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _needed(size: Column, whole: Column, percent: int, least: float) -> Column:
    """Of ``size`` values, how many a similar document has too; fewer if they are only a sample."""
    return F.ceil(size * F.when(whole, F.lit(percent)).otherwise(F.lit(percent * least)) / 100)


def _side(rows: DataFrame, side: str) -> DataFrame:
    """``rows`` with all columns prefixed by the side of a pair; ``node`` becomes the side itself."""
    return rows.select(*[F.col(c).alias(side if c == "node" else f"{side}_{c}") for c in rows.columns])


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int, retained: int, least: float) -> DataFrame:
    """Pairs ``a, b`` of which the smallest values of both together are often common to both."""
    both = pairs.join(_side(sketches, "a"), "a").join(_side(sketches, "b"), "b")
    union = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, retained)
    common = F.size(F.array_intersect(F.array_intersect(union, "a_sketch"), "b_sketch"))
    return both.filter(common * 100 >= F.size(union) * percent * least).select("a", "b")


def _confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose full shingle sets are similar enough."""
    grams = sets.select("node", "grams")
    kind = pairs.schema["a"].dataType
    return cut_lineage(pairs.join(_side(grams, "a"), "a").join(
        _side(grams, "b"), "b").select("a", "b", "a_grams", "b_grams").mapInArrow(
        _confirm(percent), StructType([StructField("a", kind), StructField("b", kind)])))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75, width: int = 5, retained: int = RETAINED) -> DataFrame:
    """Component of near-duplicates of every document.

    Returns one row per input row: ``id_col``, ``n_shingles`` (distinct
    shingles of the text), ``component_id`` (smallest id reachable over links
    of at least ``percent`` % Jaccard similarity) and ``kept`` (true for the
    document that stays). Other columns of ``docs`` are ignored.

    A text of fewer than ``width`` words has one shingle, all its words. Null
    texts and texts without words have none and link with nothing. Rows that
    repeat an id are one document: they get the same component, linked by any
    of their texts. A null id links with nothing and is kept.
    """
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["node"].dataType
    profile = cut_lineage(texts.mapInArrow(_profiler(width, retained), StructType([
        StructField("node", kind), StructField("n_shingles", LongType()),
        StructField("digest", StringType()), StructField("sketch", ArrayType(LongType()))])))

    usable = profile.filter(F.col("digest").isNotNull() & F.col("node").isNotNull())
    firsts = usable.groupBy("digest").agg(F.min("node").alias("class"))
    members = cut_lineage(usable.select("node", "digest").join(firsts, "digest")
                          .select("node", "class", "digest"))
    heads = members.filter(F.col("node") == F.col("class")).select("node", "digest").distinct()
    sketches = usable.join(heads, ["node", "digest"], "left_semi").select("node", "sketch")

    lists = cut_lineage(_inverted_lists(sketches, percent, retained, LEAST_SEEN))
    sets = cut_lineage(texts.join(lists.select("node").distinct(), "node", "left_semi").mapInArrow(
        _gram_sets(width), StructType([
            StructField("node", kind), StructField("n", LongType()), StructField("sketch", ArrayType(LongType())),
            StructField("grams", BinaryType())])))

    hubs = lists.groupBy("value").agg(F.max(F.struct("spread", "node")).alias("hub"),
                                      F.count("*").alias("members")).filter("members > 1")
    to_hub = lists.join(hubs, "value").select(
        F.col("node").alias("a"), F.col("hub.node").alias("b")).filter("a <> b").distinct()
    links = _confirmed_links(_likely(to_hub, sketches, percent, retained, LEAST_SEEN), sets, percent)
    labels = connected_components(links, "a", "b", rounds=2)  # enough to spare most comparisons

    undecided = _in_several_components(lists, labels).select("node").distinct()
    detailed = sets.join(undecided, "node", "left_semi")
    new_lists = _inverted_lists(detailed.select("node", "sketch"), percent, DETAILED, LEAST_DETAILED, LISTED)
    links = links.unionByName(_links_between_components(new_lists, labels, detailed, percent))
    # An id that has several texts belongs to the class of each.
    several = members.groupBy("node").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter(
        "low <> high").select("node")
    ties = members.join(several, "node").select(F.col("node").alias("a"), F.col("class").alias("b")).filter("a <> b")
    labels = connected_components(links.unionByName(ties), "a", "b")

    placed = members.groupBy("node").agg(F.min("class").alias("class")).join(
        labels.select(F.col("node").alias("class"), "label"), "class", "left").select(
        "node", F.coalesce("label", "class").alias("component_id"))
    return profile.select("node", "n_shingles").join(placed, "node", "left").select(
        F.col("node").alias(id_col), "n_shingles",
        F.coalesce("component_id", "node").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("node"), F.lit(True)).alias("kept"))


def _inverted_lists(sketches: DataFrame, percent: int, retained: int, least: float,
                    listed: int | None = None) -> DataFrame:
    """``value, node, spread``: each document under the rarest of its retained values.

    Values are ordered by how many documents retain them. Documents that share
    m of s values meet in one of the s - m + 1 rarest of each; values that no
    other document has need no list, and a document with too few common values
    needs none at all. ``spread`` is the number of documents sharing the
    document's values, summed. With ``listed``, a document enters the lists of
    so many of its smallest common values instead.
    """
    values = sketches.select("node", F.size("sketch").alias("s"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("holders")).filter("holders > 1")
    per_doc = values.join(shared, "value").groupBy("node", "s").agg(
        F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("common"),
        F.sum("holders").alias("spread"))
    # Sets this small, and all sets similar to them, are retained whole.
    needed = _needed(F.col("s"), F.col("s") * 100 < retained * percent, percent, least)
    found = per_doc.withColumn("most", (F.size("common") - needed + 1).cast("int")).filter("most > 0")
    entered = (F.slice(F.array_sort("common.value"), 1, listed) if listed
               else F.slice("common.value", F.lit(1), F.col("most")))
    return found.select(F.explode(entered).alias("value"), "node", "spread")


def _in_several_components(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of the lists whose members are in different components, with the largest one as ``main``."""
    placed = lists.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    parts = placed.groupBy("value", "label").agg(F.count("*").alias("size"))
    mixed = parts.groupBy("value").agg(F.max(F.struct("size", "label"))["label"].alias("main"),
                                       F.count("*").alias("parts")).filter("parts > 1").select("value", "main")
    return placed.join(mixed, "value")


def _one_of_equal_lists(rows: DataFrame) -> DataFrame:
    """Rows of one list for each set of members; near copies share many lists that say the same."""
    digest = [F.expr(f"bit_xor(xxhash64(node, {salt}))").alias(f"digest{salt}") for salt in (0, 1)]
    kept = rows.groupBy("value").agg(*digest, F.count("*").alias("members")).groupBy(
        "digest0", "digest1", "members").agg(F.min("value").alias("value"))
    return rows.join(kept.select("value", "members"), "value")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets are similar enough, first by their union's sketch, then exactly."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    values, seen = np.unique(np.concatenate((a[:DETAILED], b[:DETAILED])), return_counts=True)
    if 100 * (seen[:DETAILED] > 1).sum() < percent * LEAST_DETAILED * min(DETAILED, len(values)):
        return False
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _tie_components(percent: int):
    """Arrow function: links that tie components together in the lists of one block."""
    def tie(component: np.ndarray, grams: list, left: np.ndarray, right: np.ndarray):
        """Links between the list's rows, given the rows' components, which are merged in place."""
        sketches = [g[:DETAILED] for g in grams]
        _, at, seen = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
        rows = np.repeat(np.arange(len(grams)), [len(s) for s in sketches])[seen[at] > 1]
        columns = (np.cumsum(seen > 1) - 1)[at[seen[at] > 1]]
        both = np.zeros((len(left), len(right)), dtype=np.float32)
        width = int(columns.max(initial=-1)) + 1
        for start in range(0, width, BLOCK_VALUES):
            here = (columns >= start) & (columns < start + BLOCK_VALUES)
            holds = np.zeros((len(grams), min(BLOCK_VALUES, width - start)), dtype=np.float32)
            holds[rows[here], columns[here] - start] = 1
            both += holds[left] @ holds[right].T
        n = np.array([len(g) for g in grams])
        n, m = n[left][:, None], n[right][None, :]
        # Where both sketches are whole sets, this decides; else it leaves out what the union's sketch would.
        likely = np.where((n <= DETAILED) & (m <= DETAILED), 100 * both >= percent * (n + m - both),
                          100 * both >= percent * LEAST_DETAILED * np.minimum(np.maximum(n, m), DETAILED))
        x, y = np.nonzero(likely & (component[left][:, None] != component[right][None, :]))
        for i in np.argsort(-both[x, y], kind="stable"):
            a, b = left[x[i]], right[y[i]]
            if component[a] != component[b] and _similar(grams[a], grams[b], percent):
                component[component == component[b]] = component[a]
                yield a, b

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("value").combine_chunks()
        value, probe, node = (np.asarray(table.column(c)) for c in ("value", "probe", "node"))
        component = np.unique(np.asarray(table.column("label")), return_inverse=True)[1]
        grams = [np.frombuffer(g.as_buffer(), np.uint64) for g in table.column("grams")]
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(value)) + 1, [len(value)]))
        found = []
        for begin, end in zip(cuts[:-1], cuts[1:]):
            left, right = np.flatnonzero(probe[begin:end]), np.flatnonzero(~probe[begin:end])
            if len(left) and len(right):
                merged = component[begin:end].copy()
                found += [(begin + a, begin + b) for a, b in tie(merged, grams[begin:end], left, right)]
                # What one list ties together needs no comparison in the next ones.
                for old, new in set(zip(component[begin:end].tolist(), merged.tolist())):
                    if old != new:
                        component[component == old] = new
        a, b = node[np.array(found, dtype=np.int64).reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})
    return run


def _links_between_components(lists: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between members that a list holds in different components.

    The members of each list's largest component already belong together, so
    each pair has at least one member outside it. Long lists are compared block
    by block, short ones are packed together.
    """
    rows = cut_lineage(_one_of_equal_lists(_in_several_components(lists.drop("spread"), labels)).join(
        sets.select("node", "n"), "node"))
    # A row's share of a block: by number or by the bytes of its set, whichever is more.
    share = F.greatest(F.lit(1 / BLOCK_ROWS), F.col("n") * 8 / BLOCK_BYTES)
    packs = int(rows.agg(F.sum(share)).first()[0] or 0) + 1
    blocks = lambda condition: F.ceil(F.sum(F.when(condition, share).otherwise(0.0))).cast("int")
    extent = rows.groupBy("value").agg(
        F.sum(share).alias("total"), blocks(F.col("label") != F.col("main")).alias("probes"),
        blocks(F.lit(True)).alias("targets"))
    placed = rows.join(extent, "value").withColumn(
        "pack", F.when(F.col("total") > 1 / 16, F.col("value")).otherwise(F.pmod("value", F.lit(packs))))
    slot = F.xxhash64("node")
    columns = ["value", "pack", "node", "label"]
    probes = placed.filter("label <> main").select(
        *columns, F.lit(True).alias("probe"), F.pmod(slot, "probes").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("targets") - 1)).alias("j"))
    targets = placed.select(
        *columns, F.lit(False).alias("probe"), F.explode(F.sequence(F.lit(0), F.col("probes") - 1)).alias("i"),
        F.pmod(slot, "targets").cast("int").alias("j"))
    kind = lists.schema["node"].dataType
    return cut_lineage(probes.unionByName(targets).join(sets.select("node", "grams"), "node").groupBy(
        "pack", "i", "j").applyInArrow(_tie_components(percent), StructType([StructField("a", kind), StructField("b", kind)])))
