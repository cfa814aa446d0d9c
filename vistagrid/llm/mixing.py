"""Mix sources to target weights by systematic sampling.

Within a source, every document is expected equally often: the source's target
over its size. Those expectations are summed along the source's documents in
random order, one random offset is added, and a document is taken once for
each integer that the sum passes on it. A few long documents can decide how many
words a source gives, so several orders and offsets are drawn and the best is used.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vistagrid.operators.ordering import with_positions
from vistagrid.session import cut_lineage

#: Draws of an order and an offset per source; the one nearest to the target is used.
DRAWS = 64
#: A factor without a common divisor with the number of rows turns one order into another.
STRIDES = (1, 1_000_003, 1_000_033, 1_000_037, 1_000_039, 1_000_081, 1_000_099, 1_000_117)
MAX_REPEATS = 3


def share_out(sizes: list[int], weights: list[int], most: int = MAX_REPEATS) -> list[Fraction]:
    """Targets that add up to all sizes, by weight, none above ``most`` times its size.

    What a source cannot take goes to the others by weight, until none is above.
    """
    targets = [Fraction(0)] * len(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size > 0]
    left = Fraction(sum(sizes))
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if unit * weights[i] > most * sizes[i]]
        for i in full or open_sources:
            targets[i] = Fraction(most * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        open_sources = [i for i in open_sources if i not in full] if full else []
    return targets


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Sources in ascending order, null last, have the given weights in turn. The
    mix is as large as all documents together, counted in words.

    Returns one row per input row: ``id_col``, ``size`` (words of the text, 0
    for null), ``source_size``, ``target`` (words wanted from its source),
    ``taken`` (copies times size) and ``copies`` (0 to 3). The same input gives
    the same mix. Repeated rows count as separate documents. Documents without
    words are never taken. One row per source reaches the driver; other
    columns are ignored.
    """
    spark = docs.sparkSession
    sized = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("long").alias("size")))
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("words"), F.count_if(F.col("size") > 0).alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    targets = share_out([r["words"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))])
    plan = spark.createDataFrame(
        [(i, r["source"], r["words"], float(t), float(t / r["words"]) if r["words"] else 0.0,
          r["n"], [p if r["n"] % p else 1 for p in STRIDES])
         for i, (r, t) in enumerate(zip(totals, targets))],
        "place int, name string, source_size long, target double, rate double, n long, strides array<long>")

    placed = sized.join(plan, sized["source"].eqNullSafe(plan["name"])).drop("source", "name")
    used = placed.filter("size > 0").withColumn("key", F.xxhash64(F.lit(seed), "id"))
    ordered = cut_lineage(with_positions(used, ["key", "id", "size"], ["place"], out="turn"))

    def copies(k: Column) -> Column:
        stride = F.get("strides", F.pmod(k, F.lit(len(STRIDES))))
        at = F.pmod(F.col("turn") * F.pmod(stride, "n"), "n")
        offset = F.pmod(F.xxhash64(F.lit(seed), "place", k), F.lit(4096)) / 4096
        return F.floor((at + 1) * F.col("rate") + offset) - F.floor(at * F.col("rate") + offset)

    tried = ordered.groupBy("place", "target").agg(
        *[F.sum(F.col("size") * copies(F.lit(k))).alias(f"words{k}") for k in range(DRAWS)])
    nearest = tried.select(F.col("place").alias("at_place"), F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"words{k}") - F.col("target")).alias("off"), F.lit(k).alias("k"))
        for k in range(DRAWS)]))["k"].alias("k"))
    taken = ordered.join(nearest, ordered["place"] == nearest["at_place"]).withColumn(
        "copies", copies(F.col("k")).cast("long"))
    columns = ["id", "size", "source_size", "target", "copies"]
    return taken.select(*columns).unionByName(
        placed.filter("size = 0").withColumn("copies", F.lit(0).cast("long")).select(*columns)).withColumn(
        "taken", F.col("copies") * F.col("size")).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "taken", "copies")
