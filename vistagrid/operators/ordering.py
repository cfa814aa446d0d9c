"""Positions in a sorted order, computed without putting a whole group in one task.

``Window.partitionBy(group).orderBy(...)`` numbers rows in one task per group,
which fails when one shard holds a large share of all rows. Here rows are
range-partitioned on (group, order) so a crowded group spans many tasks
(slices). Within a sorted slice the groups are contiguous, and only a
slice's first group can have rows in earlier slices, so each slice needs a
single offset: the rows of its first group in earlier slices. That table has
one row per slice and is shipped with the tasks; each slice is then numbered
in one streaming pass over its sorted Arrow batches, with no further shuffle.
When the group sizes are wanted as well, they come from a per-slice count
table joined back to the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vistagrid.session import cut_lineage


def _numberer(group: list[str], offsets: dict, out: str):
    """Arrow function numbering the rows of each group within one sorted slice."""
    def run(batches):
        last_key, next_pos = None, 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                yield batch.append_column(out, pa.array([], pa.int64()))
                continue
            change = np.zeros(n, dtype=bool)
            cols = [np.asarray(batch.column(g).to_pylist(), dtype=object) for g in group]
            for c in cols:
                change[1:] |= c[1:] != c[:-1]
            first_key = tuple(c[0] for c in cols)
            continues = last_key is not None and first_key == last_key
            change[0] = not continues
            idx = np.arange(n)
            starts = np.maximum.accumulate(np.where(change, idx, 0))
            pos = (idx - starts).astype(np.int64)
            later = np.nonzero(change[1:])[0]
            head_end = int(later[0]) + 1 if len(later) else n
            if continues:
                pos[:head_end] += next_pos
            elif last_key is None:
                slice_id = batch.column("_slice")[0].as_py()
                pos[:head_end] += offsets.get(slice_id, 0)
            last_key = tuple(c[-1] for c in cols)
            next_pos = int(pos[-1]) + 1
            yield batch.append_column(out, pa.array(pos, pa.int64()))
    return run


def with_positions(df: DataFrame, order: list[str], group: list[str] | None = None,
                   out: str = "pos", size_col: str | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` within ``group``.

    ``order`` must be unique within a group so positions are deterministic.
    With ``size_col`` the group's row count is added as well. The range
    partitioning is checkpointed so every use sees the same slices.
    """
    group = list(group or [])
    keys = group + list(order)
    ranged = cut_lineage(
        df.repartitionByRange(*keys).withColumn("_slice", F.spark_partition_id()))
    counts = ranged.groupBy("_slice", *group).agg(F.count("*").alias("_cnt"))
    # Rows of the same group in earlier slices; a group has at most one row per slice here.
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    running = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    first = F.struct(*[F.col(g) for g in group], "_off")
    offs = running.groupBy("_slice").agg(F.min(first)["_off"].alias("_off"))
    # One row per slice: bounded by the number of partitions, not by the data.
    offsets = {r["_slice"]: int(r["_off"]) for r in offs.collect()}
    schema = StructType(ranged.schema.fields + [StructField(out, LongType(), False)])
    numbered = ranged.sortWithinPartitions(*keys).mapInArrow(
        _numberer(group, offsets, out), schema)
    if size_col and group:
        sizes = counts.groupBy(*group).agg(F.sum("_cnt").alias(size_col))
        numbered = numbered.join(sizes, group)
    elif size_col:
        total = counts.agg(F.sum("_cnt")).first()[0] or 0
        numbered = numbered.withColumn(size_col, F.lit(int(total)).cast("long"))
    return numbered.drop("_slice")
