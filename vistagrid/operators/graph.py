"""Connected components of an edge table by iterated minimum-label propagation.

Each node starts with its own id as label. Every round, each node takes the
smallest label among itself and its neighbours, and then the label of its
label (pointer jumping), which halves path lengths. The loop ends when no
label changes. A round is two joins and a hash aggregation; every node is also
its own neighbour, so the aggregation sees its earlier label as well. The
labels are checkpointed to the shared checkpoint folder every round so the
plan stays small and a lost executor does not replay earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistagrid.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         rounds: int | None = None) -> DataFrame:
    """Component label (the smallest node id) of every node that has an edge.

    Returns ``node, label``. Labels only ever decrease, so the rounds end.
    After a given number of ``rounds``, nodes of equal label are connected, but
    a component may still have several labels.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    und = cut_lineage(ends.select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
        F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))).alias("e")).select("e.*").distinct())
    labels = und.groupBy("a").agg(F.min("b").alias("label")).withColumnRenamed("a", "node")
    done = 0
    while True:
        step = und.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(
            F.min("label").alias("label"), F.max(F.when(F.col("a") == F.col("b"), F.col("label"))).alias("old"))
        jumped = cut_lineage(step.join(
            step.select(F.col("a").alias("l_node"), F.col("label").alias("l_label")),
            F.col("label") == F.col("l_node")).select(
            F.col("a").alias("node"), F.col("l_label").alias("label"), "old"))
        labels, done = jumped.select("node", "label"), done + 1
        if done == rounds or jumped.filter("label <> old").isEmpty():
            return labels
