"""Losses of whole batches, against the loss worked out from every single logit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vistagrid.functions import vectors as V


def _pairs(spark):
    # Vectors made up for the test: batches of 1, 2 and 16 pairs.
    rng = np.random.default_rng(5)
    rows = [(f"b{n}", f"{i:02d}", rng.normal(size=4).tolist(), rng.normal(size=4).tolist())
            for n in (1, 2, 16) for i in range(n)]
    return spark.createDataFrame(rows, "batch_id string, id string, v array<double>, p array<double>")


def test_a_norm_is_worked_out_once_per_vector(spark):
    # Vectors made up for the test; the counter column changes each time it is worked out.
    df = spark.createDataFrame([([1.0] * 8,)], "v array<double>").withColumn("n", F.rand(1) + 1)
    assert len(set(df.select(V.each_over("v", F.col("n")).alias("v")).first()["v"])) == 1
