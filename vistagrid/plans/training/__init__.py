"""Jobs of the alignment training: checkpoints, batches, losses, pose embeddings.

The pose encoder is a two-layer ReLU network (16 -> 32 -> 64) whose tensors
are stored one row per tensor in ``model_tensors``; image embeddings are the
stored frame vectors. A checkpoint's weights are a few thousand numbers, so
they travel to the executors inside the task closure; the data never comes
to the driver.
"""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistagrid.operators import knn
from vistagrid.operators import alignment as A
from vistagrid.operators.files import one_row_per_frame_id
from vistagrid.operators.ordering import with_positions
from vistagrid.operators.vectors import l2_normalize, with_quality
from vistagrid.operators.images import square_means
from vistagrid.plans.files import file_frames
from vistagrid.plans.images import frame_tensors
from vistagrid.plans.vectors import current_vectors
from vistagrid.session import cut_lineage, work_dir
from vistagrid.sources import frames_store
from vistagrid.sources.tables import read_table, TABLE_SCHEMAS

BATCH_SIZE = 16
WORLD_SIZE = 4
EPOCHS = 3
SEED = 0
TOP_K = 10
# Runs whose weights are handled by one pass over the frames.
RUNS_PER_PASS = 64
# Numbers below this one can be multiplied through the pose encoder without overflow.
MODERATE = 1e30


def _tensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_tensors")


def _pose_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_frames(spark, tables_dir).select("json_path", "id", "shard", "pose")


def _finite(v: str) -> F.Column:
    return F.forall(F.col(v), lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) != F.lit(float("inf"))))


def _normalized_usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    ok = with_quality(current_vectors(spark, tables_dir)).filter(F.col("status") == "ok")
    return l2_normalize(ok.select("id", "shard", "embedding"))


CHECKPOINT_DDL = ("run_id string, epoch int, kind string, name string, shape array<int>, "
                  "values array<double>, loss double, step bigint")
TRAIN_LOG_DDL = ("run_id string, epoch int, steps int, pairs bigint, avg_loss double, "
                 "epoch_time_sec double, throughput double")


def _alignment_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File frames, one per id, whose image decodes: id, flattened pose and the image encoder's inputs."""
    frames = one_row_per_frame_id(frame_tensors(spark, tables_dir, square_means).select(
        "id", "json_path", "pose", "image"))
    return cut_lineage(frames.select("id", F.flatten("pose").alias("x"),
                                     F.col("image").cast("array<double>").alias("squares")))


def _own_tensors(spark: SparkSession, out: str) -> DataFrame:
    """The checkpoints stored below ``out``; none if nothing was stored yet."""
    path = f"{out}/checkpoints"
    if not frames_store.path_exists(spark, path):
        return spark.createDataFrame([], TABLE_SCHEMAS["model_tensors"])
    return spark.read.schema(TABLE_SCHEMAS["model_tensors"]).parquet(path)
