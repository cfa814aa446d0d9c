"""Reading a folder tree of frame files: ``{root}/{shard}/{stem}.json`` beside ``{stem}.jpg``.

Sidecars become (path, modified_at, body) rows and images (path, modified_at,
length, content) rows, the same listings the file-ingest jobs take, so pairing,
parsing and validation are shared. A tree holds two small files a frame, so a
task lists many folders and reads many files. The frame id comes from the JSON,
not from the file name. Pass ``shard`` to read one shard folder only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistagrid.operators import files as FF
from vistagrid.sources.file_io import list_files, qualified, read_files

IMAGE_SUFFIXES = (".jpg", ".JPG", ".jpeg")


def list_tree(spark: SparkSession, root: str, shard: str | None = None
              ) -> tuple[DataFrame, DataFrame]:
    """(sidecar listing, image listing) of the tree under ``root`` (or one shard)."""
    files = list_files(spark, f"{root.rstrip('/')}/{shard}" if shard else root)
    is_image = F.lit(False)
    for suffix in IMAGE_SUFFIXES:
        is_image = is_image | F.col("path").endswith(suffix)
    sidecars = read_files(files.filter(F.col("path").endswith(".json"))).select(
        "path", "modified_at", F.col("content").cast("string").alias("body"))
    return sidecars, read_files(files.filter(is_image))


def read_frame_pairs(spark: SparkSession, root: str, shard: str | None = None) -> DataFrame:
    """Frame records of every valid JSON and JPEG pair of the tree."""
    sidecars, images = list_tree(spark, root, shard)
    classified = FF.classify_file_pairs(sidecars, images, qualified(spark, root))
    return FF.accepted_file_frames(classified)
