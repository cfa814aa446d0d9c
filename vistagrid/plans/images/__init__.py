"""Jobs over frame images: decode and transform them, and encode them into stored embeddings."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from vistagrid.operators import files as FF
from vistagrid.operators import images as IM
from vistagrid.operators.vectors import DEFAULT_DIM, with_quality
from vistagrid.session import cut_lineage
from vistagrid.sources import frames_store, vector_store
from vistagrid.sources.tables import read_table

SAMPLE_SIZE = 32


def preprocess_image_rows(spark: SparkSession, images: DataFrame, work_folder: str | None = None,
                          transform=IM.normalised, encoder: IM.ImageEncoder | None = None) -> DataFrame:
    """(path, status, tensor) for rows of (path, content) holding encoded image bytes, one row a path.

    With an ``encoder``, ``tensor`` is the unit vector that it gives the image.
    """
    folder = work_folder or frames_store.job_output(spark, "staged_images")
    listed = frames_store.materialize(IM.stage_image_bytes(images, folder), f"{folder}-index")
    files = listed.filter("staged").count()
    rest = listed.filter("not staged").select(
        "path", F.lit("undecodable").alias("status"), F.lit(None).cast("array<float>").alias("tensor"))
    if not files:
        return rest
    # Pixels become tensors where they are decoded, and no join follows, so neither is ever shuffled.
    return IM.preprocess(IM.decode_files(spark, folder, files), transform, encoder).unionByName(rest)


def _image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "frame_images").unionByName(read_table(spark, tables_dir, "frame_photos"))


def newest_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest image file of every path; files sent again later replace the earlier ones."""
    newest = _image_files(spark, tables_dir).groupBy("path").agg(F.max_by(
        F.struct("modified_at", "length", "content"), F.struct("modified_at", "length", "content")).alias("f"))
    return newest.select("path", "f.*")


def preprocess_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode, resize to 224x224 and normalise the newest image file of every path.

    Files that do not decode get status 'undecodable' and no tensor.
    """
    return preprocess_image_rows(spark, newest_images(spark, tables_dir))


def frames_with_image_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted image and sidecar pairs and when their image changed, without reading images.

    Returns json_path, id, shard, geohash, pose and modified_at.
    """
    listing = _image_files(spark, tables_dir).groupBy("path").agg(
        F.max(F.struct("modified_at", "length")).alias("f")).select("path", "f.*", F.lit(b"").alias("content"))
    frames = FF.accepted_file_frames(FF.classify_file_pairs(
        read_table(spark, tables_dir, "frame_sidecars"), listing))
    return frames.select("json_path", "id", "shard", "geohash", "pose").join(
        FF.jpg_listing(listing, "modified_at").drop("image_path"), "json_path")


def with_images(spark: SparkSession, tables_dir: str, frames: DataFrame, transform=IM.normalised,
                encoder: IM.ImageEncoder | None = None, output_dir: str | None = None) -> DataFrame:
    """``frames`` with ``image``: what ``transform`` or ``encoder`` makes of their newest image.

    Only the images of these frames are read and decoded. Frames whose image does not
    decode are left out and listed in ``{output_dir}/undecodable``.
    """
    out = output_dir or frames_store.job_output(spark, "frame_tensors")
    frames = cut_lineage(frames)
    wanted = newest_images(spark, tables_dir).filter(F.col("path").endswith(".jpg")).select(
        FF.sidecar_path().alias("path"), "content").join(
        frames.select(F.col("json_path").alias("path")), "path", "left_semi")
    tensors = frames_store.materialize(preprocess_image_rows(
        spark, wanted, transform=transform, encoder=encoder), f"{out}/tensors")
    tensors.filter("status <> 'ok'").select(F.col("path").alias("json_path")).write.mode(
        "overwrite").parquet(f"{out}/undecodable")
    return frames.join(
        tensors.filter("status = 'ok'").select(F.col("path").alias("json_path"), F.col("tensor").alias("image")),
        "json_path")


def frame_tensors(spark: SparkSession, tables_dir: str, transform, output_dir: str | None = None) -> DataFrame:
    """Accepted image and sidecar pairs with what ``transform`` makes of their newest image.

    Returns json_path, id, shard, geohash, pose and ``image``.
    """
    frames = frames_with_image_times(spark, tables_dir).drop("modified_at")
    return with_images(spark, tables_dir, frames, transform, output_dir=output_dir)


def small_image(rgb: np.ndarray) -> np.ndarray:
    """The whole image stretched to 32x32, values from 0 to 1."""
    return IM.stretched(rgb, SAMPLE_SIZE)


def prepare_training_samples(spark: SparkSession, tables_dir: str, transform=small_image,
                             output_dir: str | None = None) -> DataFrame:
    """One sample per frame file: id, geohash, pose and its image as ``transform`` returns it.

    ``transform`` takes RGB pixels (height, width, 3); ``operators.images.normalised``
    gives the 224x224 tensor of :func:`preprocess_images`.
    """
    return frame_tensors(spark, tables_dir, transform, output_dir).select(
        "json_path", "id", "geohash", F.col("pose").cast("array<array<float>>").alias("pose"), "image")


def _now() -> F.Column:
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    return F.lit(now).cast("timestamp")
