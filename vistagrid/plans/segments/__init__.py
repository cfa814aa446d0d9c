"""Jobs over raw driving segments (the ``camera_frames`` table).

A raw frame repeats identically when a segment file was read twice, so every
job counts one row per (segment, frame_no). Duplicates are removed after the
job has projected the few columns it needs: the wide ``images`` list is never
shuffled just to deduplicate. Because repeats are identical, ``distinct`` on
the projected row removes them with a hash aggregate that drops copies
before the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistagrid.operators import segments as S
from vistagrid.sources import frames_store
from vistagrid.sources.tables import read_table

KEY = ["segment", "frame_no"]


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "camera_frames")


def select_front_camera(spark: SparkSession, tables_dir: str,
                        camera: str = S.DEFAULT_CAMERA) -> DataFrame:
    """Image bytes and calibration of one camera per distinct frame that has both."""
    return S.select_camera(_frames(spark, tables_dir), camera).distinct()


def limit_frames_per_segment(spark: SparkSession, tables_dir: str,
                             camera: str = S.DEFAULT_CAMERA, limit: int | None = 50) -> DataFrame:
    """The first ``limit`` frames of each segment among frames that have the camera."""
    chosen = S.select_camera(_frames(spark, tables_dir), camera).select(*KEY).distinct()
    return S.limit_per_segment(chosen, limit)


def compose_camera_pose(spark: SparkSession, tables_dir: str,
                        camera: str = S.DEFAULT_CAMERA) -> DataFrame:
    """Global camera pose V x E for each frame with a 16-value pose and extrinsic."""
    return S.camera_pose(_frames(spark, tables_dir), camera).distinct()


def pinhole_intrinsics(spark: SparkSession, tables_dir: str,
                       camera: str = S.DEFAULT_CAMERA) -> DataFrame:
    """3x3 pinhole matrix of the camera's first usable calibration per frame."""
    return S.pinhole_intrinsics(_frames(spark, tables_dir), camera).distinct()


def pose_to_gps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat-earth latitude and longitude of each frame from its vehicle translation."""
    return S.pose_to_gps(_frames(spark, tables_dir)).distinct()


def camera_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera name: frames with its image, calibration, both, or repeated images."""
    return S.camera_coverage(_frames(spark, tables_dir))


def vehicle_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time step, distance and speed since the previous valid frame of each segment."""
    return S.vehicle_trajectory(_frames(spark, tables_dir))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per segment: frames, span, path length, missing cameras, clock faults."""
    return S.segment_summary(_frames(spark, tables_dir))


def classified_segment_frames(spark: SparkSession, tables_dir: str,
                              camera: str = S.DEFAULT_CAMERA, limit: int | None = None,
                              prefix_length: int = S.DEFAULT_PREFIX_LENGTH) -> DataFrame:
    """Every distinct raw frame as a frame record with its ingest outcome."""
    return S.classify_segment_frames(_frames(spark, tables_dir), camera, limit, prefix_length)


def ingest_segment_frames(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          camera: str = S.DEFAULT_CAMERA, limit: int | None = None,
                          prefix_length: int = S.DEFAULT_PREFIX_LENGTH,
                          part_length: int = frames_store.DEFAULT_PART_LENGTH) -> DataFrame:
    """Validate, geohash and shard raw frames; store accepted and rejected frames apart.

    Accepted frames go to ``{output_dir}/frames`` as Parquet partitioned by a
    shard prefix, rejected ones to ``{output_dir}/rejected`` with their reason.
    Both writes replace what a previous run stored there. Returns the accepted
    frames as read back from storage.
    """
    out = output_dir or frames_store.job_output(spark, "segment_frames")
    classified = classified_segment_frames(spark, tables_dir, camera, limit, prefix_length)
    frames_store.write_classified(classified, out, key_columns=["id", "segment", "frame_no"],
                                  part_length=part_length)
    return frames_store.read_frames(spark, out, S.FRAME_COLUMNS_DDL)


def ingest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames per outcome of the segment ingest (no per-segment limit)."""
    classified = classified_segment_frames(spark, tables_dir)
    return classified.groupBy("outcome").agg(F.count("*").alias("frames")).select(
        F.lit("segments").alias("source"), "outcome", "frames")


def export_frame_pairs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the ingested segment frames as a ``root/shard/{id}.jpg`` + ``.json`` tree.

    Returns the written files (path, id, kind, bytes) as recorded when written.
    """
    out = root or frames_store.job_output(spark, "frame_pairs")
    # Kept, so that the accepted frames are chosen by their outcome. Otherwise Spark chooses them before
    # repeated frames are removed, by one condition that works out the camera pose anew for every use of it.
    classified = classified_segment_frames(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return frames_store.export_frame_pairs(S.accepted_frames(classified), out)
    finally:
        classified.unpersist()
