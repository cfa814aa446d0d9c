"""Jobs over the frame file tree: JSON sidecars beside JPEG images.

The tables ``frame_sidecars`` (path, modified_at, body) and ``frame_images``
(path, modified_at, length, content) are listings of that tree. A file listed
twice is an identical copy and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistagrid.operators import files as FF
from vistagrid.plans import segments
from vistagrid.sources import frames_store
from vistagrid.sources.tables import read_table

# Box of the frames_in_bbox report: latitude then longitude bounds, inclusive.
BBOX = (37.70, 37.80, -122.50, -122.38)


def _sidecars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "frame_sidecars")


def _images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "frame_images")


def pair_images_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each '.jpg' image with the sidecar of the same folder and stem."""
    return FF.pair_images_metadata(_sidecars(spark, tables_dir), _images(spark, tables_dir))


def orphan_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the tree that cannot be paired, with the reason."""
    return FF.orphan_files(_sidecars(spark, tables_dir), _images(spark, tables_dir))


def validate_poses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each sidecar that parses: is its pose a rigid-body transform, and why not."""
    return FF.validate_poses(_sidecars(spark, tables_dir))


def sidecar_validation(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       root: str = FF.DEFAULT_FRAMES_ROOT) -> DataFrame:
    """Status of every distinct sidecar; non-ok files are also stored in a quarantine table.

    The statuses are written once to ``{output_dir}/status``; the quarantine
    table ``{output_dir}/quarantine`` is filtered from that stored copy, so the
    JSON is parsed a single time. Returns the stored statuses.
    """
    out = output_dir or frames_store.job_output(spark, "sidecar_validation")
    status = FF.sidecar_validation(_sidecars(spark, tables_dir), root)
    return frames_store.store_with_quarantine(status, out)


def classified_file_pairs(spark: SparkSession, tables_dir: str,
                          root: str = FF.DEFAULT_FRAMES_ROOT) -> DataFrame:
    """Every image and sidecar pair as a frame record with its ingest outcome."""
    return FF.classify_file_pairs(_sidecars(spark, tables_dir), _images(spark, tables_dir), root)


def file_frames(spark: SparkSession, tables_dir: str,
                root: str = FF.DEFAULT_FRAMES_ROOT) -> DataFrame:
    """The accepted frame records of the file tree, computed without storing them."""
    return FF.accepted_file_frames(classified_file_pairs(spark, tables_dir, root))


def ingest_frame_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       root: str = FF.DEFAULT_FRAMES_ROOT,
                       part_length: int = frames_store.DEFAULT_PART_LENGTH) -> DataFrame:
    """One frame record per valid image and sidecar pair, stored partitioned by shard prefix.

    Rejected pairs are kept in ``{output_dir}/rejected`` with their reason.
    Returns the accepted frames read back from ``{output_dir}/frames``.
    """
    out = output_dir or frames_store.job_output(spark, "file_frames")
    frames_store.write_classified(classified_file_pairs(spark, tables_dir, root), out,
                                  key_columns=["json_path", "id"], part_length=part_length)
    return frames_store.read_frames(spark, out, FF.FILE_FRAME_COLUMNS_DDL)


def frames_in_bbox(spark: SparkSession, tables_dir: str, bbox: tuple = BBOX) -> DataFrame:
    """Stored frames whose position lies inside a latitude and longitude box."""
    lat_min, lat_max, lon_min, lon_max = bbox
    return FF.frames_in_bbox(file_frames(spark, tables_dir), lat_min, lat_max, lon_min, lon_max)


def ingest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per outcome of the file ingest."""
    classified = classified_file_pairs(spark, tables_dir)
    return classified.groupBy("outcome").agg(F.count("*").alias("frames")).select(
        F.lit("files").alias("source"), "outcome", "frames")


def write_partitioned_frames(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                             part_length: int = frames_store.DEFAULT_PART_LENGTH) -> DataFrame:
    """Store the file frames as Parquet partitioned by ``geo_part`` and read them back.

    A second run over the same input replaces the partitions it touches, so
    the stored table never holds doubled rows.
    """
    out = output_dir or frames_store.job_output(spark, "partitioned_frames")
    frames = frames_store.with_geo_part(file_frames(spark, tables_dir), part_length)
    frames_store.write_partitioned(frames, out, part_length)
    return frames_store.read_frames(spark, out, FF.FILE_FRAME_COLUMNS_DDL, keep_part=True)


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames accepted and rejected by the segment ingest and the file ingest, by outcome."""
    return segments.ingest_outcomes(spark, tables_dir).unionByName(
        ingest_outcomes(spark, tables_dir))
