"""Operators over raw segment frames: camera choice, pose, position, ingest.

Raw frames carry a vehicle pose (16 values), a list of camera images and a
list of camera calibrations. Everything here is column expressions, array
higher-order functions and windows over one segment (a segment is a bounded
file of frames), so no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vistagrid.functions import geo, pose as P

DEFAULT_CAMERA = "FRONT"
DEFAULT_PREFIX_LENGTH = 5

# Outcomes of the segment ingest, in the order they are tested.
SEGMENT_OUTCOMES = ("no_camera", "bad_pose", "bad_position")


def first_named(arr: str, name: str, extra=None):
    """First struct of ``arr`` whose name equals ``name`` exactly, or null."""
    pred = (lambda x: x["name"] == F.lit(name)) if extra is None else (
        lambda x: (x["name"] == F.lit(name)) & extra(x))
    return F.get(F.filter(F.col(arr), pred), 0)


def select_camera(frames: DataFrame, camera: str = DEFAULT_CAMERA) -> DataFrame:
    """Image and calibration of one camera per frame; frames lacking either are dropped.

    The first matching entry in list order wins; later duplicates are ignored.
    An image entry with null bytes still counts as present.
    """
    chosen = (
        frames.withColumn("_img", first_named("images", camera))
        .withColumn("_cal", first_named("calibrations", camera))
        .filter(F.col("_img").isNotNull() & F.col("_cal").isNotNull())
    )
    return chosen.select(
        "segment", "frame_no",
        F.col("_img.image").alias("image"),
        F.col("_cal.extrinsic").alias("extrinsic"),
        F.col("_cal.intrinsic").alias("intrinsic"),
    )


def limit_per_segment(df: DataFrame, limit: int | None) -> DataFrame:
    """Keep the ``limit`` rows of smallest frame_no per segment; None or 0 keeps all.

    The filter on a literal row number lets Spark plan a per-group limit that
    runs before the shuffle.
    """
    if not limit:
        return df
    w = Window.partitionBy("segment").orderBy("frame_no")
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit).drop("_rn")


def camera_pose(frames: DataFrame, camera: str = DEFAULT_CAMERA) -> DataFrame:
    """Global camera pose V x E per frame with a 16-value vehicle pose and extrinsic."""
    cal = first_named("calibrations", camera, lambda x: F.size(x["extrinsic"]) == 16)
    return (
        frames.filter(F.size("vehicle_pose") == 16)
        .withColumn("_ext", cal["extrinsic"])
        .filter(F.col("_ext").isNotNull())
        .select("segment", "frame_no", P.compose_flat("vehicle_pose", "_ext").alias("pose"))
    )


def pinhole_intrinsics(frames: DataFrame, camera: str = DEFAULT_CAMERA) -> DataFrame:
    """3x3 pinhole matrix from the first calibration of ``camera`` with 4+ intrinsic values."""
    cal = first_named("calibrations", camera, lambda x: F.size(x["intrinsic"]) >= 4)
    return (
        frames.withColumn("_intr", cal["intrinsic"])
        .filter(F.col("_intr").isNotNull())
        .select("segment", "frame_no", P.pinhole("_intr").alias("intrinsics"))
    )


def pose_to_gps(frames: DataFrame) -> DataFrame:
    """Approximate latitude and longitude from the vehicle pose's translation."""
    return frames.filter(F.size("vehicle_pose") == 16).select(
        "segment", "frame_no",
        P.gps_lat("vehicle_pose").alias("lat"), P.gps_lon("vehicle_pose").alias("lon"))


FRAME_COLUMNS_DDL = (
    "id string, segment string, frame_no bigint, timestamp_micros bigint, lat double, "
    "lon double, geohash string, shard string, pose array<array<double>>, "
    "intrinsics array<array<double>>, image binary"
)


def classify_segment_frames(frames: DataFrame, camera: str = DEFAULT_CAMERA,
                            limit: int | None = None,
                            prefix_length: int = DEFAULT_PREFIX_LENGTH) -> DataFrame:
    """Every distinct raw frame as a frame record plus its ``outcome``.

    outcome is 'accepted', 'no_camera' (no first image or calibration of the
    camera, or a vehicle pose that is not 16 values), 'bad_pose' (the camera
    pose is not rigid) or 'bad_position' (NaN position), tested in that order.
    The per-segment ``limit`` counts frames that passed the camera test.

    Only the chosen camera's entries are kept before repeated frames are
    removed, so the deduplicating shuffle moves one image per frame, not all.
    """
    base = (
        frames.select(
            "segment", "frame_no", "timestamp_micros", "vehicle_pose",
            first_named("images", camera).alias("_img"),
            first_named("calibrations", camera).alias("_cal"))
        .distinct()
        .withColumn("_has_camera", F.col("_img").isNotNull() & F.col("_cal").isNotNull()
                    & F.coalesce(F.size("vehicle_pose") == 16, F.lit(False)))
    )
    if limit:
        w = Window.partitionBy("segment").orderBy("frame_no")
        ranked = base.filter("_has_camera").withColumn("_rn", F.row_number().over(w))
        kept = ranked.filter(F.col("_rn") <= limit).drop("_rn")
        base = kept.unionByName(base.filter(~F.col("_has_camera")))
    staged = (
        base.withColumn("pose", F.when(F.col("_has_camera"),
                                       P.compose_flat("vehicle_pose", F.col("_cal.extrinsic"))))
        .withColumn("lat", F.when(F.col("_has_camera"), P.gps_lat("vehicle_pose")))
        .withColumn("lon", F.when(F.col("_has_camera"), P.gps_lon("vehicle_pose")))
        .withColumn("intrinsics", F.when(F.col("_has_camera"), P.pinhole(F.col("_cal.intrinsic"))))
        .withColumn("image", F.col("_img.image"))
    )
    checked = P.with_pose_check(staged, "pose", "_pose_reason")
    outcome = (
        F.when(~F.col("_has_camera"), F.lit("no_camera"))
        .when(F.col("_pose_reason").isNotNull(), F.lit("bad_pose"))
        .when(F.isnan("lat") | F.isnan("lon"), F.lit("bad_position"))
        .otherwise(F.lit("accepted"))
    )
    hashed = geo.with_geohash(checked.withColumn("outcome", outcome), "lat", "lon", "geohash")
    return hashed.select(
        F.lower(F.md5(F.concat_ws(":", "segment", F.col("frame_no").cast("string")))).alias("id"),
        "segment", "frame_no", "timestamp_micros", "lat", "lon", "geohash",
        geo.shard_of("geohash", prefix_length).alias("shard"),
        "pose", "intrinsics", "image", "outcome",
        F.col("_pose_reason").alias("pose_reason"),
    )


def accepted_frames(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == "accepted").drop("outcome", "pose_reason")


def camera_coverage(frames: DataFrame) -> DataFrame:
    """Per camera name: frames with its image, its calibration, both, or repeated images.

    Each frame is first reduced to one small struct per camera name it
    mentions, so removing repeated frames shuffles names and flags, not images.
    """
    names = F.array_distinct(F.filter(F.concat(
        F.transform("images", lambda x: x["name"]),
        F.transform("calibrations", lambda x: x["name"])), lambda n: n.isNotNull()))
    per_camera = F.transform(names, lambda n: F.struct(
        n.alias("camera"),
        F.exists("images", lambda x: x["name"] == n).alias("img"),
        F.exists("calibrations", lambda x: x["name"] == n).alias("cal"),
        (F.size(F.filter("images", lambda x: x["name"] == n)) > 1).alias("rep")))
    flags = frames.select("segment", "frame_no", per_camera.alias("_c")).distinct()
    rows = flags.select(F.explode("_c").alias("c")).select("c.*")
    return rows.groupBy("camera").agg(
        F.count_if("img").cast("long").alias("with_image"),
        F.count_if("cal").cast("long").alias("with_calibration"),
        F.count_if(F.col("img") & F.col("cal")).cast("long").alias("with_both"),
        F.count_if("rep").cast("long").alias("repeated"),
    )


def vehicle_trajectory(frames: DataFrame) -> DataFrame:
    """Time step, planar distance and speed since the previous valid frame of a segment."""
    valid = frames.filter(
        (F.size("vehicle_pose") == 16) & P.all_finite("vehicle_pose")).select(
        "segment", "frame_no", "timestamp_micros",
        P.flat_cell("vehicle_pose", 0, 3).alias("tx"),
        P.flat_cell("vehicle_pose", 1, 3).alias("ty")).distinct()
    w = Window.partitionBy("segment").orderBy("frame_no")
    stepped = (
        valid.withColumn("_pts", F.lag("timestamp_micros").over(w))
        .withColumn("_ptx", F.lag("tx").over(w))
        .withColumn("_pty", F.lag("ty").over(w))
        .withColumn("dt_sec", (F.col("timestamp_micros") - F.col("_pts")) / F.lit(1e6))
        .withColumn("metres", F.sqrt(F.pow(F.col("tx") - F.col("_ptx"), 2)
                                     + F.pow(F.col("ty") - F.col("_pty"), 2)))
    )
    return stepped.select(
        "segment", "frame_no", "dt_sec", "metres",
        F.when(F.col("dt_sec") > 0, F.col("metres") / F.col("dt_sec")).alias("speed"))


def segment_summary(frames: DataFrame, camera: str = DEFAULT_CAMERA) -> DataFrame:
    """Per segment: frames, time span, path length, frames without the camera, bad poses
    and clock faults (a timestamp not after that of the nearest lower frame_no)."""
    f = frames.select(
        "segment", "frame_no", "timestamp_micros",
        F.coalesce(~F.exists("images", lambda x: x["name"] == F.lit(camera)), F.lit(True))
        .alias("_no_front"),
        (~F.coalesce((F.size("vehicle_pose") == 16) & P.all_finite("vehicle_pose"),
                      F.lit(False))).alias("_bad_pose"),
    ).distinct()
    w = Window.partitionBy("segment").orderBy("frame_no")
    flagged = f.withColumn(
        "_clock_back",
        F.coalesce(F.col("timestamp_micros") <= F.lag("timestamp_micros").over(w), F.lit(False)))
    summary = flagged.groupBy("segment").agg(
        F.count("*").alias("frames"),
        F.min("timestamp_micros").alias("first_ts"),
        F.max("timestamp_micros").alias("last_ts"),
        F.count_if("_no_front").cast("long").alias("no_front"),
        F.count_if("_bad_pose").cast("long").alias("bad_pose"),
        F.count_if("_clock_back").cast("long").alias("clock_back"),
    )
    path = vehicle_trajectory(frames).groupBy("segment").agg(
        F.coalesce(F.sum("metres"), F.lit(0.0)).alias("path_metres"))
    return summary.join(path, "segment", "left").select(
        "segment", "frames", "first_ts", "last_ts",
        ((F.col("last_ts") - F.col("first_ts")) / F.lit(1e6)).alias("duration_sec"),
        F.coalesce("path_metres", F.lit(0.0)).alias("path_metres"),
        "no_front", "bad_pose", "clock_back")
