"""Declared schemas of the stored tables and a reader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables, one Parquet file or folder each under a tables folder.
TABLE_SCHEMAS: dict[str, str] = {
    "camera_frames": (
        "segment string, frame_no bigint, timestamp_micros bigint, vehicle_pose array<double>, "
        "images array<struct<name:string,image:binary>>, "
        "calibrations array<struct<name:string,extrinsic:array<double>,intrinsic:array<double>>>"
    ),
    "frame_sidecars": "path string, modified_at timestamp, body string",
    "frame_images": "path string, modified_at timestamp, length bigint, content binary",
    "frame_photos": "path string, modified_at timestamp, length bigint, content binary",
    "frame_vectors": (
        "id string, shard string, embedding array<float>, encoder string, extracted_at timestamp"
    ),
    "geo_queries": (
        "query_id bigint, lat double, lon double, embedding array<float>, k int, "
        "requested_at timestamp"
    ),
    "train_steps": (
        "run_id string, epoch int, rank int, step int, world_size int, batch_size int, "
        "n_images int, loss double, step_time_sec double, logged_at timestamp"
    ),
    "bench_runs": (
        "run_id string, experiment_id string, nprocs int, epochs int, batch_size int, "
        "started_at timestamp, wall_time_sec double, exit_code int"
    ),
    "model_tensors": (
        "run_id string, epoch int, kind string, name string, shape array<int>, "
        "values array<double>, loss double, step bigint"
    ),
}
TABLE_SCHEMAS["image_head_tensors"] = TABLE_SCHEMAS["model_tensors"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
