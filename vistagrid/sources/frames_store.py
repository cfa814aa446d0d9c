"""Stored frame tables: Parquet partitioned by a coarse shard prefix.

A shard is a 5-character geohash prefix, so there can be tens of millions of
them; one folder per shard would flood the file system. Frames are therefore
partitioned by ``geo_part``, the first ``part_length`` characters of the
shard. The tables are versioned (:mod:`vistagrid.sources.versions`), so a run
that stops half-way leaves the stored frames as they were.

Partition values are read back with a declared schema: without it Spark would
turn a folder such as ``geo_part=00`` into the integer 0.
"""

from __future__ import annotations

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistagrid.session import work_dir
from vistagrid.sources.file_io import Replacement
from vistagrid.sources.versions import PRESENT, Change, commit, read_version

TABLE = "frames"
DEFAULT_PART_LENGTH = 2


def job_output(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job under the shared checkpoint folder."""
    return work_dir(spark, name)


def with_geo_part(df: DataFrame, part_length: int = DEFAULT_PART_LENGTH,
                  shard: str = "shard") -> DataFrame:
    return df.withColumn("geo_part", F.substring(F.col(shard), 1, part_length))


def laid_out(df: DataFrame, part_length: int = DEFAULT_PART_LENGTH,
             order: tuple[str, ...] = ("geohash",)) -> DataFrame:
    """Rows with ``geo_part``, range-partitioned for writing.

    A crowded shard is split across several tasks by its finer geohash digits
    instead of landing in one task, and each task writes to few folders.
    """
    staged = df if "geo_part" in df.columns else with_geo_part(df, part_length)
    keys = ["geo_part", "shard", *[c for c in order if c in staged.columns]]
    return staged.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_partitioned(df: DataFrame, path: str, part_length: int = DEFAULT_PART_LENGTH) -> None:
    """Write frames partitioned by ``geo_part``, replacing only the partitions present."""
    commit(df.sparkSession, path, Change(TABLE, laid_out(df, part_length), "geo_part", PRESENT))


def read_frames(spark: SparkSession, path: str, columns_ddl: str,
                keep_part: bool = False) -> DataFrame:
    """Stored frames with their declared schema; none if nothing was stored yet."""
    df = read_version(spark, path, TABLE, f"{columns_ddl}, geo_part string").drop("write")
    return df if keep_part else df.drop("geo_part")


def write_classified(classified: DataFrame, out: str, key_columns: list[str],
                     part_length: int = DEFAULT_PART_LENGTH) -> None:
    """Store accepted frames as ``frames`` and rejected ones as ``rejected`` below ``out``.

    ``classified`` carries ``outcome`` ('accepted' or a reason) and
    ``pose_reason``. It is persisted so the two writes share one computation.
    Both tables are replaced in one step.
    """
    cached = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = cached.filter(F.col("outcome") == "accepted").drop("outcome", "pose_reason")
        rejected = cached.filter(F.col("outcome") != "accepted").select(
            *key_columns, F.col("outcome").alias("reason"), "pose_reason")
        commit(cached.sparkSession, out, Change(TABLE, laid_out(accepted, part_length), "geo_part"),
               Change("rejected", rejected))
    finally:
        cached.unpersist()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:  # AnalysisException: PATH_NOT_FOUND or unable to infer
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def store_with_quarantine(df: DataFrame, out: str, status: str = "status",
                          ok: str = "ok") -> DataFrame:
    """Write ``df`` to ``out/status`` and its non-ok rows to ``out/quarantine``.

    The quarantine is filtered from the stored copy, so ``df`` is computed
    once. Returns the stored rows read back with their schema.
    """
    spark = df.sparkSession
    ddl = ", ".join(f"`{n}` {t}" for n, t in df.dtypes)
    df.write.mode("overwrite").parquet(f"{out}/status")
    stored = spark.read.schema(ddl).parquet(f"{out}/status")
    stored.filter(F.col(status) != ok).write.mode("overwrite").parquet(f"{out}/quarantine")
    return stored


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return it read back with the same schema."""
    ddl = ", ".join(f"`{n}` {t}" for n, t in df.dtypes)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(ddl).parquet(path)


EXPORT_DDL = "path string, id string, kind string, bytes bigint"


def _write_pairs(batches):
    """Write ``{root}/{shard}/{id}.jpg`` and ``.json`` for every row of each batch.

    Both files are complete under names of their own before either is moved
    into place, the image first, so a reader that keys on the sidecar never
    sees half a pair; a retried task rewrites the same names.
    """
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            files = []
            try:
                for kind, data in (("jpg", bytes(row.image or b"")), ("json", row.body.encode())):
                    path = f"{row.root}/{row.shard}/{row.id}.{kind}"
                    files.append(Replacement(path))
                    files[-1].stream.write(data)
                    out.append((path, row.id, kind, len(data)))
                for file in files:
                    file.publish()
            except BaseException:
                for file in files:
                    file.discard(published=True)
                raise
        yield pd.DataFrame(out, columns=["path", "id", "kind", "bytes"])


def export_frame_pairs(frames: DataFrame, root: str) -> DataFrame:
    """Write each frame as a JPEG and JSON file pair under ``root/shard/``.

    The JSON text is built on the JVM with ``to_json``; executors only copy
    bytes to files. ``root`` must be a folder every executor can write to.
    Returns one row per written file.
    """
    body = F.to_json(F.struct("id", "lat", "lon", "geohash", "pose", "intrinsics"))
    rows = frames.select("id", "shard", "image", body.alias("body"),
                         F.lit(root.rstrip("/")).alias("root"))
    written = rows.mapInPandas(_write_pairs, EXPORT_DDL)
    return materialize(written, f"{root.rstrip('/')}/_written")
