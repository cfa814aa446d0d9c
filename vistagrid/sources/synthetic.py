"""A table source of synthetic frames, for load tests of the ingest jobs.

``generate_frames(spark, n)`` returns exactly n frame records: position
uniform over the sphere's latitude and longitude ranges, a random proper
rotation with a standard-normal translation, fixed pinhole intrinsics, and an
id. Every draw is a hash of (seed, row number, draw number), so a row is the
same however the range is partitioned and whenever a task is retried. The
rotation comes from a normalised quaternion, so every pose is rigid.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vistagrid.functions import geo

# Pinhole intrinsics of the synthetic camera: focal length 800, centre (112, 112).
INTRINSICS = [[800.0, 0.0, 112.0], [0.0, 800.0, 112.0], [0.0, 0.0, 1.0]]
_TWO_53 = float(1 << 53)


def _uniform(seed: int, k: int) -> Column:
    """A uniform draw in (0, 1) for each row, the k-th of the row."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(k))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def _normal(seed: int, k: int) -> Column:
    """A standard-normal draw by the Box-Muller transform of two uniform draws."""
    u1, u2 = _uniform(seed, 2 * k + 100), _uniform(seed, 2 * k + 101)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def generate_frames(spark: SparkSession, n: int, seed: int = 0, prefix_length: int = 5,
                    partitions: int | None = None) -> DataFrame:
    """Exactly ``n`` synthetic frame records with valid poses."""
    base = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    q = base.select(
        "id",
        (_uniform(seed, 0) * 180.0 - 90.0).alias("lat"),
        (_uniform(seed, 1) * 360.0 - 180.0).alias("lon"),
        *[_normal(seed, k).alias(f"_q{k}") for k in range(4)],
        *[_normal(seed, 4 + k).alias(f"_t{k}") for k in range(3)])
    norm = F.sqrt(sum(F.col(f"_q{k}") * F.col(f"_q{k}") for k in range(4)))
    q = q.select("*", *[(F.col(f"_q{k}") / norm).alias(f"q{k}") for k in range(4)])
    w, x, y, z = (F.col(f"q{k}") for k in range(4))
    rot = [
        [1 - 2 * (y * y + z * z), 2 * (x * y - z * w), 2 * (x * z + y * w)],
        [2 * (x * y + z * w), 1 - 2 * (x * x + z * z), 2 * (y * z - x * w)],
        [2 * (x * z - y * w), 2 * (y * z + x * w), 1 - 2 * (x * x + y * y)],
    ]
    pose = F.array(*[F.array(*rot[r], F.col(f"_t{r}")) for r in range(3)],
                   F.array(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)))
    intr = F.array(*[F.array(*[F.lit(v) for v in row]) for row in INTRINSICS])
    frames = q.select(
        F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"))).alias("id"),
        "lat", "lon", pose.alias("pose"), intr.alias("intrinsics"))
    hashed = geo.with_geohash(frames)
    return hashed.withColumn("shard", geo.shard_of("geohash", prefix_length)).select(
        "id", "lat", "lon", "geohash", "shard", "pose", "intrinsics")
