"""The synthetic frame source: exact count, valid poses, stable under repartitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from vistagrid.functions.pose import with_pose_check
from vistagrid.sources.synthetic import generate_frames


def test_generated_frames(spark):
    a = generate_frames(spark, 5000, seed=7, partitions=3)
    b = generate_frames(spark, 5000, seed=7, partitions=11)
    assert a.count() == 5000 and a.select("id").distinct().count() == 5000
    assert with_pose_check(a).filter(F.col("pose_reason").isNotNull()).count() == 0
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon"),
                  F.avg(F.col("pose")[0][3]), F.stddev(F.col("pose")[1][3])).first()
    assert -90 <= stats[0] < -89 and 89 < stats[1] <= 90
    assert -180 <= stats[2] < -179 and 179 < stats[3] <= 180
    assert abs(stats[4]) < 0.1 and 0.9 < stats[5] < 1.1
    assert a.filter(F.col("geohash").isNull() | (F.length("shard") != 5)).count() == 0
