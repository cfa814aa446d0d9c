"""Known answers of the expressions and operators, on rows built here."""

from __future__ import annotations

import math

import pytest

from vistagrid.functions import geo, pose as P
from vistagrid.operators import vectors as VO


@pytest.mark.parametrize("lat,lon,expected", [
    (37.7749, -122.4194, "9q8yyk8ytpxr"),
    (57.64911, 10.40744, "u4pruydqqvj8"),
    (90.0, 180.0, "zzzzzzzzzzzz"),
    (-90.0, -180.0, "000000000000"),
    (0.0, 0.0, "7zzzzzzzzzzz"),
    (1e-20, 1e-20, "s00000000000"),
    (37.7749 + 2000 / 111111, -122.4194 + 1000 / 87824.73855561407, "9q8yyxcpwe1t"),
    (None, 0.0, None),
    (float("nan"), 0.0, None),
    (91.0, 0.0, None),
    (0.0, -180.5, None),
])
def test_geohash(spark, lat, lon, expected):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert geo.with_geohash(df).first()["geohash"] == expected


def _identity(**cells):
    m = [[1.0 if r == c else 0.0 for c in range(4)] for r in range(4)]
    for key, value in cells.items():
        m[int(key[1])][int(key[2])] = value
    return m


@pytest.mark.parametrize("pose,reason", [
    (_identity(c33=1 + 1.5e-5), None),
    (_identity(c33=1 + 2.5e-5), "bottom_row"),
    (_identity(c30=0.9e-5), None),
    (_identity(c30=1.5e-5), "bottom_row"),
    (_identity(c01=float("nan")), "orthogonal"),
    (_identity(c03=float("nan")), None),
    (_identity(c00=-1.0), "determinant"),
    (_identity(c00=1.01, c11=1.01, c22=1.01), "orthogonal"),
    ([[1.0, 0.0, 0.0, 0.0]] * 3, "shape"),
    (None, "missing"),
])
def test_pose_check(spark, pose, reason):
    df = spark.createDataFrame([(pose,)], "pose array<array<double>>")
    assert P.with_pose_check(df).first()["pose_reason"] == reason


def test_compose_order(spark):
    # A quarter turn about z, then a camera 1 m ahead on x: the camera ends up on y.
    v = [0.0, -1.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0]
    e = [1.0, 0.0, 0.0, 1.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0]
    df = spark.createDataFrame([(v, e)], "v array<double>, e array<double>")
    pose = df.select(P.compose_flat("v", "e").alias("p")).first()["p"]
    assert [pose[0][3], pose[1][3], pose[2][3]] == [0.0, 1.0, 0.0]


def test_pose_to_gps(spark):
    v = [1.0, 0.0, 0.0, 1000.0, 0.0, 1.0, 0.0, 2000.0, 0.0, 0.0, 1.0, 5.0, 0.0, 0.0, 0.0, 1.0]
    df = spark.createDataFrame([(v,)], "v array<double>")
    row = df.select(P.gps_lat("v").alias("lat"), P.gps_lon("v").alias("lon")).first()
    assert row["lat"] == pytest.approx(37.792900018, abs=1e-9)
    assert row["lon"] == pytest.approx(-122.408013687, abs=1e-9)


def test_l2_normalize(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],), ([1.0, float("nan")],)],
                               "embedding array<float>")
    rows = [r["embedding"] for r in VO.l2_normalize(df).collect()]
    assert rows[0] == pytest.approx([0.6, 0.8])
    assert rows[1] == [0.0, 0.0]
    assert all(math.isnan(x) for x in rows[2])
