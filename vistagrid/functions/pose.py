"""Rigid-body pose algebra as Column expressions.

Poses are 4x4 row-major transforms, held either as ``array<array<double>>``
(frame records) or as a flat ``array<double>`` of 16 values (raw segments).
Every 4x4 operation is unrolled into plain arithmetic so it stays inside
whole-stage code generation; array lookups use ``get`` so a short array gives
null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tolerance of the rigid-body test: |a - b| <= ABS_TOL + REL_TOL * |b|.
ABS_TOL = 1e-5
REL_TOL = 1e-5

# Flat-earth position from a metric translation around a fixed origin.
ORIGIN_LAT = 37.7749
ORIGIN_LON = -122.4194
METRES_PER_DEGREE_LAT = 111111.0
METRES_PER_DEGREE_LON = 87824.73855561407  # 111111 * cos(37.7749 degrees)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nested_cell(pose: Column | str, r: int, c: int) -> Column:
    return F.get(F.get(_col(pose), r), c)


def flat_cell(pose: Column | str, r: int, c: int) -> Column:
    return F.get(_col(pose), 4 * r + c)


def close_to(a: Column, b: float) -> Column:
    """Tolerance test; null or NaN never passes (NaN sorts above every number)."""
    return F.coalesce(F.abs(a - F.lit(b)) <= F.lit(ABS_TOL + REL_TOL * abs(b)), F.lit(False))


POSE_REASONS = ("missing", "shape", "bottom_row", "orthogonal", "determinant")


def with_pose_check(df: DataFrame, pose: str = "pose", reason: str = "pose_reason") -> DataFrame:
    """Add ``reason``: why a nested 4x4 pose is not a rigid-body transform, or null.

    Tests in order, the first failure wins: missing, shape (not 4 rows of 4),
    bottom_row (not close to [0,0,0,1]), orthogonal (R^T R not close to I),
    determinant (det R not close to 1). The translation is never tested.
    """
    p = F.col(pose)
    cells = {(r, c): f"_pc{r}{c}" for r in range(4) for c in range(4)}
    staged = df
    for (r, c), name in cells.items():
        staged = staged.withColumn(name, nested_cell(p, r, c).cast("double"))
    cell = {rc: F.col(name) for rc, name in cells.items()}
    shape_ok = (F.size(p) == 4) & F.forall(p, lambda row: row.isNotNull() & (F.size(row) == 4))
    bottom_ok = (close_to(cell[3, 0], 0.0) & close_to(cell[3, 1], 0.0)
                 & close_to(cell[3, 2], 0.0) & close_to(cell[3, 3], 1.0))
    ortho_ok = F.lit(True)
    for i in range(3):
        for j in range(3):
            s = cell[0, i] * cell[0, j] + cell[1, i] * cell[1, j] + cell[2, i] * cell[2, j]
            ortho_ok = ortho_ok & close_to(s, 1.0 if i == j else 0.0)
    det = (
        cell[0, 0] * (cell[1, 1] * cell[2, 2] - cell[1, 2] * cell[2, 1])
        - cell[0, 1] * (cell[1, 0] * cell[2, 2] - cell[1, 2] * cell[2, 0])
        + cell[0, 2] * (cell[1, 0] * cell[2, 1] - cell[1, 1] * cell[2, 0])
    )
    det_ok = close_to(det, 1.0)
    out = staged.withColumn(
        reason,
        F.when(p.isNull(), F.lit("missing"))
        .when(~F.coalesce(shape_ok, F.lit(False)), F.lit("shape"))
        .when(~bottom_ok, F.lit("bottom_row"))
        .when(~ortho_ok, F.lit("orthogonal"))
        .when(~det_ok, F.lit("determinant")),
    )
    return out.drop(*cells.values())


def compose_flat(vehicle: Column | str, extrinsic: Column | str) -> Column:
    """Camera pose V x E (that order) from two flat 16-vectors, as 4 rows of 4."""
    rows = []
    for r in range(4):
        row = []
        for c in range(4):
            terms = [flat_cell(vehicle, r, k) * flat_cell(extrinsic, k, c) for k in range(4)]
            row.append(terms[0] + terms[1] + terms[2] + terms[3])
        rows.append(F.array(*row))
    return F.array(*rows)


def pinhole(intrinsic: Column | str) -> Column:
    """[[f_u, 0, c_u], [0, f_v, c_v], [0, 0, 1]] from [f_u, f_v, c_u, c_v, distortion...]."""
    v = _col(intrinsic)
    zero, one = F.lit(0.0), F.lit(1.0)
    fu, fv, cu, cv = (F.get(v, i).cast("double") for i in range(4))
    return F.array(F.array(fu, zero, cu), F.array(zero, fv, cv), F.array(zero, zero, one))


def gps_lat(vehicle: Column | str, origin_lat: float = ORIGIN_LAT) -> Column:
    """Latitude from the translation's y (value 7); no wrapping, NaN stays NaN."""
    return F.lit(origin_lat) + flat_cell(vehicle, 1, 3) / F.lit(METRES_PER_DEGREE_LAT)


def gps_lon(vehicle: Column | str, origin_lon: float = ORIGIN_LON,
            metres_per_degree_lon: float = METRES_PER_DEGREE_LON) -> Column:
    """Longitude from the translation's x (value 3); z is ignored."""
    return F.lit(origin_lon) + flat_cell(vehicle, 0, 3) / F.lit(metres_per_degree_lon)


def all_finite(arr: Column | str) -> Column:
    """True when no element is null, NaN or infinite (null array gives null)."""
    return F.forall(_col(arr), lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) != F.lit(float("inf"))))
