"""Ground cells for exact radius and nearest-neighbour search on the sphere.

The sphere is cut into latitude bands of ``cell_deg`` degrees. Each band is
cut into as many equal longitude cells as fit at the band's poleward edge,
so every cell is at least ``cell_deg`` degrees of arc across in both
directions, even near the poles. A point lies in exactly one cell.

``cap_cells`` lists every cell that meets the spherical cap of a given
radius around a point: the cap spans ``radius/R`` radians of latitude and
``asin(sin(radius/R)/cos(lat))`` of longitude, or every longitude when it
contains a pole. Searching those cells therefore finds every point within
the radius, which makes radius search and nearest-k search exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from vistagrid.functions.geo import EARTH_RADIUS_M

_MARGIN = 1e-9  # widens cap extents against rounding


def _n_bands(cell_deg: float) -> int:
    return int(math.ceil(180.0 / cell_deg))


def _band(lat: Column, cell_deg: float) -> Column:
    raw = F.floor((lat + F.lit(90.0)) / F.lit(cell_deg))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(_n_bands(cell_deg) - 1)).cast("long")


def _lon_cells(band: Column, cell_deg: float) -> Column:
    """Longitude cells of a band: as many as fit at its poleward edge, at least one."""
    low = band * F.lit(cell_deg) - F.lit(90.0)
    high = F.least(low + F.lit(cell_deg), F.lit(90.0))
    poleward = F.greatest(F.abs(low), F.abs(high))
    return F.greatest(F.floor(F.lit(360.0) * F.cos(F.radians(poleward)) / F.lit(cell_deg)),
                      F.lit(1)).cast("long")


def _lon_cell(lon: Column, n_lon: Column) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / (F.lit(360.0) / n_lon)).cast("long"), n_lon)


def cell_key(lat: Column, lon: Column, cell_deg: float) -> Column:
    """The cell holding a point, as 'band:cell'."""
    band = _band(lat, cell_deg)
    return F.concat_ws(":", band.cast("string"),
                       _lon_cell(lon, _lon_cells(band, cell_deg)).cast("string"))


def cap_cells(lat: Column, lon: Column, radius_m: float | Column, cell_deg: float,
              radius_earth: float = EARTH_RADIUS_M) -> Column:
    """Keys of all cells that meet the cap of ``radius_m`` around (lat, lon)."""
    alpha = (radius_m if isinstance(radius_m, Column) else F.lit(float(radius_m))) / F.lit(
        radius_earth)
    dlat = F.degrees(alpha) * F.lit(1 + _MARGIN) + F.lit(_MARGIN)
    coslat = F.cos(F.radians(lat))
    polar = coslat <= F.sin(alpha)
    hw = F.when(polar, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.sin(alpha) / coslat, F.lit(1.0)))) * F.lit(1 + _MARGIN)
        + F.lit(_MARGIN))
    b_lo = _band(lat - dlat, cell_deg)
    b_hi = _band(lat + dlat, cell_deg)

    def cells_of_band(b: Column) -> Column:
        n = _lon_cells(b, cell_deg)
        width = F.lit(360.0) / n
        lo = F.floor((lon - hw + F.lit(180.0)) / width).cast("long")
        hi = F.floor((lon + hw + F.lit(180.0)) / width).cast("long")
        whole = (hw >= F.lit(180.0)) | (hi - lo + 1 >= n)
        idx = F.when(whole, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(
            F.transform(F.sequence(lo, hi), lambda i: F.pmod(i, n)))
        return F.transform(idx, lambda i: F.concat_ws(":", b.cast("string"), i.cast("string")))

    return F.array_distinct(F.flatten(F.transform(F.sequence(b_lo, b_hi), cells_of_band)))
