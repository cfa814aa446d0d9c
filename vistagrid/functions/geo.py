"""Geohash, shard and ground-distance expressions, all JVM-side Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 geohash digits, in value order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
GEOHASH_PRECISION = 12
# Mean earth radius in metres used for haversine distances.
EARTH_RADIUS_M = 6371008.8

_BITS = 30  # bits per axis at precision 12 (60 bits = 12 digits of 5)


def _axis_index(value: Column, span: float) -> Column:
    """Cell number of a coordinate on a 2^30 grid; a value on an edge goes low."""
    top = (1 << _BITS) - 1
    raw = F.ceil(value / F.lit(span) * F.lit(float(1 << _BITS))) + F.lit((1 << (_BITS - 1)) - 1)
    return F.least(F.greatest(raw, F.lit(0)), F.lit(top)).cast("long")


def geohash_valid(lat: Column, lon: Column) -> Column:
    """True when a position can be encoded: both present, finite and in range."""
    return (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & (F.abs(lat) <= 90.0) & (F.abs(lon) <= 180.0)
    )


def geohash_from_cells(x: Column, y: Column, precision: int = GEOHASH_PRECISION) -> Column:
    """Geohash text from the longitude and latitude cell numbers of a 2^30 grid.

    Bits are interleaved from the top, a longitude bit first; every five bits
    select one digit of the alphabet.
    """
    digits = []
    for j in range(precision):
        value = None
        for b in range(5):
            p = 5 * j + b
            src, shift = (x, _BITS - 1 - p // 2) if p % 2 == 0 else (y, _BITS - 1 - p // 2)
            bit = F.shiftleft(F.shiftright(src, shift).bitwiseAND(F.lit(1)), 4 - b)
            value = bit if value is None else value.bitwiseOR(bit)
        digits.append(F.substring(F.lit(GEOHASH_ALPHABET), value.cast("int") + 1, 1))
    return F.concat(*digits)


def geohash(lat: Column | str, lon: Column | str, precision: int = GEOHASH_PRECISION) -> Column:
    """Geohash of a position, or null for a null, NaN or out-of-range one.

    For readable plans, prefer :func:`with_geohash`, which keeps the two cell
    numbers as their own columns instead of repeating them inside the digits.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    code = geohash_from_cells(_axis_index(lon, 360.0), _axis_index(lat, 180.0), precision)
    return F.when(geohash_valid(lat, lon), code)


def with_geohash(df, lat: str = "lat", lon: str = "lon", out: str = "geohash",
                 precision: int = GEOHASH_PRECISION):
    """Add a geohash column; the grid cell numbers are computed once per row."""
    lat_c, lon_c = F.col(lat), F.col(lon)
    staged = df.withColumn("_gh_ok", geohash_valid(lat_c, lon_c)).withColumn(
        "_gh_x", F.when(F.col("_gh_ok"), _axis_index(lon_c, 360.0))).withColumn(
        "_gh_y", F.when(F.col("_gh_ok"), _axis_index(lat_c, 180.0)))
    return staged.withColumn(
        out, F.when(F.col("_gh_ok"), geohash_from_cells(F.col("_gh_x"), F.col("_gh_y"), precision))
    ).drop("_gh_ok", "_gh_x", "_gh_y")


def shard_of(geohash_col: Column | str, prefix_length: int = 5) -> Column:
    """Shard name: the first ``prefix_length`` geohash digits."""
    col = F.col(geohash_col) if isinstance(geohash_col, str) else geohash_col
    return F.substring(col, 1, prefix_length)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres by the haversine formula."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
