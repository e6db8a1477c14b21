"""Spherical Mercator (EPSG:3857) projection as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 semi-major axis, the sphere radius of EPSG:3857, in metres.
EARTH_RADIUS_M = 6378137.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def placeable(lat: Column | str, lon: Column | str) -> Column:
    """True when both coordinates are present and the latitude is off the poles."""
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & (F.abs(lat) < 90)


def mercator_x(lat: Column | str, lon: Column | str) -> Column:
    """``R * lon * pi / 180``; null when the position cannot be placed.

    Longitude is neither wrapped nor range-checked.
    """
    x = F.lit(EARTH_RADIUS_M) * _col(lon) * F.lit(math.pi) / F.lit(180.0)
    return F.when(placeable(lat, lon), x)


def mercator_y(lat: Column | str, lon: Column | str) -> Column:
    """``R * ln(tan(pi/4 + lat * pi / 360))``; null at or beyond the poles."""
    y = F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + _col(lat) * F.lit(math.pi) / F.lit(360.0)))
    return F.when(placeable(lat, lon), y)


def point(x: Column | str, y: Column | str) -> Column:
    """A ``{x, y}`` coordinate struct."""
    return F.struct(_col(x).alias("x"), _col(y).alias("y"))
