"""Map projection and planar distance as Spark expressions.

Transverse Mercator on the WGS84 ellipsoid with the Krüger series of order
n^4 (Karney 2011), which is accurate to well under a millimetre within a
UTM zone.  Everything is built from native functions so the projection runs
inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
# UTM: scale on the central meridian and false easting (m).
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0


def utm_central_meridian(zone: int) -> float:
    """Central meridian in degrees of a UTM zone (zone 30 -> -3)."""
    return -183.0 + 6.0 * zone


def _series():
    n = WGS84_F / (2 - WGS84_F)
    rect = WGS84_A / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    alpha = [
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
        61 * n**3 / 240 - 103 * n**4 / 140,
        49561 * n**4 / 161280,
    ]
    return n, rect, alpha


def utm_columns(
    lon: str | Column, lat: str | Column, zone: int = 30, north: bool = True
) -> tuple[Column, Column]:
    """Easting and northing in metres of WGS84 longitude/latitude degrees.

    Either coordinate null gives nulls.
    """
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    n, rect, alpha = _series()
    ecc = 2 * math.sqrt(n) / (1 + n)
    phi = F.radians(lat_c)
    lam = F.radians(lon_c - F.lit(utm_central_meridian(zone)))
    sin_phi = F.sin(phi)
    tau = F.sinh(F.atanh(sin_phi) - F.lit(ecc) * F.atanh(F.lit(ecc) * sin_phi))
    xi_p = F.atan2(tau, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + tau * tau))
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(alpha, start=1):
        xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        eta = eta + F.lit(a) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
    easting = F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * rect) * eta
    northing = F.lit(UTM_K0 * rect) * xi
    if not north:
        northing = northing + F.lit(UTM_FALSE_NORTHING_SOUTH)
    return easting, northing
