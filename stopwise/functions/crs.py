"""Map projections as column expressions.

Every formula is written once against a small math adapter, so the same code
builds Spark column expressions (evaluated inside whole-stage codegen) and
plain numpy arrays (used by tests and by brute-force checks).

Supported coordinate reference systems:

* EPSG:4326 - longitude, latitude in degrees (WGS84).
* EPSG:3857 - spherical Web Mercator, sphere radius 6378137 m.
* EPSG:32610 - UTM zone 10N on WGS84, Krueger series to fourth order
  (Karney 2011).
* EPSG:3005 - BC Albers equal-area conic on GRS80 (Snyder 1987).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sphere radius of Web Mercator and the WGS84 / GRS80 semi-major axis, metres.
EARTH_RADIUS_M = 6378137.0
WGS84_F = 1.0 / 298.257223563
GRS80_F = 1.0 / 298.257222101


class _SparkMath:
    sin = staticmethod(F.sin)
    cos = staticmethod(F.cos)
    tan = staticmethod(F.tan)
    atan = staticmethod(F.atan)
    atan2 = staticmethod(F.atan2)
    sinh = staticmethod(F.sinh)
    cosh = staticmethod(F.cosh)
    atanh = staticmethod(F.atanh)
    asin = staticmethod(F.asin)
    sqrt = staticmethod(F.sqrt)
    log = staticmethod(F.log)


class _NumpyMath:
    sin = staticmethod(np.sin)
    cos = staticmethod(np.cos)
    tan = staticmethod(np.tan)
    atan = staticmethod(np.arctan)
    atan2 = staticmethod(np.arctan2)
    sinh = staticmethod(np.sinh)
    cosh = staticmethod(np.cosh)
    atanh = staticmethod(np.arctanh)
    asin = staticmethod(np.arcsin)
    sqrt = staticmethod(np.sqrt)
    log = staticmethod(np.log)


def _math_for(value):
    return _SparkMath if isinstance(value, Column) else _NumpyMath


_DEG = math.pi / 180.0


# ---------------------------------------------------------------- Web Mercator
def mercator_forward(lon, lat):
    """EPSG:4326 degrees to EPSG:3857 metres."""
    m = _math_for(lon)
    x = lon * (_DEG * EARTH_RADIUS_M)
    y = m.log(m.tan(lat * (_DEG / 2.0) + math.pi / 4.0)) * EARTH_RADIUS_M
    return x, y


def mercator_inverse(x, y):
    """EPSG:3857 metres to EPSG:4326 degrees."""
    m = _math_for(x)
    lon = x / EARTH_RADIUS_M / _DEG
    lat = m.atan(m.sinh(y / EARTH_RADIUS_M)) / _DEG
    return lon, lat


# ----------------------------------------------------------------------- UTM
def _utm_constants(f: float = WGS84_F):
    n = f / (2.0 - f)
    e = math.sqrt(f * (2.0 - f))
    big_a = EARTH_RADIUS_M / (1.0 + n) * (1.0 + n ** 2 / 4.0 + n ** 4 / 64.0)
    k = 0.9996 * big_a
    alpha = (
        n / 2.0 - 2.0 * n ** 2 / 3.0 + 5.0 * n ** 3 / 16.0 + 41.0 * n ** 4 / 180.0,
        13.0 * n ** 2 / 48.0 - 3.0 * n ** 3 / 5.0 + 557.0 * n ** 4 / 1440.0,
        61.0 * n ** 3 / 240.0 - 103.0 * n ** 4 / 140.0,
        49561.0 * n ** 4 / 161280.0,
    )
    beta = (
        n / 2.0 - 2.0 * n ** 2 / 3.0 + 37.0 * n ** 3 / 96.0,
        n ** 2 / 48.0 + n ** 3 / 15.0,
        17.0 * n ** 3 / 480.0,
    )
    delta = (
        2.0 * n - 2.0 * n ** 2 / 3.0 - 2.0 * n ** 3,
        7.0 * n ** 2 / 3.0 - 8.0 * n ** 3 / 5.0,
        56.0 * n ** 3 / 15.0,
    )
    return e, k, alpha, beta, delta


_E, _K, _ALPHA, _BETA, _DELTA = _utm_constants()


def utm_conformal(lon, lat, zone: int = 10):
    """First stage of the UTM forward map: conformal (xi', eta')."""
    m = _math_for(lon)
    lon0 = 6.0 * zone - 183.0
    s = m.sin(lat * _DEG)
    lam = (lon - lon0) * _DEG
    t = m.sinh(m.atanh(s) - m.atanh(s * _E) * _E)
    xi = m.atan2(t, m.cos(lam))
    eta = m.atanh(m.sin(lam) / m.sqrt(t * t + 1.0))
    return xi, eta


def utm_from_conformal(xi, eta):
    """Second stage of the UTM forward map: Krueger series to easting, northing."""
    m = _math_for(xi)
    x_sum = eta
    y_sum = xi
    for j, a in enumerate(_ALPHA, start=1):
        x_sum = x_sum + m.cos(xi * (2 * j)) * m.sinh(eta * (2 * j)) * a
        y_sum = y_sum + m.sin(xi * (2 * j)) * m.cosh(eta * (2 * j)) * a
    return x_sum * _K + 500000.0, y_sum * _K


def utm_forward(lon, lat, zone: int = 10):
    """EPSG:4326 degrees to UTM (northern hemisphere) metres."""
    xi, eta = utm_conformal(lon, lat, zone)
    return utm_from_conformal(xi, eta)


def utm_inverse(x, y, zone: int = 10):
    """UTM (northern hemisphere) metres to EPSG:4326 degrees."""
    m = _math_for(x)
    xi = y / _K
    eta = (x - 500000.0) / _K
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - m.sin(xi * (2 * j)) * m.cosh(eta * (2 * j)) * b
        eta_p = eta_p - m.cos(xi * (2 * j)) * m.sinh(eta * (2 * j)) * b
    chi = m.asin(m.sin(xi_p) / m.cosh(eta_p))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + m.sin(chi * (2 * j)) * d
    lon0 = 6.0 * zone - 183.0
    lam = m.atan2(m.sinh(eta_p), m.cos(xi_p))
    return lam / _DEG + lon0, phi / _DEG


# -------------------------------------------------------------------- Albers
def _albers_constants(
    f: float = GRS80_F,
    lat1: float = 50.0,
    lat2: float = 58.5,
    lat0: float = 45.0,
    lon0: float = -126.0,
):
    e2 = f * (2.0 - f)
    e = math.sqrt(e2)

    def q(phi):
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) + math.atanh(e * s) / e)

    def m2(phi):
        s = math.sin(phi)
        return math.cos(phi) ** 2 / (1 - e2 * s * s)

    p1, p2, p0 = lat1 * _DEG, lat2 * _DEG, lat0 * _DEG
    n = (m2(p1) - m2(p2)) / (q(p2) - q(p1))
    c = m2(p1) + n * q(p1)
    rho0 = EARTH_RADIUS_M * math.sqrt(c - n * q(p0)) / n
    return e, e2, n, c, rho0, lon0


_AE, _AE2, _AN, _AC, _ARHO0, _ALON0 = _albers_constants()


def albers_forward(lon, lat):
    """EPSG:4326 degrees to BC Albers (EPSG:3005) metres; no datum shift."""
    m = _math_for(lon)
    s = m.sin(lat * _DEG)
    q = (s / (s * s * (-_AE2) + 1.0) + m.atanh(s * _AE) / _AE) * (1.0 - _AE2)
    rho = m.sqrt(q * (-_AN) + _AC) * (EARTH_RADIUS_M / _AN)
    theta = (lon - _ALON0) * (_DEG * _AN)
    return m.sin(theta) * rho + 1000000.0, _ARHO0 - m.cos(theta) * rho


# ------------------------------------------------------------ DataFrame glue
def with_projected(
    df: DataFrame, lon: str, lat: str, x_out: str, y_out: str, crs: str = "utm10"
) -> DataFrame:
    """Add projected metre columns for flat lon/lat columns.

    ``crs`` is ``utm10`` (EPSG:32610), ``albers`` (EPSG:3005) or ``mercator``
    (EPSG:3857). UTM is staged through two temporary columns so the long
    series does not repeat its shared subexpressions.
    """
    lon_c, lat_c = F.col(lon), F.col(lat)
    if crs == "utm10":
        xi, eta = utm_conformal(lon_c, lat_c, 10)
        staged = df.withColumns({"__xi": xi, "__eta": eta})
        x, y = utm_from_conformal(F.col("__xi"), F.col("__eta"))
        return staged.withColumns({x_out: x, y_out: y}).drop("__xi", "__eta")
    if crs == "albers":
        x, y = albers_forward(lon_c, lat_c)
    elif crs == "mercator":
        x, y = mercator_forward(lon_c, lat_c)
    else:
        raise ValueError(f"unknown projection {crs!r}")
    return df.withColumns({x_out: x, y_out: y})


def project_vertices(vertices: Column, crs: str) -> Column:
    """Project an ``array<struct<x,y>>`` of degree vertices into metres."""
    if crs == "mercator":
        def one(p):
            x, y = mercator_forward(p["x"], p["y"])
            return F.struct(x.alias("x"), y.alias("y"))
        return F.transform(vertices, one)
    if crs == "utm10":
        def stage(p):
            xi, eta = utm_conformal(p["x"], p["y"], 10)
            return F.struct(xi.alias("x"), eta.alias("y"))

        def finish(p):
            x, y = utm_from_conformal(p["x"], p["y"])
            return F.struct(x.alias("x"), y.alias("y"))
        return F.transform(F.transform(vertices, stage), finish)
    raise ValueError(f"unknown projection {crs!r}")
