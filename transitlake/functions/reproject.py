"""Finnish national grid EPSG:2392 (KKJ zone 2) to WGS84 longitude and latitude.

Three steps, each a small native expression tree:

1. Inverse transverse Mercator on the International 1924 ellipsoid by the
   Krüger series (Karney 2011, "Transverse Mercator with an accuracy of a few
   nanometers"), giving KKJ latitude and longitude.
2. Geodetic to geocentric coordinates, then a seven-parameter Helmert shift in
   the position-vector convention from KKJ to WGS84.
3. Geocentric back to WGS84 latitude and longitude by Bowring's formula.

The formulas are written against a small math namespace so the same code builds
Spark column expressions (``SPARK_MATH``) or plain floats (``PYTHON_MATH``).
"""

from __future__ import annotations

import math
from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Source grid: International 1924 ellipsoid, central meridian 24 E, scale 1,
# false easting 2,500,000 m, false northing 0.
GRID_A = 6378388.0
GRID_F = 1 / 297.0
GRID_LON0 = 24.0
GRID_K0 = 1.0
GRID_FALSE_EASTING = 2500000.0

# KKJ to WGS84 Helmert shift, position-vector convention:
# translation in metres, rotation in arc seconds, scale in parts per million.
HELMERT_T = (-96.062, -82.428, -121.753)
HELMERT_R_ARCSEC = (4.801, 0.345, -1.376)
HELMERT_S_PPM = 1.496

# Target ellipsoid WGS84.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563

PYTHON_MATH = SimpleNamespace(
    sin=math.sin,
    cos=math.cos,
    sinh=math.sinh,
    cosh=math.cosh,
    asin=math.asin,
    atan=math.atan,
    atan2=math.atan2,
    sqrt=math.sqrt,
)
SPARK_MATH = SimpleNamespace(
    sin=F.sin,
    cos=F.cos,
    sinh=F.sinh,
    cosh=F.cosh,
    asin=F.asin,
    atan=F.atan,
    atan2=F.atan2,
    sqrt=F.sqrt,
)


def _series_coefficients(f: float):
    """Rectifying radius and the inverse Krüger and conformal-latitude coefficients."""
    n = f / (2 - f)
    n2, n3, n4 = n * n, n**3, n**4
    big_a = GRID_A / (1 + n) * (1 + n2 / 4 + n4 / 64)
    beta = (
        n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360,
        n2 / 48 + n3 / 15 - 437 * n4 / 1440,
        17 * n3 / 480 - 37 * n4 / 840,
        4397 * n4 / 161280,
    )
    delta = (
        2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45,
        7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45,
        56 * n3 / 15 - 136 * n4 / 35,
        4279 * n4 / 630,
    )
    return big_a, beta, delta


_BIG_A, _BETA, _DELTA = _series_coefficients(GRID_F)


def grid_to_kkj(x, y, m):
    """Step 1: easting x and northing y to KKJ latitude and longitude in radians."""
    xi0 = y / (GRID_K0 * _BIG_A)
    eta0 = (x - GRID_FALSE_EASTING) / (GRID_K0 * _BIG_A)
    xi, eta = xi0, eta0
    for j, b in enumerate(_BETA, start=1):
        xi = xi - b * m.sin(2 * j * xi0) * m.cosh(2 * j * eta0)
        eta = eta - b * m.cos(2 * j * xi0) * m.sinh(2 * j * eta0)
    chi = m.asin(m.sin(xi) / m.cosh(eta))
    lon = math.radians(GRID_LON0) + m.atan(m.sinh(eta) / m.cos(xi))
    lat = chi
    for j, d in enumerate(_DELTA, start=1):
        lat = lat + d * m.sin(2 * j * chi)
    return lat, lon


def kkj_to_wgs84_xyz(lat, lon, m):
    """Step 2: KKJ geodetic (radians, on the ellipsoid) to WGS84 geocentric metres."""
    e2 = GRID_F * (2 - GRID_F)
    sin_lat = m.sin(lat)
    n = GRID_A / m.sqrt(1 - e2 * sin_lat * sin_lat)
    x = n * m.cos(lat) * m.cos(lon)
    y = n * m.cos(lat) * m.sin(lon)
    z = n * (1 - e2) * sin_lat
    rx, ry, rz = (math.radians(r / 3600.0) for r in HELMERT_R_ARCSEC)
    s = 1 + HELMERT_S_PPM * 1e-6
    tx, ty, tz = HELMERT_T
    return (
        tx + s * (x - rz * y + ry * z),
        ty + s * (rz * x + y - rx * z),
        tz + s * (-ry * x + rx * y + z),
    )


def xyz_to_wgs84(x, y, z, m):
    """Step 3: geocentric metres to WGS84 (lon, lat) in degrees by Bowring's formula."""
    a = WGS84_A
    b = a * (1 - WGS84_F)
    e2 = WGS84_F * (2 - WGS84_F)
    ep2 = (a * a - b * b) / (b * b)
    p = m.sqrt(x * x + y * y)
    theta = m.atan2(z * a, p * b)
    st, ct = m.sin(theta), m.cos(theta)
    lat = m.atan2(z + ep2 * b * st * st * st, p - e2 * a * ct * ct * ct)
    lon = m.atan2(y, x)
    return lon * (180.0 / math.pi), lat * (180.0 / math.pi)


def reproject_points(df: DataFrame, x: str = "x", y: str = "y", lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add WGS84 ``lon`` and ``lat`` (doubles) for EPSG:2392 columns ``x`` (easting), ``y`` (northing).

    Rows with a null coordinate get null results. One projection per step keeps
    each generated expression small.
    """
    keep = [c for c in df.columns if c not in (lon, lat)]
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    k_lat, k_lon = grid_to_kkj(xs, ys, SPARK_MATH)
    step1 = df.select(*keep, k_lat.alias("_klat"), k_lon.alias("_klon"))
    gx, gy, gz = kkj_to_wgs84_xyz(F.col("_klat"), F.col("_klon"), SPARK_MATH)
    step2 = step1.select(*keep, gx.alias("_gx"), gy.alias("_gy"), gz.alias("_gz"))
    out_lon, out_lat = xyz_to_wgs84(F.col("_gx"), F.col("_gy"), F.col("_gz"), SPARK_MATH)
    return step2.select(*keep, out_lon.alias(lon), out_lat.alias(lat))
