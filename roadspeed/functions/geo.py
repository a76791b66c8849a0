"""Planar geometry and the transverse Mercator projection as Spark columns.

The projection follows Krüger's series in the form given by Karney (2011),
accurate to well below a millimetre inside a UTM zone, computed entirely with
built-in math functions so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS 84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING = 0.0


def _kruger_coefficients():
    f = 1.0 / WGS84_INV_F
    n = f / (2.0 - f)
    n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
    rect_a = WGS84_A / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0 + n6 / 256.0)
    alpha = [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]
    ecc = math.sqrt(f * (2.0 - f))
    return rect_a, alpha, ecc


_RECT_A, _ALPHA, _ECC = _kruger_coefficients()


def central_meridian(zone: int) -> float:
    return -183.0 + 6.0 * zone


def project_utm(df: DataFrame, lon: str = "lon", lat: str = "lat", zone: int = 49,
                x: str = "x", y: str = "y") -> DataFrame:
    """Add x, y: the UTM projection of lon, lat in one fixed zone (metres).

    Every point uses ``zone`` even where another zone would apply, and the
    false northing is 0 in both hemispheres.  Intermediate terms are staged as
    named columns so the plan stays small; they are dropped at the end.
    """
    lam0 = math.radians(central_meridian(zone))
    phi = F.radians(F.col(lat))
    lam = F.radians(F.col(lon)) - F.lit(lam0)
    e = F.lit(_ECC)
    staged = df.withColumn(
        "_tm_t", F.sinh(F.atanh(F.sin(phi)) - e * F.atanh(e * F.sin(phi)))
    ).withColumn("_tm_lam", lam)
    t = F.col("_tm_t")
    staged = staged.withColumn("_tm_xi", F.atan2(t, F.cos(F.col("_tm_lam")))).withColumn(
        "_tm_eta", F.atanh(F.sin(F.col("_tm_lam")) / F.sqrt(F.lit(1.0) + t * t))
    )
    xi0, eta0 = F.col("_tm_xi"), F.col("_tm_eta")
    xi, eta = xi0, eta0
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * xi0) * F.cosh(F.lit(2.0 * j) * eta0)
        eta = eta + F.lit(a) * F.cos(F.lit(2.0 * j) * xi0) * F.sinh(F.lit(2.0 * j) * eta0)
    k = UTM_K0 * _RECT_A
    return (
        staged.withColumn(x, F.lit(UTM_FALSE_EASTING) + F.lit(k) * eta)
        .withColumn(y, F.lit(UTM_FALSE_NORTHING) + F.lit(k) * xi)
        .drop("_tm_t", "_tm_lam", "_tm_xi", "_tm_eta")
    )


def hypot(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def closest_on_segment(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column):
    """(parameter t in [0, 1], closest x, closest y) of a point on a segment.

    Degenerate segments give t = 0.  End points are taken verbatim so that
    the same vertex reached from two segments gives the same coordinates.
    """
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    raw = F.when(len2 > 0, ((px - x1) * dx + (py - y1) * dy) / len2).otherwise(F.lit(0.0))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), raw))
    return t, *point_on_segment(t, x1, y1, x2, y2)


def point_on_segment(t: Column, x1: Column, y1: Column, x2: Column, y2: Column):
    """(x, y) at parameter ``t`` of a segment, with its end points taken verbatim."""
    dx, dy = x2 - x1, y2 - y1
    cx = F.when(t <= 0, x1).when(t >= 1, x2).otherwise(x1 + t * dx)
    cy = F.when(t <= 0, y1).when(t >= 1, y2).otherwise(y1 + t * dy)
    return cx, cy
