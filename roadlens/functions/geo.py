"""Coordinate functions as native Spark expressions.

Accidents arrive in the Estonian national grid (EPSG:3301): a Lambert conformal conic with two
standard parallels on the GRS80 ellipsoid. ``grid_to_wgs84`` inverts that projection with the
closed form of Snyder, *Map Projections: A Working Manual* (1987), chapter 15, and the series of
equation 3-5 for latitude from the conformal latitude. The datum shift to WGS84 is zero.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# EPSG:3301 parameters: GRS80 ellipsoid, standard parallels 58°00' and 59°20',
# latitude of origin 57°31'03.19415", central meridian 24°, false easting and northing.
SEMI_MAJOR_M = 6378137.0
INVERSE_FLATTENING = 298.257222101
STANDARD_PARALLEL_1_DEG = 58.0
STANDARD_PARALLEL_2_DEG = 59.0 + 20.0 / 60.0
ORIGIN_LAT_DEG = 57.0 + 31.0 / 60.0 + 3.19415 / 3600.0
CENTRAL_MERIDIAN_DEG = 24.0
FALSE_EASTING_M = 500000.0
FALSE_NORTHING_M = 6375000.0

# Mean Earth radius (IUGG) used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def _lcc_constants() -> dict[str, float]:
    f = 1.0 / INVERSE_FLATTENING
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def m(phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

    def t(phi: float) -> float:
        s = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (STANDARD_PARALLEL_1_DEG, STANDARD_PARALLEL_2_DEG,
                                            ORIGIN_LAT_DEG))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    a_f = SEMI_MAJOR_M * big_f
    rho0 = a_f * t(p0) ** n
    return {
        "n": n,
        "aF": a_f,
        "rho0": rho0,
        # Coefficients of sin 2χ, sin 4χ, sin 6χ, sin 8χ (Snyder eq. 3-5).
        "c2": e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360,
        "c4": 7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520,
        "c6": 7 * e2**3 / 120 + 81 * e2**4 / 1120,
        "c8": 4279 * e2**4 / 161280,
    }


LCC = _lcc_constants()


def grid_to_wgs84(northing: Column, easting: Column) -> tuple[Column, Column]:
    """(latitude, longitude) in degrees of a grid point given as (northing, easting) metres."""
    c = LCC
    dx = easting - F.lit(FALSE_EASTING_M)
    dy = F.lit(c["rho0"]) - (northing - F.lit(FALSE_NORTHING_M))
    rho = F.hypot(dx, dy)
    t = F.pow(rho / F.lit(c["aF"]), F.lit(1.0 / c["n"]))
    chi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)
    lat = (chi
           + F.lit(c["c2"]) * F.sin(F.lit(2.0) * chi)
           + F.lit(c["c4"]) * F.sin(F.lit(4.0) * chi)
           + F.lit(c["c6"]) * F.sin(F.lit(6.0) * chi)
           + F.lit(c["c8"]) * F.sin(F.lit(8.0) * chi))
    lon = F.lit(math.radians(CENTRAL_MERIDIAN_DEG)) + F.atan2(dx, dy) / F.lit(c["n"])
    return F.degrees(lat), F.degrees(lon)


def degree_distance2(lat: Column, lon: Column, site_lat: Column, site_lon: Column) -> Column:
    """Squared straight distance in raw degrees, the metric stations are assigned by."""
    return F.pow(lat - site_lat, F.lit(2.0)) + F.pow(lon - site_lon, F.lit(2.0))


def haversine_km(lat: Column, lon: Column, site_lat: Column, site_lon: Column) -> Column:
    """Great-circle distance in kilometres on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat), F.radians(site_lat)
    dphi = p2 - p1
    dlmb = F.radians(site_lon) - F.radians(lon)
    h = (F.pow(F.sin(dphi / 2), F.lit(2.0))
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), F.lit(2.0)))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def is_located(x: Column, y: Column) -> Column:
    """Both grid coordinates present and not NaN."""
    return x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
