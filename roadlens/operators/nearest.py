"""Nearest-site lookup without a cross join.

Two exact strategies, chosen by the size of the site table:

* **Inline sites** (up to ``INLINE_SITE_LIMIT`` rows, checked with a count first): the sites
  become literal structs in one expression, so each point computes its distances inside
  whole-stage codegen with no exchange at all. A weather-station list is a few dozen rows.
* **Grid rounds** (any size): sites are keyed to square grid cells of ``w`` degrees; each point
  looks only at the 3×3 cells around its own. Any site outside that block is at least the
  metric's ``reach(w)`` away, so a point whose best candidate is within reach is final; the
  others repeat with cells twice as wide. Every round is an equi-join on the cell key, so the
  work stays proportional to the candidates near each point.

Great-circle distance crosses the ±180° meridian in both strategies; raw degrees do not.

Ties go to the lowest site ordinal in both strategies.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.geo import EARTH_RADIUS_KM, degree_distance2, haversine_km
from roadlens.session import ensure_shared_dir

INLINE_SITE_LIMIT = 2048


@dataclass(frozen=True)
class Metric:
    """A ranking distance between (lat, lon) pairs: as a Column function, as the same formula in
    SQL text (placeholders ``{lat}``, ``{lon}``, ``{site_lat}``, ``{site_lon}``), and a lower
    bound on it for any site outside the 3×3 block of cells ``width`` degrees wide."""

    name: str
    distance: Callable[[Column, Column, Column, Column], Column]
    sql: str
    reach: Callable[[Column, float], Column]
    wraps: bool = False  # whether longitudes 360 degrees apart are one place


def _degree_reach(lat: Column, width: float) -> Column:
    return F.lit(width * width)


def _haversine_reach(lat: Column, width: float) -> Column:
    w = math.radians(width)
    phi = F.radians(F.abs(lat))
    across_meridians = F.asin(F.least(F.lit(1.0), F.cos(phi) * F.lit(math.sin(min(w, math.pi / 2)))))
    to_pole = F.greatest(F.lit(0.0), F.lit(math.pi / 2) - phi)
    return F.lit(EARTH_RADIUS_KM) * F.least(F.lit(w), across_meridians, to_pole)


# Squared straight distance in raw degrees (the metric stations are assigned by).
DEGREES = Metric(
    "degrees", degree_distance2,
    "(pow({lat} - {site_lat}, 2.0D) + pow({lon} - {site_lon}, 2.0D))",
    _degree_reach)
# Great-circle distance in kilometres.
HAVERSINE = Metric(
    "haversine", haversine_km,
    "(" + repr(2 * EARTH_RADIUS_KM) + "D * asin(sqrt(least(1.0D, "
    "pow(sin((radians({site_lat}) - radians({lat})) / 2), 2.0D) + cos(radians({lat})) "
    "* cos(radians({site_lat})) * pow(sin((radians({site_lon}) - radians({lon})) / 2), 2.0D)))))",
    _haversine_reach, wraps=True)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def _inline_nearest(points: DataFrame, site_rows: list, lat: str, lon: str,
                    metric: Metric, prefix: str) -> DataFrame:
    """Nearest site as one ``least`` over literal per-site structs, all inside codegen. The
    expression is rendered as SQL text once, so it costs one call to build."""
    candidates = [
        "named_struct('d', "
        + metric.sql.format(lat=f"`{lat}`", lon=f"`{lon}`", site_lat=_sql_double(r["lat"]),
                            site_lon=_sql_double(r["lon"]))
        + f", 'ordinal', CAST({int(r['ordinal'])} AS BIGINT), 'station', {_sql_text(r['station'])}, "
        + f"'lat', {_sql_double(r['lat'])}, 'lon', {_sql_double(r['lon'])})"
        for r in site_rows]
    best = F.expr(f"least({', '.join(candidates)})" if len(candidates) > 1 else candidates[0])
    located = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    return (points
            .withColumn("_best", F.when(located, best))
            .withColumns({f"{prefix}station": F.col("_best.station"),
                          f"{prefix}ordinal": F.col("_best.ordinal"),
                          f"{prefix}distance": F.col("_best.d"),
                          f"{prefix}lat": F.col("_best.lat"),
                          f"{prefix}lon": F.col("_best.lon")})
            .drop("_best"))


def _grid_nearest(points: DataFrame, sites: DataFrame, lat: str, lon: str, metric: Metric,
                  prefix: str, cell_deg: float, max_rounds: int) -> DataFrame:
    key = "_point_id"
    ensure_shared_dir(points.sparkSession)
    # Materialise the point ids once, so every round and the final join see the same ids.
    pts = points.withColumn(key, F.monotonically_increasing_id()).checkpoint()
    pending = pts.select(key, lat, lon).where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    found = None
    width = cell_deg
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    for round_no in range(max_rounds):
        # A site that wraps is found from either side of the meridian.
        turns = F.array(*[F.lit(360.0 * k) for k in ((-1, 0, 1) if metric.wraps else (0,))])
        site_cells = (sites.withColumn("turn", F.explode(turns)).select(
            "ordinal", "station", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"),
            F.floor(F.col("lat") / width).alias("cy"),
            F.floor((F.col("lon") + F.col("turn")) / width).alias("cx")).distinct())
        probe = (pending
                 .withColumn("oy", F.explode(offsets))
                 .withColumn("ox", F.explode(offsets))
                 .withColumn("cy", F.floor(F.col(lat) / width) + F.col("oy"))
                 .withColumn("cx", F.floor(F.col(lon) / width) + F.col("ox")))
        best = (probe.join(site_cells, ["cy", "cx"])
                .withColumn("d", metric.distance(F.col(lat), F.col(lon), F.col("s_lat"),
                                                 F.col("s_lon")))
                .groupBy(key)
                .agg(F.min(F.struct("d", "ordinal", "station", F.col("s_lat").alias("lat"),
                                    F.col("s_lon").alias("lon"))).alias("b")))
        last = round_no == max_rounds - 1
        scored = pending.join(best, key, "left").checkpoint()
        done = F.col("b").isNotNull() & (F.lit(last) | (F.col("b.d") <= metric.reach(F.col(lat), width)))
        final = scored.where(done).select(key, "b")
        found = final if found is None else found.unionByName(final)
        pending = scored.where(~done).select(key, lat, lon)
        width *= 2
    return (pts.join(found, key, "left")
            .withColumns({f"{prefix}station": F.col("b.station"),
                          f"{prefix}ordinal": F.col("b.ordinal"),
                          f"{prefix}distance": F.col("b.d"),
                          f"{prefix}lat": F.col("b.lat"),
                          f"{prefix}lon": F.col("b.lon")})
            .drop("b", key))


def nearest_site(points: DataFrame, sites: DataFrame, metric: Metric = DEGREES,
                 lat: str = "lat", lon: str = "lon", prefix: str = "nearest_",
                 inline_limit: int = INLINE_SITE_LIMIT, cell_deg: float = 0.25,
                 max_rounds: int = 12) -> DataFrame:
    """Add ``<prefix>station``, ``<prefix>ordinal``, ``<prefix>distance`` (the metric value
    for the chosen site) and the site's ``<prefix>lat``/``<prefix>lon`` to every point; NULL
    for points without coordinates.

    ``sites`` needs ``ordinal``, ``station``, ``lat`` and ``lon``."""
    sites = sites.select("ordinal", "station", "lat", "lon")
    # One bounded read decides the strategy: at most inline_limit + 1 rows reach the driver.
    rows = sites.limit(inline_limit + 1).collect()
    if not rows:
        raise ValueError("nearest_site: the site table is empty")
    if len(rows) <= inline_limit:
        return _inline_nearest(points, sorted(rows, key=lambda r: r["ordinal"]), lat, lon,
                               metric, prefix)
    return _grid_nearest(points, sites, lat, lon, metric, prefix, cell_deg, max_rounds)
