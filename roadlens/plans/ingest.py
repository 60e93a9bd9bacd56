"""Ingest plans: raw feed rows to the three lake tables.

* ``ingest_accidents``: keeps located crash records, converts the national grid to WGS84,
  attaches the nearest weather station and adds calendar features. No shuffle: the
  station lookup is an inline expression over a size-checked station list.
* ``ingest_weather``: names each workbook row's station, turns the hour cell into an integer
  UTC hour and turns NaN measures into NULL.
* ``ingest_density``: keeps the five survey columns the road join needs.

Each plan is a lazy DataFrame; ``write_*`` functions persist them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.calendar import calendar_columns, hour_of_day_fraction, parse_register_time, season
from roadlens.functions.geo import grid_to_wgs84, is_located
from roadlens.functions.labels import nan_to_null, urban_label
from roadlens.operators.nearest import DEGREES, nearest_site
from roadlens.session import keep_methods_compiled
from roadlens.sources.tables import (DENSITY_COLUMNS, STATION_COLUMNS, WEATHER_HOURS_COLUMNS,
                                     WEATHER_MEASURES, check_columns, file_column)

# Columns ingest adds to each located accident row.
ACCIDENT_DERIVED = ("nearest_station", "year", "month", "day", "hour", "weekday", "season", "urban")

WEATHER_LAKE_COLUMNS = ("station", "year", "month", "day", "hour") + WEATHER_MEASURES
DENSITY_LAKE_COLUMNS = tuple(DENSITY_COLUMNS)


def locate_accidents(crashes: DataFrame) -> DataFrame:
    """Located rows with ``lat``/``lon`` added (WGS84 degrees of northing ``x``, easting ``y``)."""
    lat, lon = grid_to_wgs84(F.col("x"), F.col("y"))
    return crashes.where(is_located(F.col("x"), F.col("y"))).withColumns({"lat": lat, "lon": lon})


def ingest_accidents(crashes: DataFrame, stations: DataFrame) -> DataFrame:
    """Enriched accident rows: every located crash record (repeats stay), with ``x`` and ``y``
    replaced by latitude and longitude, ``time`` parsed, the nearest station by raw-degree
    distance and the calendar, season and urban features."""
    check_columns(stations, STATION_COLUMNS, "weather_stations")
    keep_methods_compiled(crashes.sparkSession)  # these rows have some 70 columns
    located = nearest_site(locate_accidents(crashes), stations, DEGREES, prefix="_near_")
    ts = parse_register_time(F.col("time"))
    out = (located
           .withColumn("time", ts)
           .withColumns({"x": F.col("lat"), "y": F.col("lon"),
                         "road_kilometer": nan_to_null(F.col("road_kilometer")),
                         "nearest_station": F.col("_near_station")})
           .withColumns(calendar_columns(F.col("time")))
           .withColumns({"season": season(F.col("time")),
                         "urban": urban_label(F.col("is_settlement"))}))
    return out.drop("lat", "lon", "_near_station", "_near_ordinal", "_near_distance",
                    "_near_lat", "_near_lon")


def ingest_weather(hours: DataFrame) -> DataFrame:
    """One lake row per workbook row: station from the file name (up to the first dot), integer
    UTC hour, the eight measures with NaN as NULL. Repeats and revisions all stay."""
    check_columns(hours, WEATHER_HOURS_COLUMNS, "weather_hours")
    return hours.select(
        F.substring_index(F.col("source_file"), ".", 1).alias("station"),
        "year", "month", "day",
        hour_of_day_fraction(F.col("hour")).alias("hour"),
        *[nan_to_null(F.col(m)).alias(m) for m in WEATHER_MEASURES],
        *file_column(hours),
    )


def ingest_weather_versions(hours: DataFrame) -> DataFrame:
    """``ingest_weather`` rows that keep ``loaded_at``, for merging deliveries."""
    check_columns(hours, WEATHER_HOURS_COLUMNS, "weather_hours")
    return hours.select(
        F.substring_index(F.col("source_file"), ".", 1).alias("station"),
        "year", "month", "day",
        hour_of_day_fraction(F.col("hour")).alias("hour"),
        *[nan_to_null(F.col(m)).alias(m) for m in WEATHER_MEASURES],
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )


def ingest_density(counts: DataFrame) -> DataFrame:
    """The five survey columns of every row (repeats and reversed ranges stay); fails when
    one of them is missing."""
    check_columns(counts, DENSITY_COLUMNS, "traffic_counts")
    return counts.select(*DENSITY_LAKE_COLUMNS, *file_column(counts))


def _sql_number(value: float) -> str:
    return repr(float(value))


def _accidents_sql() -> str:
    from roadlens.functions import geo
    from roadlens.sources.headers import ACCIDENT_HEADERS

    c = geo.LCC
    replaced = {
        "time": "g._ts AS time", "x": "g._lat AS x", "y": "g._lon AS y",
        "road_kilometer": "CASE WHEN isnan(g.road_kilometer) THEN NULL ELSE g.road_kilometer END AS road_kilometer",
    }
    register_columns = ",\n       ".join(
        replaced.get(col, f"g.{col}") for col in [*ACCIDENT_HEADERS.values(), "loaded_at"])
    return f"""
WITH located AS (
    SELECT cr.*,
           cr.y - {_sql_number(geo.FALSE_EASTING_M)} AS _dx,
           {_sql_number(c['rho0'])} - (cr.x - {_sql_number(geo.FALSE_NORTHING_M)}) AS _dy,
           row_number() OVER () AS _rid
    FROM crash_records cr
    WHERE cr.x IS NOT NULL AND cr.y IS NOT NULL AND NOT isnan(cr.x) AND NOT isnan(cr.y)
), conformal AS (
    SELECT *,
           pi() / 2 - 2 * atan(pow(sqrt(_dx * _dx + _dy * _dy) / {_sql_number(c['aF'])},
                                   1.0 / {_sql_number(c['n'])})) AS _chi,
           atan2(_dx, _dy) / {_sql_number(c['n'])} AS _dlon
    FROM located
), geographic AS (
    SELECT *,
           degrees(_chi + {_sql_number(c['c2'])} * sin(2 * _chi) + {_sql_number(c['c4'])} * sin(4 * _chi)
                   + {_sql_number(c['c6'])} * sin(6 * _chi) + {_sql_number(c['c8'])} * sin(8 * _chi)) AS _lat,
           degrees(radians({_sql_number(geo.CENTRAL_MERIDIAN_DEG)}) + _dlon) AS _lon,
           CASE WHEN regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS _ts
    FROM conformal
), nearest AS (
    SELECT g._rid,
           first(s.station ORDER BY (g._lat - s.lat) * (g._lat - s.lat)
                                    + (g._lon - s.lon) * (g._lon - s.lon), s.ordinal) AS nearest_station
    FROM geographic g, weather_stations s
    GROUP BY g._rid
)
SELECT {register_columns},
       n.nearest_station,
       CAST(year(g._ts) AS INTEGER) AS year, CAST(month(g._ts) AS INTEGER) AS month,
       CAST(day(g._ts) AS INTEGER) AS day, CAST(hour(g._ts) AS INTEGER) AS hour,
       CAST(isodow(g._ts) - 1 AS INTEGER) AS weekday,
       (SELECT max_by(season, since) FROM (VALUES (0, 'Winter'), (320, 'Spring'), (622, 'Summer'), (924, 'Fall'), (1221, 'Winter'))
           AS seasons (since, season) WHERE since <= coalesce(month(g._ts) * 100 + day(g._ts), 320)) AS season,
       CASE WHEN g.is_settlement = 'JAH' THEN 'Urban' ELSE 'Rural' END AS urban
FROM geographic g JOIN nearest n ON g._rid = n._rid
"""


# DuckDB SQL over the landed tables for the enriched accident rows (independent check).
ACCIDENTS_SQL = _accidents_sql()

# DuckDB SQL for the hourly weather lake rows.
WEATHER_LAKE_SQL = """
SELECT split_part(source_file, '.', 1) AS station, year, month, day,
       CAST(floor(round(hour * 86400) / 3600) AS INTEGER) % 24 AS hour,
""" + ",\n".join(f"       CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in WEATHER_MEASURES) + """
FROM weather_hours
"""

# DuckDB SQL for the road segment volume lake rows.
DENSITY_LAKE_SQL = 'SELECT road_number, start, "end", AADT_vehicles_per_day, survey_year FROM traffic_counts'
