"""DuckDB SQL for the accident analytics, segment and weather queries.

Each constant states, over the landed tables registered as views under their names, what the
query of the same name in ``analytics``, ``segments``, ``weather`` or ``quality`` returns. The
SQL is written independently of the Spark plans (literal joins, windows over raw rows), so the
tests can hold the plans to it.
"""

from __future__ import annotations

from roadlens.plans.analytics import PARTICIPANT_FLAGS
from roadlens.plans.star import lake_sql
from roadlens.streaming.sql import UPSERT_WEATHER_HOURS_SQL

CURRENT_ACCIDENTS_CTE = """,
current AS (
    SELECT * FROM accidents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY loaded_at DESC) = 1)"""

CURRENT_WEATHER_CTE = """,
current_weather AS (
    SELECT * FROM (""" + UPSERT_WEATHER_HOURS_SQL + "))"

COUNTY_KEY = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
PARSED_TIME = ("CASE WHEN regexp_full_match(time, "
               "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
               "THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END")
HAVERSINE_KM = ("2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians(s.lat) - radians(a.lat)) / 2), 2) "
                "+ cos(radians(a.lat)) * cos(radians(s.lat)) "
                "* pow(sin((radians(s.lon) - radians(a.lon)) / 2), 2))))")
DENSITY_BAND = """CASE WHEN {c} < 2000 THEN '0-2000' WHEN {c} < 5000 THEN '2000-5000'
                 WHEN {c} < 10000 THEN '5000-10000' WHEN {c} >= 10000 THEN '10000+' END"""
WEATHER_CLASS = """CASE WHEN {p} = 0 AND {w} < 7 THEN 'Dry and calm'
                 WHEN {p} = 0 AND {w} >= 7 THEN 'Dry and windy'
                 WHEN {p} > 0 AND {w} < 7 THEN 'Rainy and calm'
                 WHEN {p} > 0 AND {w} >= 7 THEN 'Rainy and windy' END"""

LATEST_CRASH_VERSION_SQL = """
SELECT * FROM crash_records
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY loaded_at DESC) = 1"""

REPROJECT_COORDINATES_SQL = lake_sql("SELECT case_id, loaded_at, x AS lat, y AS lon FROM accidents")

_PAIRS_CTE = f""",
pts AS (SELECT *, x AS lat, y AS lon, row_number() OVER () AS _rid FROM accidents),
pairs AS (
    SELECT a._rid, a.case_id, a.loaded_at, s.station, s.ordinal, {HAVERSINE_KM} AS km,
           (a.lat - s.lat) * (a.lat - s.lat) + (a.lon - s.lon) * (a.lon - s.lon) AS d2
    FROM pts a, weather_stations s),
deg AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY _rid ORDER BY d2, ordinal) = 1),
gc AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY _rid ORDER BY km, ordinal) = 1)"""

NEAREST_STATION_SQL = lake_sql(
    "SELECT case_id, loaded_at, station, ordinal, sqrt(d2) AS distance_deg FROM deg", _PAIRS_CTE)

NEAREST_STATION_HAVERSINE_SQL = lake_sql(
    "SELECT case_id, loaded_at, station, ordinal, km AS distance_km FROM gc", _PAIRS_CTE)

NEAREST_STATION_METRIC_DISAGREEMENT_SQL = lake_sql("""
SELECT deg.case_id, deg.loaded_at, deg.station AS station_deg, gc.station AS station_km,
       deg.km - gc.km AS extra_km
FROM deg JOIN gc ON deg._rid = gc._rid
WHERE deg.ordinal <> gc.ordinal""", _PAIRS_CTE)

UPSERT_ACCIDENTS_SQL = lake_sql("SELECT * FROM current", CURRENT_ACCIDENTS_CTE)

MONTHLY_ACCIDENT_TREND_SQL = lake_sql("""
SELECT year, month, count(*) AS accidents, count_if(num_dead > 0) AS fatal_accidents,
       coalesce(sum(num_dead), 0) AS deaths, coalesce(sum(num_injured), 0) AS injured
FROM current WHERE year IS NOT NULL GROUP BY year, month""", CURRENT_ACCIDENTS_CTE)

WEEKDAY_HOUR_PROFILE_SQL = lake_sql("""
SELECT weekday, hour, count(*) AS accidents, sum(num_dead) AS deaths,
       count(*) / sum(count(*)) OVER () AS share
FROM current WHERE time IS NOT NULL GROUP BY weekday, hour""", CURRENT_ACCIDENTS_CTE)

COUNTY_YEAR_SEVERITY_RANK_SQL = lake_sql(f"""
SELECT year, county_key, accidents, deaths, deaths_per_100,
       CAST(1 + (SELECT count(*) FROM per p2 WHERE p2.year = per.year
                 AND p2.deaths_per_100 > per.deaths_per_100) AS INTEGER) AS rank
FROM per""", CURRENT_ACCIDENTS_CTE + f""",
per AS (
    SELECT year, {COUNTY_KEY.format(c='county')} AS county_key, count(*) AS accidents,
           sum(num_dead) AS deaths, 100.0 * sum(num_dead) / count(*) AS deaths_per_100
    FROM current WHERE year IS NOT NULL AND county IS NOT NULL GROUP BY 1, 2)""")

ROLLING_COUNTY_DEATHS_SQL = lake_sql("""
SELECT d.county_key, d.date, count(*) AS accidents_30d, sum(c.num_dead) AS deaths_30d
FROM (SELECT DISTINCT county_key, date FROM keyed) d
JOIN keyed c ON c.county_key = d.county_key AND c.date BETWEEN d.date - 29 AND d.date
GROUP BY d.county_key, d.date""", CURRENT_ACCIDENTS_CTE + f""",
keyed AS (SELECT {COUNTY_KEY.format(c='county')} AS county_key, CAST(time AS DATE) AS date, num_dead
          FROM current WHERE time IS NOT NULL AND county IS NOT NULL)""")

SPEED_LIMIT_SEVERITY_SQL = lake_sql("""
SELECT speed_limit, CASE WHEN is_settlement = 'JAH' THEN 'Urban' ELSE 'Rural' END AS urban,
       count(*) AS accidents, sum(num_dead) AS deaths, sum(num_injured) AS injured,
       100.0 * sum(num_dead) / count(*) AS deaths_per_100
FROM current WHERE speed_limit IS NOT NULL GROUP BY 1, 2""", CURRENT_ACCIDENTS_CTE)

COMMUNE_COUNTY_CONSISTENCY_SQL = lake_sql(f"""
SELECT commune, count(DISTINCT {COUNTY_KEY.format(c='county')}) AS counties, count(*) AS rows
FROM accidents WHERE commune IS NOT NULL AND county IS NOT NULL
GROUP BY commune HAVING count(DISTINCT {COUNTY_KEY.format(c='county')}) >= 2""")

LATE_ARRIVALS_BY_LOAD_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, count(*) AS rows,
       count(ts) AS parsed_rows,
       count_if(date_diff('second', ts, loaded_at) > 45 * 86400) AS late_rows,
       max(CAST(floor(date_diff('second', ts, loaded_at) / 86400.0) AS BIGINT)) AS max_lag_days
FROM (SELECT loaded_at, {PARSED_TIME} AS ts FROM crash_records)
GROUP BY 1"""

APPROX_TOP_ROADS_SQL = """
SELECT road_number, count(*) AS est_count FROM crash_records WHERE road_number IS NOT NULL
GROUP BY road_number
HAVING count(*) > 0.01 * (SELECT count(*) FROM crash_records WHERE road_number IS NOT NULL)"""

ROAD_MATCH_FANOUT_SQL = lake_sql("""
SELECT matches, count(*) AS accidents, count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT a._rid, count(d.road_number) AS matches
  FROM (SELECT *, row_number() OVER () AS _rid FROM accidents) a
  LEFT JOIN density d ON d.road_number = a.road_number
                     AND a.road_kilometer * 1000 BETWEEN d.start AND d."end"
  GROUP BY a._rid)
GROUP BY matches""")

SELECTION_CHECKS_SQL = """
SELECT selection_id, message IS NULL AS valid, message FROM (
  SELECT selection_id,
         CASE WHEN len(years) = 0 THEN 'No years selected'
              WHEN len(seasons) = 0 THEN 'No seasons selected'
              WHEN len(counties) = 0 THEN 'No counties selected'
              WHEN len(urban) = 0 THEN 'Neither urban nor rural areas selected' END AS message
  FROM report_selections)"""

SELECTION_MATCH_COUNTS_SQL = lake_sql("""
SELECT s.selection_id, count(a.case_id) AS accident_rows, count(DISTINCT a.case_id) AS distinct_cases
FROM report_selections s
LEFT JOIN accidents a ON list_contains(s.years, a.year) AND list_contains(s.seasons, a.season)
     AND list_contains(s.counties, a.county) AND list_contains(s.urban, a.is_settlement)
     AND a.speed_limit BETWEEN s.speed_min AND s.speed_max
GROUP BY s.selection_id""")

_SEGMENTS_CTE = """,
segs AS (SELECT DISTINCT road_number, start, "end", AADT_vehicles_per_day, survey_year
         FROM density WHERE start <= "end")"""

AADT_BY_ROAD_YEAR_SQL = lake_sql("""
SELECT road_number, survey_year, count(*) AS segments, sum("end" - start) AS covered_m,
       sum(CAST(AADT_vehicles_per_day AS DOUBLE) * ("end" - start)) / sum("end" - start) AS weighted_aadt
FROM segs WHERE AADT_vehicles_per_day IS NOT NULL AND start < "end"
GROUP BY road_number, survey_year""", _SEGMENTS_CTE)

DENSITY_SURVEY_CHANGES_SQL = lake_sql("""
SELECT road_number, previous_year, survey_year, previous_aadt, aadt,
       100.0 * (aadt - previous_aadt) / previous_aadt AS change_pct FROM (
  SELECT road_number, survey_year, weighted_aadt AS aadt,
         lag(survey_year) OVER (PARTITION BY road_number ORDER BY survey_year) AS previous_year,
         lag(weighted_aadt) OVER (PARTITION BY road_number ORDER BY survey_year) AS previous_aadt
  FROM (SELECT road_number, survey_year,
               sum(CAST(AADT_vehicles_per_day AS DOUBLE) * ("end" - start)) / sum("end" - start)
                   AS weighted_aadt
        FROM segs WHERE AADT_vehicles_per_day IS NOT NULL AND start < "end"
        GROUP BY road_number, survey_year))
WHERE previous_year IS NOT NULL""", _SEGMENTS_CTE)

DENSITY_OVERLAP_CHECK_SQL = lake_sql("""
SELECT a.road_number, a.survey_year, a.start AS start_a, a."end" AS end_a,
       a.AADT_vehicles_per_day AS aadt_a, b.start AS start_b, b."end" AS end_b,
       b.AADT_vehicles_per_day AS aadt_b,
       least(a."end", b."end") - greatest(a.start, b.start) AS overlap_m
FROM segs a JOIN segs b ON a.road_number = b.road_number AND a.survey_year = b.survey_year
WHERE a.start < b."end" AND b.start < a."end"
  AND (a.start < b.start OR (a.start = b.start AND (a."end" < b."end"
       OR (a."end" = b."end" AND coalesce(a.AADT_vehicles_per_day, -2147483648)
                                 < coalesce(b.AADT_vehicles_per_day, -2147483648)
           AND NOT (a.AADT_vehicles_per_day IS NULL AND b.AADT_vehicles_per_day IS NULL)))))""",
    _SEGMENTS_CTE)

ROAD_SEGMENT_ACCIDENT_RATES_SQL = lake_sql("""
SELECT s.road_number, s.start, s."end", s.survey_year, s.AADT_vehicles_per_day AS aadt,
       count(c.case_id) AS accidents,
       CAST(s.AADT_vehicles_per_day AS DOUBLE) * 365 * (s."end" - s.start) / 1000 AS vehicle_km,
       CASE WHEN s.AADT_vehicles_per_day * (s."end" - s.start) <> 0
            THEN count(c.case_id) * 1000000.0
                 / (CAST(s.AADT_vehicles_per_day AS DOUBLE) * 365 * (s."end" - s.start) / 1000) END AS rate
FROM segs s
LEFT JOIN current c ON c.road_number = s.road_number AND c.year = s.survey_year
     AND CAST(round(c.road_kilometer * 1000) AS BIGINT) BETWEEN s.start AND s."end"
WHERE s.AADT_vehicles_per_day IS NOT NULL
GROUP BY s.road_number, s.start, s."end", s.survey_year, s.AADT_vehicles_per_day""",
    CURRENT_ACCIDENTS_CTE + _SEGMENTS_CTE)

STATION_HOUR_CONFLICTS_SQL = lake_sql("""
SELECT station, year, month, day, hour, count(*) AS rows,
       count(DISTINCT (air_temperature, hourly_min_air_temperature, hourly_max_air_temperature,
                       ten_min_average_wind_speed, hourly_maximum_wind_speed,
                       hourly_precipitation_total, air_pressure_at_station_height,
                       relative_humidity)) AS versions,
       count(DISTINCT (air_temperature, hourly_min_air_temperature, hourly_max_air_temperature,
                       ten_min_average_wind_speed, hourly_maximum_wind_speed,
                       hourly_precipitation_total, air_pressure_at_station_height,
                       relative_humidity)) > 1 AS conflicting
FROM weather GROUP BY station, year, month, day, hour HAVING count(*) > 1""")

WEATHER_DAILY_SUMMARY_SQL = lake_sql("""
SELECT station, make_date(year, month, day) AS date, count(*) AS hours,
       min(air_temperature) AS temp_min, max(air_temperature) AS temp_max,
       avg(air_temperature) AS temp_mean,
       sum(CASE WHEN hourly_precipitation_total >= 0 THEN hourly_precipitation_total END) AS precipitation,
       max(hourly_maximum_wind_speed) AS wind_max
FROM current_weather GROUP BY 1, 2""", CURRENT_WEATHER_CTE)

STATION_COVERAGE_SQL = lake_sql("""
SELECT s.station, s.ordinal, h.first_hour, h.last_hour, coalesce(h.present, 0) AS hours_present,
       coalesce(date_diff('hour', h.first_hour, h.last_hour) + 1, 0) AS hours_expected,
       coalesce(date_diff('hour', h.first_hour, h.last_hour) + 1 - h.present, 0) AS missing_hours,
       coalesce(h.rows - h.present, 0) AS repeated_rows
FROM weather_stations s
LEFT JOIN (SELECT station, min(ts) AS first_hour, max(ts) AS last_hour,
                  count(DISTINCT ts) AS present, count(*) AS rows
           FROM (SELECT station, make_timestamp(year, month, day, hour, 0, 0) AS ts FROM weather)
           GROUP BY station) h ON h.station = s.station""")

WEATHER_MATCH_RATE_SQL = lake_sql("""
SELECT nearest_station, year, count(*) AS accidents, count_if(hit) AS matched,
       count_if(hit) / count(*) AS match_rate
FROM (SELECT a.nearest_station, a.year,
             EXISTS (SELECT 1 FROM weather w WHERE w.station = a.nearest_station AND w.year = a.year
                     AND w.month = a.month AND w.day = a.day AND w.hour = a.hour) AS hit
      FROM accidents a WHERE a.year IS NOT NULL)
GROUP BY 1, 2""")

ACCIDENTS_WITHOUT_WEATHER_SQL = lake_sql("""
SELECT a.case_id, a.nearest_station, a.time,
       CASE WHEN a.time IS NULL THEN 'no_time'
            WHEN date_trunc('hour', a.time) > (SELECT max(make_timestamp(year, month, day, hour, 0, 0))
                                               FROM weather) THEN 'after_weather_end'
            WHEN NOT EXISTS (SELECT 1 FROM weather w WHERE w.station = a.nearest_station
                             AND make_timestamp(w.year, w.month, w.day, w.hour, 0, 0)
                                 <= date_trunc('hour', a.time)) THEN 'before_station'
            ELSE 'gap' END AS reason
FROM accidents a
WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.station = a.nearest_station AND w.year = a.year
                  AND w.month = a.month AND w.day = a.day AND w.hour = a.hour)""")

ACCIDENT_FEATURE_TABLE_SQL = lake_sql(f"""
SELECT c.case_id, c.time, c.year, c.month, c.hour, c.weekday, c.season, c.county, c.urban,
       c.speed_limit, c.road_number, c.road_kilometer, c.nearest_station, b.aadt,
       {DENSITY_BAND.format(c='b.aadt')} AS density,
       w.hourly_precipitation_total AS precipitation, w.hourly_maximum_wind_speed AS wind_speed,
       w.air_temperature AS temperature,
       {WEATHER_CLASS.format(p='w.hourly_precipitation_total', w='w.hourly_maximum_wind_speed')} AS weather,
       c.num_dead, c.num_injured, c.num_dead > 0 AS fatal
FROM current c
LEFT JOIN best b ON b.case_id = c.case_id
LEFT JOIN current_weather w ON w.station = c.nearest_station AND w.year = c.year
     AND w.month = c.month AND w.day = c.day AND w.hour = c.hour""",
    CURRENT_ACCIDENTS_CTE + CURRENT_WEATHER_CTE + """,
best AS (
    SELECT c.case_id, d.AADT_vehicles_per_day AS aadt
    FROM current c JOIN density d ON d.road_number = c.road_number
         AND CAST(round(c.road_kilometer * 1000) AS BIGINT) BETWEEN d.start AND d."end"
    QUALIFY row_number() OVER (PARTITION BY c.case_id ORDER BY
        (c.year IS NOT NULL AND d.survey_year <= c.year) DESC,
        CASE WHEN c.year IS NOT NULL AND d.survey_year <= c.year THEN d.survey_year
             ELSE -d.survey_year END DESC,
        d.start DESC, d.AADT_vehicles_per_day DESC NULLS LAST) = 1)""")

SEASON_WEATHER_MATRIX_SQL = f"""
SELECT season, weather, count(*) AS accidents, avg(num_injured) AS injured,
       100.0 * coalesce(sum(num_dead), 0) / count(*) AS deaths_per_100,
       CAST(coalesce(sum(num_dead + num_injured), 0) AS DOUBLE) / count(*) AS avg_severity
FROM ({ACCIDENT_FEATURE_TABLE_SQL})
WHERE precipitation IS NOT NULL AND wind_speed IS NOT NULL
GROUP BY season, weather"""

CRASH_QUARANTINE_SQL = f"""
SELECT case_id, loaded_at, 'bad_time' AS reason, time AS value FROM crash_records
WHERE ({PARSED_TIME}) IS NULL
UNION ALL
SELECT case_id, loaded_at, 'no_coordinates', NULL FROM crash_records
WHERE x IS NULL OR y IS NULL OR isnan(x) OR isnan(y)
UNION ALL
SELECT case_id, loaded_at, 'bad_settlement', is_settlement FROM crash_records
WHERE is_settlement IS NULL OR is_settlement NOT IN ('JAH', 'EI')
UNION ALL
SELECT case_id, loaded_at, 'bad_count', NULL FROM crash_records
WHERE num_people IS NULL OR num_dead IS NULL OR num_vehicles IS NULL OR num_injured IS NULL
   OR num_people < 0 OR num_dead < 0 OR num_vehicles < 0 OR num_injured < 0"""

_HOURLY = """split_part(source_file, '.', 1) AS station, year, month, day,
       CAST(floor(round(hour * 86400) / 3600) AS INTEGER) % 24 AS hour, loaded_at"""


def _nan_free(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


WEATHER_RANGE_VIOLATIONS_SQL = f"""
SELECT {_HOURLY}, 'nan_value' AS rule FROM weather_hours
WHERE isnan(air_temperature) OR isnan(hourly_min_air_temperature) OR isnan(hourly_max_air_temperature)
   OR isnan(ten_min_average_wind_speed) OR isnan(hourly_maximum_wind_speed)
   OR isnan(hourly_precipitation_total) OR isnan(air_pressure_at_station_height)
   OR isnan(relative_humidity)
UNION ALL SELECT {_HOURLY}, 'negative_precipitation' FROM weather_hours
WHERE {_nan_free('hourly_precipitation_total')} < 0
UNION ALL SELECT {_HOURLY}, 'humidity_out_of_range' FROM weather_hours
WHERE {_nan_free('relative_humidity')} < 0 OR {_nan_free('relative_humidity')} > 100
UNION ALL SELECT {_HOURLY}, 'min_above_max' FROM weather_hours
WHERE {_nan_free('hourly_min_air_temperature')} > {_nan_free('hourly_max_air_temperature')}
UNION ALL SELECT {_HOURLY}, 'negative_wind' FROM weather_hours
WHERE {_nan_free('ten_min_average_wind_speed')} < 0 OR {_nan_free('hourly_maximum_wind_speed')} < 0
UNION ALL SELECT {_HOURLY}, 'gust_below_mean' FROM weather_hours
WHERE {_nan_free('hourly_maximum_wind_speed')} < {_nan_free('ten_min_average_wind_speed')}
UNION ALL SELECT {_HOURLY}, 'bad_hour_cell' FROM weather_hours
WHERE {_nan_free('hour')} < 0 OR {_nan_free('hour')} >= 1
UNION ALL SELECT {_HOURLY}, 'bad_date' FROM weather_hours
WHERE try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NULL"""

TOP_DANGEROUS_SEGMENTS_SQL = f"""
SELECT survey_year, CAST(position AS INTEGER) AS position, road_number, start, "end", aadt,
       accidents, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY survey_year ORDER BY rate DESC, accidents DESC,
                               road_number, start, "end", aadt) AS position
  FROM ({ROAD_SEGMENT_ACCIDENT_RATES_SQL})
  WHERE accidents >= 3 AND rate IS NOT NULL)
WHERE position <= 10"""

PARTICIPANT_SEVERITY_SQL = lake_sql("""
SELECT participant, count(*) AS accidents, coalesce(sum(num_dead), 0) AS deaths,
       coalesce(sum(num_injured), 0) AS injured,
       100.0 * coalesce(sum(num_dead), 0) / count(*) AS deaths_per_100,
       coalesce(sum(num_dead + num_injured), 0) / count(*) AS casualties_per_accident
FROM (UNPIVOT (SELECT case_id, num_dead, num_injured, """ + ", ".join(PARTICIPANT_FLAGS) + """ FROM current)
      ON COLUMNS(* EXCLUDE (case_id, num_dead, num_injured)) INTO NAME participant VALUE flag)
WHERE flag = '1'
GROUP BY participant""", CURRENT_ACCIDENTS_CTE)

RECORDED_VS_MEASURED_WEATHER_SQL = lake_sql(f"""
SELECT recorded, measured, count(*) AS accidents,
       count(*) / sum(count(*)) OVER (PARTITION BY recorded) AS share_of_recorded
FROM (SELECT c.weather AS recorded,
             {WEATHER_CLASS.format(p='w.hourly_precipitation_total', w='w.hourly_maximum_wind_speed')} AS measured
      FROM current c JOIN current_weather w ON w.station = c.nearest_station AND w.year = c.year
           AND w.month = c.month AND w.day = c.day AND w.hour = c.hour)
GROUP BY recorded, measured""", CURRENT_ACCIDENTS_CTE + CURRENT_WEATHER_CTE)

YEARLY_TYPE_TREND_SQL = lake_sql("""
SELECT year, type_accident_general, count(*) AS accidents, coalesce(sum(num_dead), 0) AS deaths,
       coalesce(sum(num_injured), 0) AS injured
FROM current WHERE year IS NOT NULL GROUP BY year, type_accident_general""", CURRENT_ACCIDENTS_CTE)
