"""DuckDB SQL for the final state of the incremental and streaming jobs (independent checks):
after every delivery is processed, each job's table equals a batch computation."""

from __future__ import annotations

from roadlens.plans.ingest import DENSITY_LAKE_SQL, WEATHER_LAKE_SQL
from roadlens.sources.tables import WEATHER_MEASURES

INCREMENTAL_INGEST_WEATHER_SQL = WEATHER_LAKE_SQL
INCREMENTAL_INGEST_DENSITY_SQL = DENSITY_LAKE_SQL

UPSERT_WEATHER_HOURS_SQL = """
WITH versions AS (
  SELECT split_part(source_file, '.', 1) AS station, year, month, day,
         CAST(floor(round(hour * 86400) / 3600) AS INTEGER) % 24 AS hour,
""" + ",\n".join(f"         CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in WEATHER_MEASURES) + """,
         loaded_at
  FROM weather_hours)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY station, year, month, day, hour ORDER BY loaded_at DESC,
""" + ", ".join(f"{m} DESC NULLS LAST" for m in WEATHER_MEASURES) + ") = 1"

DAILY_ACCIDENTS_STREAM_SQL = """
SELECT CAST(ts AS DATE) AS accident_date, county, count(*) AS accidents,
       coalesce(sum(num_dead), 0) AS deaths, coalesce(sum(num_injured), 0) AS injured
FROM (
  SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM crash_records
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY loaded_at DESC) = 1)
WHERE ts IS NOT NULL
GROUP BY 1, 2"""
