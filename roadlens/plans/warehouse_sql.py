"""DuckDB SQL for the load queries (independent checks)."""

from __future__ import annotations

from roadlens.plans.ingest import ACCIDENTS_SQL, DENSITY_LAKE_SQL, WEATHER_LAKE_SQL

INGEST_ACCIDENTS_SQL = ACCIDENTS_SQL
INGEST_WEATHER_SQL = WEATHER_LAKE_SQL
INGEST_DENSITY_SQL = DENSITY_LAKE_SQL


LAKE_ROW_COUNTS_SQL = f"""
SELECT 'accidents' AS lake, (SELECT count(*) FROM ({ACCIDENTS_SQL})) AS row_count,
       (SELECT count(*) FROM crash_records) AS input_rows
UNION ALL SELECT 'weather', (SELECT count(*) FROM ({WEATHER_LAKE_SQL})), (SELECT count(*) FROM weather_hours)
UNION ALL SELECT 'density', (SELECT count(*) FROM ({DENSITY_LAKE_SQL})), (SELECT count(*) FROM traffic_counts)"""
