"""Analytics, segment, weather and quality queries against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from roadlens.jobs import analytics as jobs
from roadlens.plans import analytics as plans
from roadlens.plans import analytics_sql as sql

from .conftest import assert_same_rows, duck_for

CASES = [
    (jobs.latest_crash_version, sql.LATEST_CRASH_VERSION_SQL),
    (jobs.reproject_coordinates, sql.REPROJECT_COORDINATES_SQL),
    (jobs.nearest_station, sql.NEAREST_STATION_SQL),
    (jobs.nearest_station_haversine, sql.NEAREST_STATION_HAVERSINE_SQL),
    (jobs.nearest_station_metric_disagreement, sql.NEAREST_STATION_METRIC_DISAGREEMENT_SQL),
    (jobs.monthly_accident_trend, sql.MONTHLY_ACCIDENT_TREND_SQL),
    (jobs.weekday_hour_profile, sql.WEEKDAY_HOUR_PROFILE_SQL),
    (jobs.county_year_severity_rank, sql.COUNTY_YEAR_SEVERITY_RANK_SQL),
    (jobs.rolling_county_deaths, sql.ROLLING_COUNTY_DEATHS_SQL),
    (jobs.speed_limit_severity, sql.SPEED_LIMIT_SEVERITY_SQL),
    (jobs.commune_county_consistency, sql.COMMUNE_COUNTY_CONSISTENCY_SQL),
    (jobs.late_arrivals_by_load_month, sql.LATE_ARRIVALS_BY_LOAD_MONTH_SQL),
    (jobs.approx_top_roads, sql.APPROX_TOP_ROADS_SQL),
    (jobs.road_match_fanout, sql.ROAD_MATCH_FANOUT_SQL),
    (jobs.selection_checks, sql.SELECTION_CHECKS_SQL),
    (jobs.selection_match_counts, sql.SELECTION_MATCH_COUNTS_SQL),
    (jobs.aadt_by_road_year, sql.AADT_BY_ROAD_YEAR_SQL),
    (jobs.density_survey_changes, sql.DENSITY_SURVEY_CHANGES_SQL),
    (jobs.density_overlap_check, sql.DENSITY_OVERLAP_CHECK_SQL),
    (jobs.road_segment_accident_rates, sql.ROAD_SEGMENT_ACCIDENT_RATES_SQL),
    (jobs.station_hour_conflicts, sql.STATION_HOUR_CONFLICTS_SQL),
    (jobs.weather_daily_summary, sql.WEATHER_DAILY_SUMMARY_SQL),
    (jobs.station_coverage, sql.STATION_COVERAGE_SQL),
    (jobs.weather_match_rate, sql.WEATHER_MATCH_RATE_SQL),
    (jobs.accidents_without_weather, sql.ACCIDENTS_WITHOUT_WEATHER_SQL),
    (jobs.accident_feature_table, sql.ACCIDENT_FEATURE_TABLE_SQL),
    (jobs.season_weather_matrix, sql.SEASON_WEATHER_MATRIX_SQL),
    (jobs.crash_quarantine, sql.CRASH_QUARANTINE_SQL),
    (jobs.weather_range_violations, sql.WEATHER_RANGE_VIOLATIONS_SQL),
    (jobs.participant_severity, sql.PARTICIPANT_SEVERITY_SQL),
    (jobs.recorded_vs_measured_weather, sql.RECORDED_VS_MEASURED_WEATHER_SQL),
    (jobs.yearly_type_trend, sql.YEARLY_TYPE_TREND_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_matches_sql_small(spark, small_dir, job, query):
    assert_same_rows(job(spark, small_dir), duck_for(small_dir).execute(query).df())


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_matches_sql_odd_rows(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir).execute(query).df())


def test_station_distances_leave_out_failed_geocodes(spark):
    # The grid's own origin is 57.51755393 N, 24 E; 100 km further north, both 0, and NaN.
    places = [(6375000.0, 500000.0), (6475000.0, 500000.0), (0.0, 0.0), (float("nan"), 1.0)]
    crashes = spark.createDataFrame([("c", None, *p) for p in places], "case_id string, loaded_at timestamp_ntz, x double, y double")
    stations = spark.createDataFrame([(0, "Origin", 57.51755393, 24.0), (1, "Far", 10.0, 10.0)],
                                     "ordinal long, station string, lat double, lon double")
    [row] = plans.station_distance_profile(crashes, stations).collect()
    assert (row.station, row.accidents, row.share_far) == ("Origin", 2, 0.5)
    assert row.mean_km == pytest.approx(50, abs=0.2) and row.max_km == pytest.approx(100, abs=0.4)


def test_selections_meet_counts_and_not_single_cases(spark):
    # Case a was delivered with two speed limits, b twice with the same one, c with an unknown one.
    rows = [("a", 50), ("a", 70), ("b", 50), ("b", 50), ("c", None), ("d", 90)]
    accidents = spark.createDataFrame([(c, 2020, "Fall", "Harju", "JAH", v) for c, v in rows],
                                      "case_id string, year int, season string, county string, is_settlement string, speed_limit int")
    selections = spark.createDataFrame([(1, [2020, 2020], 50, 70), (2, [2020], 60, 90), (3, [2020], 51, 52), (4, [], 9, 121)],
                                       "selection_id long, years array<int>, speed_min int, speed_max int").selectExpr(
        "*", "array('Fall') AS seasons", "array('Harju') AS counties", "array('JAH', 'EI') AS urban")
    counts = plans.selection_match_counts(accidents, selections)
    assert sorted(map(tuple, counts.collect())) == [(1, 4, 2), (2, 2, 2), (3, 0, 0), (4, 0, 0)]
    assert "distinct case_id" not in counts._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [jobs.accident_feature_table, jobs.adjusted_severity_risks])
def test_features_pick_the_current_accidents_only_once(spark, small_dir, job):
    # What is left to run reads the stored ones, not all deliveries again.
    assert not [file for file in job(spark, small_dir).inputFiles() if "crash_records" in file]
