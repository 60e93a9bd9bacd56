"""Analytics and data-quality jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.jobs import common
from roadlens.operators.versions import latest_wide_row, version_history
from roadlens.plans import analytics, ingest, quality, risk, segments, weather
from roadlens.session import ensure_shared_dir


def current_accidents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One current, located, enriched version per case, with only ``columns`` (all when none
    are named). Deliveries of a case that share its latest load time are copies, so reducing
    the projected rows picks the same version while carrying far less through the shuffle."""
    acc = common.accidents(spark, data_dir)
    if not columns:
        return latest_wide_row(acc, "case_id")
    return analytics.upsert_accidents(acc.select("case_id", "loaded_at", *[c for c in columns if c not in ("case_id", "loaded_at")]))


def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per station-hour."""
    return weather.upsert_weather_hours(ingest.ingest_weather_versions(common.weather_rows(spark, data_dir)))


def latest_crash_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every delivered case, all register columns unchanged."""
    return analytics.latest_crash_version(common.crashes(spark, data_dir))


def upsert_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched accident table with one current located version per case."""
    return current_accidents(spark, data_dir)


def reproject_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """WGS84 latitude and longitude of every located crash record."""
    return analytics.reproject_coordinates(common.crashes(spark, data_dir))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest weather station of every located record by raw-degree distance."""
    return analytics.nearest_station(common.crashes(spark, data_dir), common.stations(spark, data_dir))


def nearest_station_haversine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest weather station of every located record by great-circle distance."""
    return analytics.nearest_station_haversine(common.crashes(spark, data_dir),
                                               common.stations(spark, data_dir))


def nearest_station_metric_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose nearest station differs between the two metrics, with the cost in km."""
    return analytics.nearest_station_metric_disagreement(common.crashes(spark, data_dir),
                                                         common.stations(spark, data_dir))


def monthly_accident_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, fatal accidents, deaths and injuries per month."""
    return analytics.monthly_accident_trend(
        current_accidents(spark, data_dir, "year", "month", "num_dead", "num_injured"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and deaths by weekday and hour of day, with each cell's share."""
    return analytics.weekday_hour_profile(
        current_accidents(spark, data_dir, "time", "weekday", "hour", "num_dead"))


def county_year_severity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties ranked within each year by deaths per 100 accidents."""
    return analytics.county_year_severity_rank(
        current_accidents(spark, data_dir, "year", "county", "num_dead"))


def rolling_county_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day rolling accident and death counts per county."""
    return analytics.rolling_county_deaths(
        current_accidents(spark, data_dir, "time", "county", "num_dead"))


def speed_limit_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity by posted speed limit and urban or rural setting."""
    return analytics.speed_limit_severity(
        current_accidents(spark, data_dir, "speed_limit", "is_settlement", "num_dead", "num_injured"))


def commune_county_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities recorded under more than one county."""
    return analytics.commune_county_consistency(common.accidents(spark, data_dir))


def late_arrivals_by_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late crash records arrive, per load month."""
    return analytics.late_arrivals_by_load_month(common.crashes(spark, data_dir))


def approx_distinct_cases_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cases per county and year in one fixed-memory pass."""
    return analytics.approx_distinct_cases_by_county(common.crashes(spark, data_dir))


def approx_top_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roads carrying more than 1% of the records with a road number."""
    return analytics.approx_top_roads(common.crashes(spark, data_dir))


def road_match_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many survey rows accidents match in the road join, and how often."""
    return analytics.road_match_fanout(common.accidents(spark, data_dir), common.density(spark, data_dir))


def selection_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of every stored dashboard selection."""
    return analytics.selection_checks(common.selections(spark, data_dir))


def selection_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident rows and distinct cases admitted by each stored selection."""
    return analytics.selection_match_counts(common.accidents(spark, data_dir),
                                            common.selections(spark, data_dir))


def aadt_by_road_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-weighted average daily traffic per road and survey year."""
    return segments.aadt_by_road_year(common.density(spark, data_dir))


def density_survey_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic change between consecutive surveys of each road."""
    return segments.density_survey_changes(segments.aadt_by_road_year(common.density(spark, data_dir)))


def density_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey segments of one road and year that overlap by more than a boundary."""
    return segments.density_overlap_check(common.density(spark, data_dir))


def segment_chain_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous surveyed stretches per road and year."""
    return segments.segment_chain_components(common.density(spark, data_dir))


def road_segment_accident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per million vehicle-kilometres of each surveyed segment."""
    return segments.road_segment_accident_rates(
        current_accidents(spark, data_dir, "road_number", "road_kilometer", "year"),
                                                common.density(spark, data_dir))


def top_dangerous_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten segments with the highest accident rate in each survey year."""
    return segments.top_dangerous_segments(road_segment_accident_rates(spark, data_dir))


def station_hour_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours delivered more than once and whether the deliveries disagree."""
    return quality.station_hour_conflicts(common.weather(spark, data_dir))


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather per station from the current station-hour values."""
    return weather.weather_daily_summary(current_weather(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data coverage of each listed weather station."""
    return weather.station_coverage(common.stations(spark, data_dir), common.weather(spark, data_dir))


def weather_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accidents that find hourly weather, per station and year."""
    return weather.weather_match_rate(common.accidents(spark, data_dir), common.weather(spark, data_dir))


def accidents_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accident without weather, with the reason."""
    return weather.accidents_without_weather(common.accidents(spark, data_dir),
                                             common.weather(spark, data_dir))


def approx_wind_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly maximum wind per station."""
    return weather.approx_wind_quantiles(common.weather(spark, data_dir))


FEATURE_SOURCES = ("time", "year", "month", "day", "hour", "weekday", "season", "county", "is_settlement", "speed_limit",
                   "road_number", "road_kilometer", "nearest_station", "num_dead", "num_injured")


def _stored_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accidents with the columns that features are made of. The joins behind the features
    read them several times, so they are stored instead of picked from all deliveries each time."""
    ensure_shared_dir(spark)
    return current_accidents(spark, data_dir, *FEATURE_SOURCES).checkpoint()


def _features(spark: SparkSession, data_dir: str, current: DataFrame) -> DataFrame:
    return weather.accident_feature_table(current, common.density(spark, data_dir), current_weather(spark, data_dir))


def accident_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One analysis-ready row per current accident."""
    return _features(spark, data_dir, _stored_sources(spark, data_dir))


def season_weather_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity by season and hourly weather class, each current accident once."""
    return weather.season_weather_matrix(accident_feature_table(spark, data_dir))


def crash_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash records failing validation, one row per failed check, written to quarantine."""
    out = quality.crash_quarantine(common.crashes(spark, data_dir))
    return common.write_table(out, common.table_dir(spark, data_dir, "quarantine/crash_records"))


def weather_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hour rows breaking physical or logical rules, written to quarantine."""
    out = quality.weather_range_violations(common.weather_rows(spark, data_dir))
    return common.write_table(out, common.table_dir(spark, data_dir, "quarantine/weather_hours"))


def participant_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of current accidents by participant type."""
    return analytics.participant_severity(
        current_accidents(spark, data_dir, "num_dead", "num_injured", *analytics.PARTICIPANT_FLAGS))


def station_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far located accidents lie from the weather station they are assigned to."""
    return analytics.station_distance_profile(common.crashes(spark, data_dir),
                                              common.stations(spark, data_dir))


def recorded_vs_measured_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Police-recorded weather against the class measured at the nearest station."""
    return analytics.recorded_vs_measured_weather(
        current_accidents(spark, data_dir, "nearest_station", "year", "month", "day", "hour", "weather"),
        current_weather(spark, data_dir))


def yearly_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, deaths and injuries per year and general accident type."""
    return analytics.yearly_type_trend(
        current_accidents(spark, data_dir, "year", "type_accident_general", "num_dead", "num_injured"))


def case_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of each case, when it was current and what it changed."""
    crashes = common.crashes(spark, data_dir)
    return version_history(crashes.withColumn("loaded_at", crashes["loaded_at"].cast("timestamp_ntz")), "case_id")


def road_factor_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road, surface and light conditions that go with fatal accidents."""
    return risk.road_factor_risks(current_accidents(spark, data_dir, "num_dead", *risk.ROAD_FACTORS))


def _weather_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.hourly_weather_classes(ingest.ingest_weather_versions(common.weather_rows(spark, data_dir)))


def accident_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents in each weather class against those expected from how long it lasted."""
    current = current_accidents(spark, data_dir, "nearest_station", "year", "month", "day", "hour")
    return risk.accident_rate_by_weather(current, _weather_classes(spark, data_dir))


def adjusted_severity_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How weather and traffic volume change the share of fatal accidents, other things equal."""
    current = _stored_sources(spark, data_dir)
    features = _features(spark, data_dir, current).drop("weather")
    hours = current.select("case_id", "nearest_station", "year", "month", "day", "hour")
    classes = _weather_classes(spark, data_dir).withColumnRenamed("station", "nearest_station")
    labelled = hours.join(classes, ["nearest_station", "year", "month", "day", "hour"]).select("case_id", "weather")
    return risk.adjusted_severity_risks(features.join(labelled, "case_id", "left"))


def fatal_circumstance_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants, road and light conditions that often occur together, and how deadly that is."""
    current = current_accidents(spark, data_dir, "num_dead", *analytics.PARTICIPANT_FLAGS, *risk.CIRCUMSTANCES)
    return risk.fatal_circumstance_sets(current, analytics.PARTICIPANT_FLAGS)


def follow_up_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents shortly after and close to others on the same road."""
    return risk.follow_up_accidents(current_accidents(spark, data_dir, "time", "road_number", "road_kilometer"))
