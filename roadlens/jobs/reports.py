"""Dashboard report jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.jobs import common
from roadlens.plans import reports, star


def deaths_by_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean deaths by traffic band and area under the default selection."""
    return reports.deaths_by_density(common.star_models(spark, data_dir))


def severity_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injuries, deaths and casualties per accident by hourly weather class."""
    return reports.severity_by_weather(common.star_models(spark, data_dir))


def severity_by_weather_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity-by-weather with accident times read as Estonian local time."""
    models = common.star_models(spark, data_dir)
    acc = common.accidents(spark, data_dir)
    models["weather_dim"] = star.weather_dim_local_time(acc, common.weather(spark, data_dir))
    return reports.severity_by_weather(models)


def deaths_by_density_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths-by-band report with one best-fitting survey per accident row."""
    models = common.star_models(spark, data_dir)
    models["road_dim"] = star.road_dim_best_match(common.accidents(spark, data_dir),
                                                  common.density(spark, data_dir))
    return reports.deaths_by_density(models)


def year_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accident years offered for selection."""
    return reports.year_options(star.time_dim(common.accidents(spark, data_dir)))


def county_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counties offered for selection."""
    acc = common.accidents(spark, data_dir)
    return reports.county_options(star.masked_location_dim(star.location_dim(acc)))


def deaths_by_density_per_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths-by-band report for every stored dashboard selection in one batch."""
    summary = reports.report_summary(common.star_models(spark, data_dir),
                                     reports=(reports.DENSITY_REPORT,))
    return reports.deaths_by_density_per_selection(summary, common.selections(spark, data_dir))


def severity_by_weather_per_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity-by-weather report for every stored dashboard selection in one batch."""
    summary = reports.report_summary(common.star_models(spark, data_dir),
                                     reports=(reports.WEATHER_REPORT,))
    return reports.severity_by_weather_per_selection(summary, common.selections(spark, data_dir))
