"""Star models against independent DuckDB SQL, and the dashboard reports on a worked example."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from roadlens.jobs import common
from roadlens.functions.calendar import calendar_columns, season
from roadlens.functions.labels import density_band, weather_class
from roadlens.plans import reports, star


def _frame(spark, like, names: str, rows: list[tuple]):
    """Rows with the columns and types of ``like``; columns not named are NULL."""
    given = [dict(zip(names.split(), row)) for row in rows]
    schema = ", ".join(f"`{c}` {kind}" for c, kind in like.dtypes)
    return spark.createDataFrame([tuple(r.get(c) for c in like.columns) for r in given], schema)


def _example(spark, small_dir, copies: int = 1, end: int = 9000) -> dict:
    """The star over six made-up accidents, four survey rows and four station-hours. ``copies``
    repeats the second accident; ``end`` is where the last surveyed segment ends."""
    t = datetime.datetime
    accidents = _frame(
        spark, common.accidents(spark, small_dir),
        "case_id time nearest_station county is_settlement speed_limit road_number road_kilometer num_dead num_injured",
        [("c1", t(2023, 1, 10, 8, 15), "Tallinn-Harku", "Harju", "JAH", 50, 1, 2.5, 0, 2),
         *[("c2", t(2023, 7, 1, 14, 59), "Tartu-Toravere", "Tartu", "EI", 90, 2, 5.0, 1, 1)] * copies,
         ("c3", t(2023, 7, 1, 14, 0), "Tartu-Toravere", "Tartu", "EI", 90, 2, 7.0, 0, 3),
         ("c4", t(2023, 10, 5, 22, 30), "Voru", "Voru", "EI", 70, None, None, 0, 1),
         ("c5", t(2023, 4, 2, 3, 0), "Parnu", "Parnu", "JAH", None, 1, 1.0, 1, 0),
         ("c6", t(2023, 1, 11, 9, 0), "Tallinn-Harku", "Harju", "JAH", 50, 1, 3.0, 1, 0)])
    accidents = accidents.withColumns({**calendar_columns(F.col("time")), "season": season(F.col("time"))})
    density = _frame(spark, common.density(spark, small_dir), "road_number start end AADT_vehicles_per_day survey_year",
                     [(1, 0, 5000, 9999, 2022), (1, 0, 5000, 10000, 2023), (2, 0, 5000, 2000, 2023),
                      (2, 5000, end, 4999, 2023)])
    weather = _frame(
        spark, common.weather(spark, small_dir),
        "station year month day hour hourly_precipitation_total hourly_maximum_wind_speed",
        [("Tallinn-Harku", 2023, 1, 10, 8, 0.0, 7.0), ("Tartu-Toravere", 2023, 7, 1, 14, 0.1, 6.9),
         ("Voru", 2023, 10, 5, 22, 0.0, 3.0), ("Parnu", 2023, 4, 2, 3, 2.0, 9.0)])
    return star.build_star(accidents, weather, density)


def test_reports_survive_a_case_delivered_ten_thousand_times(spark, small_dir):
    models = _example(spark, small_dir, copies=10_000)
    deaths = {r.density: r.deaths for r in reports.deaths_by_density(models).collect()}
    assert deaths == {"10000+": 0.5, "2000-5000": 1.0, "5000-10000": 0.5}
    rainy = reports.severity_by_weather(models).where("weather = 'Rainy and calm'").first()
    assert (rainy.injured, rainy.deaths, rainy.avg_severity) == (pytest.approx(1.0), 1.0, 2.0)
