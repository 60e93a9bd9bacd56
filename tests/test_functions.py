"""Column functions on hand-made edge cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from roadlens.functions import calendar, geo, labels


def one(spark, column, schema="v double", value=None):
    return spark.createDataFrame([(value,)], schema).select(column.alias("r")).first()["r"]


@pytest.mark.parametrize("northing,easting,lat,lon", [
    (6375000.0, 500000.0, 57.5175539, 24.0),
    (6589000.0, 542000.0, 59.436751, 24.740142),
    (6474000.0, 659000.0, 58.377480, 26.718410),
])
def test_grid_to_wgs84(spark, northing, easting, lat, lon):
    df = spark.createDataFrame([(northing, easting)], "n double, e double")
    got_lat, got_lon = geo.grid_to_wgs84(F.col("n"), F.col("e"))
    row = df.select(got_lat.alias("lat"), got_lon.alias("lon")).first()
    assert row.lat == pytest.approx(lat, abs=1e-6)
    assert row.lon == pytest.approx(lon, abs=1e-6)


def _forward(lat_deg, lon_deg):
    """Forward projection (Snyder 15-1 to 15-3), used only to test the inverse."""
    import math
    c = geo.LCC
    e = math.sqrt(2 / geo.INVERSE_FLATTENING - 1 / geo.INVERSE_FLATTENING ** 2)
    phi = math.radians(lat_deg)
    t = math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)
    rho = c["aF"] * t ** c["n"]
    theta = c["n"] * (math.radians(lon_deg) - math.radians(geo.CENTRAL_MERIDIAN_DEG))
    return (geo.FALSE_NORTHING_M + c["rho0"] - rho * math.cos(theta),
            geo.FALSE_EASTING_M + rho * math.sin(theta))


def test_inverse_undoes_forward_projection(spark):
    points = [(57.6 + i * 0.15, 21.8 + j * 0.4) for i in range(13) for j in range(17)]
    rows = [(*_forward(lat, lon), lat, lon) for lat, lon in points]
    df = spark.createDataFrame(rows, "n double, e double, lat double, lon double")
    lat, lon = geo.grid_to_wgs84(F.col("n"), F.col("e"))
    worst = df.select(F.max(F.greatest(F.abs(lat - F.col("lat")), F.abs(lon - F.col("lon"))))).first()[0]
    assert worst < 1e-9


@pytest.mark.parametrize("text,expected", [
    ("2023-01-10 08:15:00", datetime.datetime(2023, 1, 10, 8, 15)),
    ("2024-02-29 23:59:59", datetime.datetime(2024, 2, 29, 23, 59, 59)),
    ("2023-02-29 10:00:00", None),
    ("0000-00-00 00:00:00", None),
    ("10.01.2018 22:12", None),
    ("teadmata", None),
    ("", None),
    ("   ", None),
    ("2023-01-10 08:15:00 ", None),
    ("2023-01-10 24:00:00", None),
    (None, None),
])
def test_parse_register_time(spark, text, expected):
    assert one(spark, calendar.parse_register_time(F.col("v")), "v string", text) == expected


@pytest.mark.parametrize("day,expected", [
    ("2023-03-19", "Winter"), ("2023-03-20", "Spring"), ("2023-06-21", "Spring"),
    ("2023-06-22", "Summer"), ("2023-09-23", "Summer"), ("2023-09-24", "Fall"),
    ("2023-12-20", "Fall"), ("2023-12-21", "Winter"), ("2024-01-01", "Winter"), (None, "Spring"),
])
def test_season_bounds(spark, day, expected):
    ts = F.col("v").cast("timestamp_ntz")
    assert one(spark, calendar.season(ts), "v string", day) == expected


def test_weekday_monday_zero(spark):
    parts = calendar.calendar_columns(F.col("v").cast("timestamp_ntz"))
    assert one(spark, parts["weekday"], "v string", "2024-01-01 00:00:00") == 0
    assert one(spark, parts["weekday"], "v string", "2024-01-07 00:00:00") == 6


@pytest.mark.parametrize("cell,hour", [(0.0, 0), (0.0416666666666666, 1), (0.958333333333333, 23),
                                       (0.5, 12), (0.99999, 23), (0.999999, 0)])
def test_hour_of_day_fraction(spark, cell, hour):
    assert one(spark, calendar.hour_of_day_fraction(F.col("v")), "v double", cell) == hour


def test_local_to_utc(spark):
    cases = [("2023-01-01 01:30:00", "2022-12-31 23:30:00"),
             ("2023-07-01 12:00:00", "2023-07-01 09:00:00"),
             # Autumn repeated hour: the earlier (summer-time) instant.
             ("2023-10-29 03:30:00", "2023-10-29 00:30:00"),
             # Spring gap: moved forward by the gap.
             ("2023-03-26 03:30:00", "2023-03-26 01:30:00")]
    df = spark.createDataFrame(cases, "local string, utc string")
    got = df.select(calendar.local_to_utc(F.col("local").cast("timestamp_ntz"), "Europe/Tallinn")
                    .cast("string").alias("g"), "utc").collect()
    assert [r.g for r in got] == [r.utc for r in got]


@pytest.mark.parametrize("flag,label,decoded", [("JAH", "Urban", "Urban"), ("EI", "Rural", "Rural"),
                                                ("jah", "Rural", None), (None, "Rural", None),
                                                (" JAH", "Rural", None)])
def test_urban_labels(spark, flag, label, decoded):
    assert one(spark, labels.urban_label(F.col("v")), "v string", flag) == label
    assert one(spark, labels.urban_decode(F.col("v")), "v string", flag) == decoded


@pytest.mark.parametrize("aadt,band", [(-1, "0-2000"), (1999, "0-2000"), (2000, "2000-5000"),
                                       (5000, "5000-10000"), (10000, "10000+"), (None, None)])
def test_density_band(spark, aadt, band):
    assert one(spark, labels.density_band(F.col("v")), "v int", aadt) == band


@pytest.mark.parametrize("p,w,cls", [(0.0, 6.9, "Dry and calm"), (0.1, 7.0, "Rainy and windy"),
                                     (0.0, 7.0, "Dry and windy"), (2.0, 0.0, "Rainy and calm"),
                                     (-0.1, 3.0, None), (None, 3.0, None)])
def test_weather_class(spark, p, w, cls):
    df = spark.createDataFrame([(p, w)], "p double, w double")
    assert df.select(labels.weather_class(F.col("p"), F.col("w"))).first()[0] == cls


@pytest.mark.parametrize("n,m,d,expected", [(23, 40, 2, 0.58), (57, 800, 4, 0.0713), (1, 3, 4, 0.3333),
                                            (2, 3, 4, 0.6667), (0, 5, 2, 0.0), (5, 0, 2, None),
                                            (-1, 8, 2, -0.12), (1, 8, 2, 0.13)])
def test_rounded_ratio(spark, n, m, d, expected):
    df = spark.createDataFrame([(n, m)], "n long, m long")
    assert df.select(labels.rounded_ratio(F.col("n"), F.col("m"), d)).first()[0] == expected


def test_redact_hides_nulls_and_lengths(spark):
    df = spark.createDataFrame([("Pikk 1",), (None,), ("a" * 500,)], "v string")
    assert {r[0] for r in df.select(labels.redact(F.col("v"))).collect()} == {"#####"}
