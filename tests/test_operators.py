"""Operators against brute force: nearest site (both strategies), binned interval join,
latest version per key; and the shape of the plans at scale."""

from __future__ import annotations

import io
import math
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from roadlens.operators import intervals, nearest, versions


def _brute_nearest(points, sites, metric):
    out = []
    for lat, lon in points:
        if lat is None or lon is None:
            out.append(None)
            continue
        best = min(sites, key=lambda s: (metric(lat, lon, s[2], s[3]), s[0]))
        out.append(best[0])
    return out


def _deg2(lat, lon, slat, slon):
    return (lat - slat) ** 2 + (lon - slon) ** 2


def _hav(lat, lon, slat, slon):
    p1, p2 = math.radians(lat), math.radians(slat)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(slon) - math.radians(lon)) / 2) ** 2)
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("limit", [2048, 0], ids=["inline", "grid"])
@pytest.mark.parametrize("metric,pyfn", [(nearest.DEGREES, _deg2), (nearest.HAVERSINE, _hav)],
                         ids=["degrees", "haversine"])
def test_nearest_site_equals_brute_force(spark, limit, metric, pyfn):
    rng = random.Random(11)
    # Made-up sites, two of them equidistant from the probe points below (ties).
    sites = [(i, f"s{i}", round(57.5 + rng.random() * 2.2, 4), round(21.7 + rng.random() * 6.5, 4))
             for i in range(40)]
    sites += [(40, "tie_a", 58.0, 25.0), (41, "tie_b", 58.0, 25.2)]
    points = [(57.4 + rng.random() * 2.4, 21.5 + rng.random() * 7.0) for _ in range(300)]
    points += [(58.0, 25.1), (None, 24.0), (59.0, None), (0.0, 0.0)]
    pdf = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(points)],
                                "i int, lat double, lon double")
    sdf = spark.createDataFrame(sites, "ordinal long, station string, lat double, lon double")
    got = (nearest.nearest_site(pdf, sdf, metric, inline_limit=limit, cell_deg=0.1)
           .orderBy("i").select("nearest_ordinal").collect())
    assert [r[0] for r in got] == _brute_nearest(points, sites, pyfn)


def test_interval_join_equals_plain_join(spark):
    rng = random.Random(5)
    segs = [(rng.randint(1, 4), s, s + rng.choice([0, 500, 3000, 25000, 70000]), rng.randint(0, 9))
            for s in (rng.randint(0, 90000) for _ in range(120))]
    segs += [(2, 3000, 9_999_999_999, 5), (1, 5000, 4000, 1), (1, 1000, 1005, 2), (1, 1005, 2000, 3), (1, 1000, 1005, 2)]
    pts = [(i, rng.choice([1, 2, 3, 4, None]), rng.choice([None, rng.random() * 100.0, 1.005, 2.0, 5.0]))
           for i in range(400)]
    sdf = spark.createDataFrame(segs, "_seg_road long, _seg_start long, _seg_end long, v int")
    pdf = spark.createDataFrame(pts, "i int, road long, km double")
    got = intervals.interval_join(pdf, sdf, "road", F.col("km") * F.lit(1000), "left", bin_m=7000)
    plain = pdf.join(sdf, (pdf.road == sdf._seg_road)
                     & (pdf.km * 1000).between(sdf._seg_start, sdf._seg_end), "left")
    cols = ["i", "_seg_start", "_seg_end", "v"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == \
        sorted(map(tuple, plain.select(*cols).collect()), key=str)


def test_one_mistyped_range_leaves_the_bins_of_all_others(spark):
    rows = [(road, start, start + 900, 0) for road in (1, 2) for start in range(0, 90_000, 1000)]
    bins = [spark.createDataFrame(rows + junk, "road_number long, start long, end long, v int")
            for junk in ([], [(1, 5000, 10**15, 1)])]
    held = spark.createDataFrame([(1, b) for b in (0, 3, 8, 8)] + [(2, 5)], "road long, bin long")
    plain, mistyped = (intervals.segment_bins(df, held) for df in bins)
    assert sorted(mistyped.where("v = 0").collect()) == sorted(plain.collect())
    assert sorted(r._bin for r in mistyped.where("v = 1").collect()) == [0, 3, 8]


def test_latest_per_key_keeps_greatest_version(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), ("b", 5, None), ("b", 5, "w"), ("c", 1, "q")]
    df = spark.createDataFrame(rows, "k string, loaded_at int, v string")
    got = {r.k: (r.loaded_at, r.v) for r in versions.latest_per_key(df, ["k"]).collect()}
    assert got == {"a": (3, "y"), "b": (5, "w"), "c": (1, "q")}


@pytest.mark.parametrize("limit", [0, 9])
def test_only_rows_of_repeated_keys_are_compared(spark, limit):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("b", 5, None), ("c", 1, "q"), (None, 1, "r"), (None, 2, "s"), ("d", 4, "t"), ("d", 4, "t")]
    df = spark.createDataFrame(rows, "k string, loaded_at int, v string")
    assert set(versions.latest_wide_row(df, "k", limit=limit).collect()) == set(versions.latest_per_key(df, ["k"]).collect())
    assert versions.latest_wide_row(df, "k", limit=limit).count() == 5
    history = {tuple(r) for r in versions.version_history(df, "k", limit=limit).collect()}
    assert history == {("a", 1, 1, 3, None), ("a", 2, 3, None, "v"), ("b", 1, 5, None, None), ("c", 1, 1, None, None),
                       (None, 1, 1, 2, None), (None, 2, 2, None, "v"), ("d", 1, 4, None, None)}
    alone, several = versions.split_repeated(df, "k", limit)
    assert (alone.count(), several.count()) == ((2, 6) if limit else (0, 8))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_accident_ingest_needs_no_shuffle(spark, small_dir):
    from roadlens.plans.ingest import ingest_accidents
    from roadlens.sources.tables import read_table

    plan = _plan(ingest_accidents(read_table(spark, small_dir, "crash_records"),
                                  read_table(spark, small_dir, "weather_stations")))
    assert "Exchange" not in plan and "Python" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_spread_only_under_partitioned_inputs(spark, small_dir):
    from roadlens.sources.tables import read_table, spread

    small = read_table(spark, small_dir, "crash_records")
    assert spread(small).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide


def test_scans_read_only_needed_columns(spark, small_dir):
    from roadlens.jobs import reports

    plan = reports.year_options(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    read_schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert "address" not in read_schema and "time" in read_schema


@pytest.mark.parametrize("limit", [2048, 0], ids=["inline", "grid"])
def test_great_circle_crosses_the_date_line(spark, limit):
    sites = spark.createDataFrame([(0, "west", 10.0, -179.5), (1, "east", 10.0, 170.0)],
                                  "ordinal long, station string, lat double, lon double")
    points = spark.createDataFrame([(10.0, 179.8), (10.0, -179.9)], "lat double, lon double")
    found = nearest.nearest_site(points, sites, nearest.HAVERSINE, inline_limit=limit)
    assert [r.nearest_station for r in found.collect()] == ["west", "west"]
