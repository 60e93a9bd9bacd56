"""Approximate queries within their stated error bounds, and segment stretches against a
brute-force merge."""

from __future__ import annotations

import math

import pytest

from roadlens.jobs import analytics as jobs
from roadlens.plans import analytics_sql as sql
from roadlens.plans import segments

from .conftest import assert_same_rows, data_root, duck_for


def test_wind_quantiles_within_rank_error(spark, odd_dir):
    got = {r.station: r for r in jobs.approx_wind_quantiles(spark, odd_dir).collect()}
    lake = duck_for(odd_dir).execute(
        "SELECT split_part(source_file, '.', 1) AS station, hourly_maximum_wind_speed AS w "
        "FROM weather_hours WHERE hourly_maximum_wind_speed IS NOT NULL "
        "AND NOT isnan(hourly_maximum_wind_speed)").df()
    for station, group in lake.groupby("station"):
        ws = sorted(group["w"])
        n = len(ws)
        row = got[station]
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(1 for w in ws if w < v)
            at_or_below = sum(1 for w in ws if w <= v)
            assert v in ws
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_distinct_cases_estimate_within_bounds(spark, scale):
    small_dir = str(data_root() / scale)
    got = {(r.county_key, r.year): r.est_cases
           for r in jobs.approx_distinct_cases_by_county(spark, small_dir).collect()}
    exact = duck_for(small_dir).execute(f"""
        SELECT lower(regexp_replace(county, '^\\s+|\\s+$', '', 'g')) AS k, year(ts) AS y,
               count(DISTINCT case_id) AS n
        FROM (SELECT *, {sql.PARSED_TIME} AS ts FROM crash_records) WHERE ts IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for k, y, n in exact:
        est = got[(k, y)]
        assert abs(est - n) <= (0.03 * n if n >= 1000 else 5)


def test_top_roads_are_the_heavy_hitters(spark, odd_dir):
    assert_same_rows(jobs.approx_top_roads(spark, odd_dir),
                     duck_for(odd_dir).execute(sql.APPROX_TOP_ROADS_SQL).df())


def test_top_dangerous_segments(spark, small_dir):
    assert_same_rows(jobs.top_dangerous_segments(spark, small_dir),
                     duck_for(small_dir).execute(sql.TOP_DANGEROUS_SEGMENTS_SQL).df())


def _brute_force_stretches(rows):
    by_key = {}
    for road, year, start, end in rows:
        by_key.setdefault((road, year), set()).add((start, end))
    out = []
    for (road, year), ranges in by_key.items():
        groups = [[r] for r in ranges]
        merged = True
        while merged:
            merged = False
            for i in range(len(groups)):
                for j in range(i + 1, len(groups)):
                    if any(a[0] <= b[1] and b[0] <= a[1] for a in groups[i] for b in groups[j]):
                        groups[i] += groups.pop(j)
                        merged = True
                        break
                if merged:
                    break
        for g in groups:
            out.append((road, year, min(s for s, _ in g), max(e for _, e in g), len(g)))
    return sorted(out)


def test_segment_stretches_match_brute_force(spark):
    # Made-up survey rows (road, start, end, AADT, year): touching, overlapping, nested,
    # repeated, reversed, zero-length and isolated ranges.
    rows = [(1, 0, 100, 10, 2020), (1, 100, 200, 20, 2020), (1, 150, 170, 30, 2020),
            (1, 150, 170, 31, 2020), (1, 300, 400, 5, 2020), (1, 300, 400, 5, 2020),
            (1, 500, 450, 7, 2020), (1, 0, 10, None, 2021), (2, 5, 5, 1, 2020),
            (2, 6, 9, 1, 2020), (2, 9, 12, None, 2020)]
    df = spark.createDataFrame(rows, "road_number long, start long, end long, "
                                     "AADT_vehicles_per_day int, survey_year int")
    got = sorted(tuple(r) for r in segments.segment_chain_components(df).collect())
    want = _brute_force_stretches([(road, year, start, end) for road, start, end, _, year in rows
                                   if start <= end])
    assert got == want


def test_segment_stretches_on_tables(spark, odd_dir):
    got = sorted(tuple(r) for r in jobs.segment_chain_components(spark, odd_dir).collect())
    raw = duck_for(odd_dir).execute(
        'SELECT DISTINCT road_number, survey_year, start, "end" FROM traffic_counts '
        'WHERE start <= "end"').fetchall()
    assert got == _brute_force_stretches(raw)
    assert not any(math.isnan(x) for r in got for x in r if isinstance(x, float))


def test_segment_stretches_across_many_chunks(spark):
    import random

    rng = random.Random(3)
    rows = []
    for road in (1, 2):
        for year in (2020, 2021):
            for _ in range(150):
                start = rng.randint(0, 20000)
                rows.append((road, start, start + rng.choice([0, 5, 50, 400, 2500]), 1, year))
    rows += [(3, 0, 10, 1, 2020), (3, 10, 20, 1, 2020), (3, 21, 30, 1, 2020), (3, 5, 60, 1, 2020)]
    df = spark.createDataFrame(rows, "road_number long, start long, end long, "
                                     "AADT_vehicles_per_day int, survey_year int")
    want = _brute_force_stretches([(road, year, start, end) for road, start, end, _, year in rows])
    for chunk in (7, 300, 5000, 100000):
        got = sorted(tuple(r) for r in segments.segment_chain_components(df, chunk_m=chunk).collect())
        assert got == want, chunk
