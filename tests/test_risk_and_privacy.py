"""Risks, follow-up accidents, case histories and uniqueness on hand-worked rows."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from itertools import combinations
from math import exp, sqrt

import pytest

from roadlens.jobs import analytics as jobs
from roadlens.operators.versions import version_history
from roadlens.plans import privacy, risk


def test_road_factors_compare_each_value_with_all_others(spark):
    # Dry: 1 of 4 fatal; wet: 2 of 4; one unknown surface and one unknown outcome don't count.
    rows = [("dry", int(i == 0)) for i in range(4)] + [("wet", int(i < 2)) for i in range(4)] + [(None, 1), ("wet", None)]
    df = spark.createDataFrame([(v, d, "all") for v, d in rows], "road_condition string, num_dead int, road_kind string")
    got = {(r.factor, r.value): r for r in risk.road_factor_risks(df, ("road_condition", "road_kind")).collect()}
    dry, spread = got["road_condition", "dry"], sqrt(1 / 1 - 1 / 4 + 1 / 2 - 1 / 4)
    assert (dry.accidents, dry.fatal, dry.risk_ratio) == (4, 1, 0.5)
    assert (dry.ci_low, dry.ci_high) == pytest.approx((0.5 * exp(-1.96 * spread), 0.5 * exp(1.96 * spread)))
    assert got["road_condition", "wet"].risk_ratio == 2.0
    alone = got["road_kind", "all"]
    assert (alone.accidents, alone.fatal, alone.risk_ratio, alone.ci_low) == (9, 4, None, None)


def test_hours_are_classed_by_their_latest_delivery(spark):
    first, later = datetime.datetime(2020, 1, 1), datetime.datetime(2021, 1, 1)
    rows = [(1, 0.0, 1.0, first), (1, 2.0, 9.0, later), (2, 0.0, 1.0, first), (2, 1.0, 1.0, first), (3, 0.0, None, later),
            (3, 0.0, 1.0, first), (4, -0.1, 1.0, first), (5, 0.0, 1.0, first), (5, 0.0, 2.0, first), (6, 0.0, 1.0, first), (6, None, 1.0, first)]
    df = spark.createDataFrame([("A", 2020, 1, 1, *r) for r in rows], "station string, year int, month int, day int, hour int, "
                               "hourly_precipitation_total double, hourly_maximum_wind_speed double, loaded_at timestamp_ntz")
    assert {r.hour: r.weather for r in risk.hourly_weather_classes(df).collect()} == {1: "Rainy and windy", 5: "Dry and calm"}


def test_accidents_are_expected_by_the_hours_of_a_class(spark):
    # Station A at 8 o'clock: 3 dry hours and 1 wet one, 4 accidents of which 2 in the wet hour.
    hours = [("A", 2020, 1, d, 8, "wet" if d == 4 else "dry") for d in (1, 2, 3, 4)] + [("B", 2020, 1, 1, 9, "dry")]
    accidents = [("A", 2020, 1, d, 8) for d in (1, 2, 4, 4)] + [("A", 2020, 2, 1, 8), ("A", None, None, None, None)]
    got = {r.weather: tuple(r)[1:] for r in risk.accident_rate_by_weather(
        spark.createDataFrame(accidents, "nearest_station string, year int, month int, day int, hour int"),
        spark.createDataFrame(hours, "station string, year int, month int, day int, hour int, weather string")).collect()}
    assert got == {"dry": (4, 2, 3.0, 2 / 3), "wet": (1, 2, 1.0, 2.0)}


def test_adjusted_risks_compare_like_with_like(spark):
    # In each season rain doubles the share of deaths, but most rain falls in the season with few.
    def rows(season: str, weather: str | None, deaths: int, n: int) -> list[tuple]:
        return [(int(i < deaths), weather, None, season, "Rural", 90) for i in range(n)]

    data = [*rows("Summer", "Dry and calm", 4, 20), *rows("Summer", "Rainy and calm", 2, 5), *rows("Winter", "Dry and calm", 1, 10),
            *rows("Winter", "Rainy and calm", 8, 40), *rows("Fall", "Rainy and calm", 1, 1), *rows("Fall", None, 1, 1)]
    df = spark.createDataFrame(data, "num_dead int, weather string, density string, season string, urban string, speed_limit int")
    [row] = risk.adjusted_severity_risks(df).collect()
    assert (row.factor, row.value, row.accidents, row.fatal) == ("weather", "Rainy and calm", 46, 11)
    assert row.crude_ratio == pytest.approx(11 / 46 / (5 / 30)) and row.adjusted_ratio == pytest.approx(2.0)


def test_circumstance_sets_equal_a_plain_count(spark):
    rng = random.Random(5)
    # Made-up accidents; the third flag is written in ways that don't count.
    rows = [(rng.choice([0, 0, 0, 1, 2, None]), rng.choice("011"), rng.choice("01"), rng.choice(["1 ", "yes", None]),
             rng.choice(["wet", "dry", "dry", None, "", f"odd{i}"]), rng.choice(["dark", "light"])) for i in range(300)]
    df = spark.createDataFrame(rows, "num_dead int, b string, a string, c string, surface string, light string")
    known = [(r[0] > 0, sorted([n for n, v in zip("bac", r[1:4]) if v == "1"] + [f"{n}={v}" for n, v in zip(("surface", "light"), r[4:]) if v is not None]))
             for r in rows if r[0] is not None]
    counts, fatal = Counter(), Counter()
    for died, items in known:
        for size in range(2, len(items) + 1):
            for combination in combinations(items, size):
                counts[combination] += 1
                fatal[combination] += died
    died = sum(d for d, _ in known)
    want = {" + ".join(s): (len(s), n, fatal[s], pytest.approx(fatal[s] / n / (died / len(known)))) for s, n in counts.items() if n * 100 >= 5 * len(known)}
    got = risk.fatal_circumstance_sets(df, ("b", "a", "c"), ("surface", "light"), 5).collect()
    assert {r["items"]: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 20
    assert {r.lift for r in risk.fatal_circumstance_sets(df.where("num_dead = 0"), ("b", "a"), ("light",)).collect()} == {None}
    assert risk.fatal_circumstance_sets(df.limit(0), ("b", "a"), ("light",)).count() == 0


def test_follow_ups_equal_a_plain_version(spark):
    start = datetime.datetime(2020, 3, 29, 2)
    rows = [(f"c{i:02}", i % 2, start + datetime.timedelta(seconds=i * i * 97 % 9000), (i * 733 % 4001) / 1000) for i in range(70)]
    rows += [("x1", 5, start, 1.0), ("x2", 5, start + datetime.timedelta(hours=1), 2.0), ("x3", 5, start + datetime.timedelta(hours=1, seconds=1), 1.0),
             ("x4", 5, start, 3.0), ("x5", 5, None, 1.0), ("x6", None, start, 1.0)]
    want = {}
    for case, road, at, km in rows:
        found = [((at - t).total_seconds(), abs(round(km * 1000) - round(k * 1000)), c) for c, r, t, k in rows
                 if at and t and road is not None and r == road and 0 < (at - t).total_seconds() <= 3600 and abs(round(km * 1000) - round(k * 1000)) <= 1000]
        if found:
            seconds, metres, previous = min(found)
            want[case] = (previous, seconds, metres, len(found))
    df = spark.createDataFrame(rows, "case_id string, road_number long, time timestamp_ntz, road_kilometer double")
    assert {r.case_id: tuple(r)[1:] for r in risk.follow_up_accidents(df).collect()} == want and want["x2"][3] == 2


def test_follow_ups_never_gather_all_accidents_in_one_place(spark, small_dir):
    plan = jobs.follow_up_accidents(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_history_names_what_each_version_changed(spark):
    days = [datetime.datetime(2020, 1, d) for d in (1, 2, 3, 4)]
    nan = float("nan")
    rows = [("a", days[1], 2, nan, "x"), ("a", days[0], 1, nan, None), ("a", days[0], 1, nan, None), ("a", days[3], 2, None, "x"),
            ("a", days[2], 2, nan, "x"), ("A", days[0], 1, 1.0, "x")]
    df = spark.createDataFrame(rows, "case_id string, loaded_at timestamp_ntz, n int, km double, place string")
    assert sorted(map(tuple, version_history(df, "case_id").collect())) == [
        ("A", 1, days[0], None, None), ("a", 1, days[0], days[1], None), ("a", 2, days[1], days[2], "n,place"),
        ("a", 3, days[2], days[3], ""), ("a", 4, days[3], None, "km")]


def test_published_accidents_hide_in_groups_of_five(spark):
    rows = [("A", "m", "v", 2020, 1)] * 5 + [("A", "m", v, 2020, 1) for v in ("p", "q", None, None)] + [("A", "m", "v", 2020, 2)]
    rows += [("B", None, None, 2020, m) for m in range(1, 5)] + [(None, None, None, 2020, 1)] + [("C", "m", "v", 2021, 1)] * 4
    df = spark.createDataFrame([(*r, 0, 1) for r in rows], "county string, commune string, village string, year int, month int, num_dead int, num_injured int")
    got = Counter(tuple(r)[:6] for r in privacy.k_anonymous_accidents(df).collect())
    # Four of one month and one of the next share the municipality and year; the rest share the year.
    assert got == {(1, "A", "m", "v", 2020, 1): 5, (3, "A", "m", None, 2020, None): 5, (5, None, None, None, 2020, None): 5}
