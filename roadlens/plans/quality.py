"""Data-quality plans: quarantine of bad feed rows, delivery conflicts and star key tests.

All checks are row-local expressions or per-key aggregates with map-side combining; a failed
check never stops a build, it produces rows that say what failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.calendar import hour_of_day_fraction, parse_register_time
from roadlens.functions.geo import is_located
from roadlens.functions.labels import URBAN_RAW, nan_to_null
from roadlens.sources.tables import WEATHER_MEASURES

COUNT_COLUMNS = ("num_people", "num_dead", "num_vehicles", "num_injured")


def _reasons(checks: list[tuple[str, Column, Column]]) -> Column:
    """Array of (reason, value) structs for the checks that fail."""
    return F.filter(
        F.array(*[F.struct(F.lit(name).alias("reason"), value.cast("string").alias("value"),
                           failed.alias("failed"))
                  for name, failed, value in checks]),
        lambda s: s["failed"])


def crash_quarantine(crashes: DataFrame) -> DataFrame:
    """One row per crash record and failed check: ``bad_time`` (time not exactly
    ``yyyy-MM-dd HH:mm:ss`` or not a real date-time), ``no_coordinates``, ``bad_settlement``
    (not exactly JAH or EI) and ``bad_count`` (a count NULL or negative)."""
    null = F.lit(None).cast("string")
    bad_count = F.lit(False)
    for c in COUNT_COLUMNS:
        bad_count = bad_count | F.col(c).isNull() | (F.col(c) < 0)
    checks = [
        ("bad_time", parse_register_time(F.col("time")).isNull(), F.col("time")),
        ("no_coordinates", ~is_located(F.col("x"), F.col("y")), null),
        ("bad_settlement", ~F.coalesce(F.col("is_settlement").isin(list(URBAN_RAW)), F.lit(False)),
         F.col("is_settlement")),
        ("bad_count", bad_count, null),
    ]
    return (crashes
            .select("case_id", F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
                    F.explode(_reasons(checks)).alias("r"))
            .select("case_id", "loaded_at", F.col("r.reason").alias("reason"),
                    F.col("r.value").alias("value")))


def weather_range_violations(hours: DataFrame) -> DataFrame:
    """One row per workbook row and broken rule. NaN breaks only ``nan_value``: every other
    comparison sees NaN as missing, and a missing value breaks no rule."""
    m = {c: nan_to_null(F.col(c)) for c in WEATHER_MEASURES}
    any_nan = F.lit(False)
    for c in WEATHER_MEASURES:
        any_nan = any_nan | F.coalesce(F.isnan(F.col(c)), F.lit(False))

    def rule(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    rules = [
        ("nan_value", any_nan),
        ("negative_precipitation", rule(m["hourly_precipitation_total"] < 0)),
        ("humidity_out_of_range", rule((m["relative_humidity"] < 0) | (m["relative_humidity"] > 100))),
        ("min_above_max", rule(m["hourly_min_air_temperature"] > m["hourly_max_air_temperature"])),
        ("negative_wind", rule((m["ten_min_average_wind_speed"] < 0)
                               | (m["hourly_maximum_wind_speed"] < 0))),
        ("gust_below_mean", rule(m["hourly_maximum_wind_speed"] < m["ten_min_average_wind_speed"])),
        ("bad_hour_cell", rule((nan_to_null(F.col("hour")) < 0)
                               | (nan_to_null(F.col("hour")) >= 1))),
        ("bad_date", F.try_make_timestamp_ntz(F.col("year"), F.col("month"), F.col("day"),
                                              F.lit(0), F.lit(0), F.lit(0)).isNull()),
    ]
    broken = F.filter(F.array(*[F.struct(F.lit(n).alias("rule"), c.alias("hit")) for n, c in rules]),
                      lambda s: s["hit"])
    return (hours
            .select(F.substring_index(F.col("source_file"), ".", 1).alias("station"),
                    "year", "month", "day", hour_of_day_fraction(F.col("hour")).alias("hour"),
                    F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
                    F.explode(broken).alias("b"))
            .select("station", "year", "month", "day", "hour", "loaded_at",
                    F.col("b.rule").alias("rule")))


STATION_HOUR = ("station", "year", "month", "day", "hour")


def station_hour_conflicts(weather: DataFrame) -> DataFrame:
    """Station-hours delivered more than once, with the number of distinct measure tuples
    (NULL equal to NULL) and whether the deliveries disagree."""
    return (weather.groupBy(*STATION_HOUR)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*WEATHER_MEASURES)).alias("versions"))
            .where(F.col("rows") > 1)
            .withColumn("conflicting", F.col("versions") > 1))


def key_tests(models: dict[str, DataFrame]) -> DataFrame:
    """The declared data tests: ``unique`` (distinct non-NULL ids occurring more than once) and
    ``not_null`` (rows with a NULL id) on each model, one row per model and test."""
    parts = []
    for name, df in models.items():
        per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_id.agg(
            F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).cast("long").alias("unique"),
            F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("long")
            .alias("not_null"))
            .withColumn("model", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.unpivot(["model"], ["unique", "not_null"], "test", "failures")
            .withColumn("passed", F.col("failures") == 0))


def duplicate_ids(models: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL id that occurs more than once in a model, with its row count."""
    parts = [df.where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.count(F.lit(1)).alias("occurrences"))
             .where(F.col("occurrences") > 1)
             .select(F.lit(name).alias("model"), "id", "occurrences")
             for name, df in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
