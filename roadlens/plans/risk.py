"""Risk analytics: which conditions and hours go with accidents, and with deadly ones.

All of them count accidents by condition first, with partial aggregation before every shuffle, and
compare only the counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadlens.functions.labels import weather_class
from roadlens.plans.weather import STATION_HOUR
from roadlens.session import ensure_shared_dir

ROAD_FACTORS = ("road_type_general", "road_type_detailed", "road_kind", "road_element_general", "road_element_detailed",
                "road_object", "road_curvature", "road_hill_type", "road_condition", "road_paving", "road_paving_condition",
                "lighting_general", "lighting_detailed")

# Conditions that count as circumstances of an accident, besides its participants.
CIRCUMSTANCES = ("road_condition", "road_element_general", "lighting_general")

# The value of each factor that all its others are compared with.
BASELINES = {"weather": "Dry and calm", "density": "0-2000"}


def road_factor_risks(current: DataFrame, factors: tuple[str, ...] = ROAD_FACTORS) -> DataFrame:
    """For each value of each factor, how much more often accidents are fatal than under all other
    known values, with 95% confidence bounds. Ratios that would divide by 0 are NULL."""
    known = current.where(F.col("num_dead").isNotNull())
    counts = (known.unpivot([(F.col("num_dead") > 0).alias("died")], list(factors), "factor", "value")
              .where(F.col("value").isNotNull()).groupBy("factor", "value")
              .agg(F.count("*").alias("accidents"), F.count_if("died").alias("fatal")))
    factor = Window.partitionBy("factor")
    n, a = F.col("accidents"), F.col("fatal")
    m, b = F.sum(n).over(factor) - n, F.sum(a).over(factor) - a
    compared = counts.withColumns({"risk_ratio": F.try_divide(a / n, F.try_divide(b, m)),
                                   "_s": F.sqrt(F.try_divide(F.lit(1), a) - 1 / n + F.try_divide(F.lit(1), b) - F.try_divide(F.lit(1), m))})
    return compared.select("factor", "value", "accidents", "fatal", "risk_ratio",
                           (F.col("risk_ratio") * F.exp(-1.96 * F.col("_s"))).alias("ci_low"),
                           (F.col("risk_ratio") * F.exp(1.96 * F.col("_s"))).alias("ci_high"))


def hourly_weather_classes(versions: DataFrame) -> DataFrame:
    """The weather class of each station-hour by its latest delivery. Hours without a class, and
    those whose latest rows disagree, are left out. ``versions`` are weather rows with loaded_at."""
    label = weather_class(F.col("hourly_precipitation_total"), F.col("hourly_maximum_wind_speed"))
    deliveries = (versions.withColumn("weather", label).groupBy(*STATION_HOUR, "loaded_at")
                  .agg(F.min("weather").alias("weather"), F.max("weather").alias("_other"),
                       F.count_if(F.col("weather").isNull()).alias("_unknown")))
    latest = F.max_by(F.struct("weather", "_other", "_unknown"), "loaded_at").alias("_latest")
    return (deliveries.groupBy(*STATION_HOUR).agg(latest).select(*STATION_HOUR, "_latest.*")
            .where((F.col("_unknown") == 0) & (F.col("weather") == F.col("_other"))).select(*STATION_HOUR, "weather"))


def accident_rate_by_weather(current: DataFrame, classes: DataFrame) -> DataFrame:
    """Accidents in each weather class against those expected if only the number of hours counted.

    A class is expected to have its share of the hours of every station and hour of day, so that busy
    hours which happen to be wet don't pass for an effect of the rain."""
    hour = ["station", "year", "month", "day", "hour"]
    accidents = (current.withColumnRenamed("nearest_station", "station").groupBy(*hour).agg(F.count("*").alias("n")))
    cells = (classes.join(accidents, hour, "left").groupBy("station", "hour", "weather")
             .agg(F.count("*").alias("hours"), F.coalesce(F.sum("n"), F.lit(0)).alias("accidents")))
    clock = Window.partitionBy("station", "hour")
    expected = F.col("hours") * F.sum("accidents").over(clock) / F.sum("hours").over(clock)
    return (cells.withColumn("expected", expected).groupBy("weather")
            .agg(F.sum("hours").alias("hours"), F.sum("accidents").alias("accidents"), F.sum("expected").alias("expected"))
            .withColumn("ratio", F.try_divide("accidents", "expected")))


def adjusted_severity_risks(features: DataFrame) -> DataFrame:
    """How much more often accidents are fatal in each weather class and traffic band than in the
    baseline: plainly, and among accidents alike in season, setting, speed limit and the other factor.

    ``features`` has one row per accident with num_dead, weather, density, season, urban and
    speed_limit. Alike accidents form strata, whose comparisons are pooled by their weight."""
    alike = ["season", "urban", "speed_limit"]
    cells = (features.where(F.col("num_dead").isNotNull()).groupBy(*alike, *BASELINES)
             .agg(F.count("*").alias("n"), F.count_if(F.col("num_dead") > 0).alias("a")))
    parts = []
    for factor, baseline in BASELINES.items():
        others = [f for f in BASELINES if f != factor]
        known = cells.where(F.col(factor).isNotNull()).withColumnRenamed(factor, "value")

        def in_baseline(count: str) -> Column:
            return F.coalesce(F.sum(F.when(F.col("value") == baseline, F.col(count))).over(Window.partitionBy(*alike, *others)), F.lit(0))

        strata = known.withColumns({"m": in_baseline("n"), "b": in_baseline("a")}).where(F.col("value") != baseline)
        size = F.col("n") + F.col("m")
        sums = strata.groupBy("value").agg(
            F.sum("n").alias("accidents"), F.sum("a").alias("fatal"),
            F.sum(F.col("a") * F.col("m") / size).alias("_with"), F.sum(F.col("b") * F.col("n") / size).alias("_without"))
        usual = known.where(F.col("value") == baseline).select(F.try_divide(F.sum("a"), F.sum("n"))).scalar()
        parts.append(sums.select(
            F.lit(factor).alias("factor"), "value", "accidents", "fatal",
            F.try_divide(F.col("fatal") / F.col("accidents"), usual).alias("crude_ratio"),
            F.try_divide("_with", "_without").alias("adjusted_ratio")))
    return parts[0].unionByName(parts[1])


def fatal_circumstance_sets(current: DataFrame, flags: tuple[str, ...], conditions: tuple[str, ...] = CIRCUMSTANCES,
                            least_percent: int = 1) -> DataFrame:
    """Sets of two or more circumstances that at least ``least_percent`` of the accidents share, and
    how much more often these are fatal than all accidents (``lift``).

    Circumstances are the ``flags`` whose text is 1, and the known values of ``conditions``. Sets
    grow by one circumstance at a time, in text order, and only where the set so far is common.
    Accidents that a set can't tell apart any more are one row with their counts, so the work
    depends on how many different combinations there are, not on the number of accidents."""
    ensure_shared_dir(current.sparkSession)
    items = [F.when(F.col(f) == "1", F.lit(f)) for f in flags] + [F.concat(F.lit(f"{c}="), F.col(c)) for c in conditions]
    seen = (current.where(F.col("num_dead").isNotNull()).groupBy(F.sort_array(F.array_compact(F.array(*items))).alias("rest"))
            .agg(F.count("*").alias("accidents"), F.count_if(F.col("num_dead") > 0).alias("fatal")).checkpoint())
    total, died = seen.agg(F.coalesce(F.sum("accidents"), F.lit(0)), F.coalesce(F.sum("fatal"), F.lit(0))).first()
    common = F.sum("accidents") * 100 >= total * least_percent

    # Each flag or condition has at most 100 / least_percent common values.
    alone = seen.select(F.explode("rest").alias("item"), "accidents").groupBy("item").agg(common.alias("common"))
    kept = F.array(*[F.lit(r["item"]) for r in alone.where("common").collect()]).cast("array<string>")
    rows = seen.select(F.array().cast("array<string>").alias("items"), F.array_intersect("rest", kept).alias("rest"), "accidents", "fatal")
    sizes = []
    while True:
        grown = (rows.select("*", F.posexplode("rest").alias("at", "item"))
                 .select(F.array_append("items", F.col("item")).alias("items"),
                         F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "accidents", "fatal")
                 .groupBy("items", "rest").agg(F.sum("accidents").alias("accidents"), F.sum("fatal").alias("fatal")))
        often = grown.groupBy("items").agg(common.alias("common")).where("common")
        rows = grown.join(often, "items", "left_semi").checkpoint()
        sizes.append(rows)
        if rows.isEmpty():
            break
    counts = (reduce(DataFrame.unionAll, sizes[1:] or sizes).groupBy("items")
              .agg(F.sum("accidents").alias("accidents"), F.sum("fatal").alias("fatal")))
    share = F.col("fatal") / F.col("accidents")
    return counts.select(F.array_join("items", " + ").alias("items"), F.size("items").alias("size"), "accidents", "fatal",
                         F.try_divide(share * total, F.lit(died)).alias("lift"))


def follow_up_accidents(current: DataFrame, minutes: int = 60, metres: int = 1000) -> DataFrame:
    """Accidents that happened soon after and close to others on the same road, with the latest of
    those (of equal ones the nearest, then the smallest case number).

    Road and time are cut into cells of four times the limits. A later accident goes to its own cell,
    an earlier one to every cell that it can reach (two on average), so only neighbours ever meet."""
    placed = current.where(F.col("time").isNotNull() & F.col("road_number").isNotNull() & F.col("road_kilometer").isNotNull()).select(
        "case_id", "road_number", F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time")).alias("at"),
        F.round(F.col("road_kilometer") * 1000).cast("long").alias("metre"))
    span = minutes * 60_000_000

    def cell(column: str, limit: int, shift: int = 0) -> Column:
        return F.floor((F.col(column).cast("double") + shift) / (4 * limit))

    later = placed.withColumns({"_period": cell("at", span), "_stretch": cell("metre", metres)})
    earlier = (placed.withColumn("_period", F.explode(F.sequence(cell("at", span), cell("at", span, span))))
               .withColumn("_stretch", F.explode(F.sequence(cell("metre", metres, -metres), cell("metre", metres, metres))))
               .withColumnsRenamed({"case_id": "previous_case_id", "at": "_at", "metre": "_metre"}))
    after, apart = F.col("at") - F.col("_at"), F.abs(F.col("metre") - F.col("_metre"))
    nearest = F.min(F.struct(after.alias("after"), apart.alias("apart"), "previous_case_id")).alias("_first")
    # Both sides hold all accidents. Sizes estimated from compressed files would have one of them broadcast.
    return (later.join(earlier.hint("merge"), ["road_number", "_period", "_stretch"])
            .where((after > 0) & (after <= span) & (apart <= metres))
            .groupBy("case_id").agg(nearest, F.count("*").alias("earlier_cases"))
            .select("case_id", "_first.previous_case_id", F.floor(F.col("_first.after") / F.lit(1_000_000)).alias("seconds_after"),
                    F.col("_first.apart").alias("metres_apart"), "earlier_cases"))
