"""Accident analytics: current versions, trends, profiles, rankings and location checks.

Every report aggregates first (map-side partial aggregation) and applies windows only to the
aggregated rows, whose size is bounded by calendar and category counts, never by accidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadlens.functions.calendar import parse_register_time
from roadlens.functions.geo import grid_to_wgs84, is_located
from roadlens.functions.labels import urban_label
from roadlens.operators.intervals import DEFAULT_BIN_M, interval_join
from roadlens.operators.nearest import DEGREES, HAVERSINE, nearest_site
from roadlens.operators.versions import latest_per_key, latest_wide_row

# Crash records that arrive more than this many days after the accident count as late.
LATE_AFTER_DAYS = 45


def county_key(county: Column) -> Column:
    """County text with surrounding white space removed and lower-cased (Unicode aware)."""
    return F.lower(F.regexp_replace(county, r"(?U)^\s+|\s+$", ""))


def latest_crash_version(crashes: DataFrame) -> DataFrame:
    """The current version (greatest ``loaded_at``) of every case, all columns unchanged."""
    return latest_wide_row(crashes, "case_id")


def upsert_accidents(accidents: DataFrame) -> DataFrame:
    """One current, located version per case: the enriched accident row with the greatest
    ``loaded_at`` among the located deliveries of the case."""
    return latest_per_key(accidents, ["case_id"])


def reproject_coordinates(crashes: DataFrame) -> DataFrame:
    """WGS84 latitude and longitude of every located crash record."""
    lat, lon = grid_to_wgs84(F.col("x"), F.col("y"))
    return (crashes.where(is_located(F.col("x"), F.col("y")))
            .select("case_id", F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
                    lat.alias("lat"), lon.alias("lon")))


def nearest_station(crashes: DataFrame, stations: DataFrame) -> DataFrame:
    """Nearest station by straight distance in raw degrees, ties to the lowest ordinal."""
    pts = reproject_coordinates(crashes)
    return (nearest_site(pts, stations, DEGREES, prefix="s_")
            .select("case_id", "loaded_at", F.col("s_station").alias("station"),
                    F.col("s_ordinal").alias("ordinal"),
                    F.sqrt(F.col("s_distance")).alias("distance_deg")))


def nearest_station_haversine(crashes: DataFrame, stations: DataFrame) -> DataFrame:
    """Nearest station by great-circle distance, ties to the lowest ordinal."""
    pts = reproject_coordinates(crashes)
    return (nearest_site(pts, stations, HAVERSINE, prefix="s_")
            .select("case_id", "loaded_at", F.col("s_station").alias("station"),
                    F.col("s_ordinal").alias("ordinal"), F.col("s_distance").alias("distance_km")))


def nearest_station_metric_disagreement(crashes: DataFrame, stations: DataFrame) -> DataFrame:
    """Located records whose nearest station differs between the degree metric and great-circle
    distance, with the extra kilometres the degree choice costs."""
    from roadlens.functions.geo import haversine_km

    pts = reproject_coordinates(crashes)
    both = nearest_site(nearest_site(pts, stations, DEGREES, prefix="d_"), stations, HAVERSINE,
                        prefix="k_")
    differ = both.where(F.col("d_ordinal") != F.col("k_ordinal"))
    return (differ
            .select("case_id", "loaded_at", F.col("d_station").alias("station_deg"),
                    F.col("k_station").alias("station_km"),
                    (haversine_km(F.col("lat"), F.col("lon"), F.col("d_lat"), F.col("d_lon"))
                     - F.col("k_distance")).alias("extra_km")))


def monthly_accident_trend(current: DataFrame) -> DataFrame:
    return (current.where(F.col("year").isNotNull())
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("accidents"),
                 F.count_if(F.col("num_dead") > 0).cast("long").alias("fatal_accidents"),
                 F.coalesce(F.sum("num_dead"), F.lit(0)).cast("long").alias("deaths"),
                 F.coalesce(F.sum("num_injured"), F.lit(0)).cast("long").alias("injured")))


def weekday_hour_profile(current: DataFrame) -> DataFrame:
    counts = (current.where(F.col("time").isNotNull())
              .groupBy("weekday", "hour")
              .agg(F.count(F.lit(1)).alias("accidents"), F.sum("num_dead").cast("long").alias("deaths")))
    total = counts.select(F.sum("accidents")).scalar()
    return counts.withColumn("share", F.col("accidents") / total)


def county_year_severity_rank(current: DataFrame) -> DataFrame:
    per = (current.where(F.col("year").isNotNull() & F.col("county").isNotNull())
           .groupBy("year", county_key(F.col("county")).alias("county_key"))
           .agg(F.count(F.lit(1)).alias("accidents"), F.sum("num_dead").cast("long").alias("deaths"))
           .withColumn("deaths_per_100", F.lit(100.0) * F.col("deaths") / F.col("accidents")))
    w = Window.partitionBy("year").orderBy(F.col("deaths_per_100").desc_nulls_last())
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def rolling_county_deaths(current: DataFrame, days: int = 30) -> DataFrame:
    daily = (current.where(F.col("time").isNotNull() & F.col("county").isNotNull())
             .groupBy(county_key(F.col("county")).alias("county_key"),
                      F.to_date("time").alias("date"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("num_dead").alias("dead")))
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("county_key").orderBy(day_no)
         .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select("county_key", "date",
                        F.sum("n").over(w).cast("long").alias("accidents_30d"),
                        F.sum("dead").over(w).cast("long").alias("deaths_30d"))


def speed_limit_severity(current: DataFrame) -> DataFrame:
    return (current.where(F.col("speed_limit").isNotNull())
            .groupBy("speed_limit", urban_label(F.col("is_settlement")).alias("urban"))
            .agg(F.count(F.lit(1)).alias("accidents"),
                 F.sum("num_dead").cast("long").alias("deaths"),
                 F.sum("num_injured").cast("long").alias("injured"))
            .withColumn("deaths_per_100", F.lit(100.0) * F.col("deaths") / F.col("accidents")))


def commune_county_consistency(accidents: DataFrame) -> DataFrame:
    return (accidents.where(F.col("commune").isNotNull() & F.col("county").isNotNull())
            .groupBy("commune")
            .agg(F.count_distinct(county_key(F.col("county"))).alias("counties"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("counties") >= 2))


def late_arrivals_by_load_month(crashes: DataFrame, late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    loaded = F.col("loaded_at").cast("timestamp_ntz")
    ts = parse_register_time(F.col("time"))
    lag, day = F.timestamp_diff("MICROSECOND", F.col("_ts"), F.col("_loaded")), 86_400_000_000
    return (crashes.select(F.to_date(F.date_trunc("month", loaded)).alias("load_month"),
                           ts.alias("_ts"), loaded.alias("_loaded"))
            .groupBy("load_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("_ts").alias("parsed_rows"),
                 F.count_if(lag > late_days * day).cast("long").alias("late_rows"),
                 F.max(F.floor(lag / F.lit(day))).cast("long").alias("max_lag_days")))


def approx_distinct_cases_by_county(crashes: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct cases per county key and year; one pass, fixed memory.
    Small groups are near exact."""
    ts = parse_register_time(F.col("time"))
    return (crashes.where(ts.isNotNull())
            .groupBy(county_key(F.col("county")).alias("county_key"), F.year(ts).alias("year"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("case_id", sketch_bits)).alias("est_cases")))


def approx_top_roads(crashes: DataFrame, share: float = 0.01) -> DataFrame:
    """Roads carrying more than ``share`` of the records with a road number. The counts are
    exact: a grouped count with map-side combining is one pass whose memory is bounded by the
    number of roads per task (spilling beyond), so no sketch error is needed."""
    roads = crashes.where(F.col("road_number").isNotNull())
    counts = roads.groupBy("road_number").agg(F.count(F.lit(1)).alias("est_count"))
    total = roads.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_count") > F.lit(share) * total)


def road_match_fanout(accidents: DataFrame, density: DataFrame,
                      bin_m: int = DEFAULT_BIN_M) -> DataFrame:
    """How many survey rows each accident row matches in the road join. The count depends only
    on (road, kilometre), so it is computed once per distinct pair and joined back."""
    pairs = (accidents.select("road_number", "road_kilometer").distinct()
             .where(F.col("road_number").isNotNull() & F.col("road_kilometer").isNotNull()))
    segs = density.select(F.col("road_number").alias("_seg_road"), F.col("start").alias("_seg_start"),
                          F.col("end").alias("_seg_end"))
    matched = (interval_join(pairs, segs, "road_number", F.col("road_kilometer") * F.lit(1000),
                             "inner", bin_m)
               .groupBy("road_number", "road_kilometer").agg(F.count(F.lit(1)).alias("matches")))
    per_pair = accidents.groupBy("road_number", "road_kilometer").agg(F.count(F.lit(1)).alias("n"))
    joined = per_pair.join(matched, ["road_number", "road_kilometer"], "left")
    counts = (joined.groupBy(F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"))
              .agg(F.sum("n").cast("long").alias("accidents")))
    return counts.withColumn("share", F.col("accidents") / counts.select(F.sum("accidents")).scalar())


SELECTION_MESSAGES = (
    ("years", "No years selected"),
    ("seasons", "No seasons selected"),
    ("counties", "No counties selected"),
    ("urban", "Neither urban nor rural areas selected"),
)


def selection_checks(selections: DataFrame) -> DataFrame:
    """The first empty filter of each stored selection, with the dashboard's message."""
    message = F.lit(None).cast("string")
    for col, text in reversed(SELECTION_MESSAGES):
        message = F.when(F.size(F.col(col)) == 0, F.lit(text)).otherwise(message)
    return (selections.select("selection_id", message.alias("message"))
            .select("selection_id", F.col("message").isNull().alias("valid"), "message"))


def selection_match_counts(accidents: DataFrame, selections: DataFrame) -> DataFrame:
    """Accident rows and distinct cases each stored selection admits, over the accident rows
    themselves (no star join).

    Selections meet combinations of filter values with their counts, never single accidents. A case
    delivered with several combinations counts once: such cases are grouped by all of theirs."""
    from roadlens.plans.reports import selection_combos

    filters = ["year", "season", "county", "urban", "speed_limit"]
    rows = accidents.select("case_id", "year", "season", "county", F.col("is_settlement").alias("urban"), "speed_limit").dropna(subset=filters)
    counts = rows.groupBy(*filters).agg(F.count("*").alias("n"))
    # Any of its cases can stand for a group, as each case is in one group only.
    groups = (rows.where(F.col("case_id").isNotNull()).groupBy("case_id").agg(F.array_sort(F.collect_set(F.struct(*filters))).alias("found"))
              .groupBy("found").agg(F.count("*").alias("cases"), F.min("case_id").alias("group")).select(F.inline("found"), "cases", "group"))
    # Selections are a small table that becomes much larger when their combinations are listed.
    tasks = int(selections.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    combos = selection_combos(selections.repartition(tasks, "selection_id"))

    def admitted(counted: DataFrame) -> DataFrame:
        # How many combinations are counted depends on the variety of filter values, not on the number of accidents.
        return (combos.join(F.broadcast(counted), ["year", "season", "county", "urban"])
                .where(F.col("speed_limit").between(F.col("speed_min"), F.col("speed_max"))))

    cases = admitted(groups).groupBy("selection_id", "group").agg(F.first("cases").alias("cases"))
    matched = (admitted(counts).groupBy("selection_id").agg(F.sum("n").alias("accident_rows"))
               .join(cases.groupBy("selection_id").agg(F.sum("cases").alias("distinct_cases")), "selection_id", "left"))
    return (selections.select("selection_id").join(matched, "selection_id", "left")
            .select("selection_id",
                    F.coalesce("accident_rows", F.lit(0)).cast("long").alias("accident_rows"),
                    F.coalesce("distinct_cases", F.lit(0)).cast("long").alias("distinct_cases")))


# The seventeen participant flags of the register, as columns of the accident rows.
PARTICIPANT_FLAGS = (
    "drunk_driver_involved", "light_vehicle_driver_involved", "pedestrian_involved",
    "passenger_involved", "terrain_vehicle_driver_involved", "elder_driver_involved",
    "bus_driver_involved", "truck_driver_involved", "public_transport_driver_involved",
    "car_driver_involved", "motorcyclist_involved", "moped_driver_involved", "cyclist_involved",
    "underage_involved", "provisional_driving_license_involved", "safety_equipment_not_used",
    "motor_vehicle_driver_involved",
)

# Accidents farther than this from their weather station are poorly represented by it.
FAR_FROM_STATION_KM = 25.0


def participant_severity(current: DataFrame) -> DataFrame:
    """Severity of current accidents by participant type: for each flag, the accidents where it
    is ``1``, their deaths and injuries, deaths per 100 accidents and casualties per accident.
    The flags are unpivoted and aggregated map-side, so each task shuffles one row per flag."""
    ids = ["case_id", "num_dead", "num_injured"]
    long = (current.select(*ids, *PARTICIPANT_FLAGS)
            .unpivot(ids, list(PARTICIPANT_FLAGS), "participant", "flag")
            .where(F.col("flag") == "1"))
    return (long.groupBy("participant")
            .agg(F.count(F.lit(1)).alias("accidents"),
                 F.coalesce(F.sum("num_dead"), F.lit(0)).cast("long").alias("deaths"),
                 F.coalesce(F.sum("num_injured"), F.lit(0)).cast("long").alias("injured"),
                 F.sum(F.col("num_dead") + F.col("num_injured")).alias("_cas"))
            .select("participant", "accidents", "deaths", "injured",
                    (F.lit(100.0) * F.col("deaths") / F.col("accidents")).alias("deaths_per_100"),
                    (F.coalesce(F.col("_cas"), F.lit(0)) / F.col("accidents"))
                    .alias("casualties_per_accident")))


def station_distance_profile(crashes: DataFrame, stations: DataFrame,
                             far_km: float = FAR_FROM_STATION_KM) -> DataFrame:
    """How well each station represents the accidents assigned to it: accident rows, mean and
    greatest great-circle distance to the station, and the share farther than ``far_km``."""
    from roadlens.functions.geo import haversine_km

    located = crashes.where(~((F.col("x") == 0) & (F.col("y") == 0)))  # both 0: the geocoder failed
    pts = nearest_site(reproject_coordinates(located), stations, DEGREES, prefix="s_")
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"))
    return (pts.withColumn("km", km)
            .groupBy(F.col("s_station").alias("station"))
            .agg(F.count(F.lit(1)).alias("accidents"), F.avg("km").alias("mean_km"),
                 F.max("km").alias("max_km"),
                 F.avg((F.col("km") > far_km).cast("double")).alias("share_far")))


def recorded_vs_measured_weather(current: DataFrame, current_weather: DataFrame) -> DataFrame:
    """Cross-tab of the weather the register recorded at the scene against the class measured
    at the nearest station in that hour, over current accidents with a measured class or a
    recorded label: accidents per pair and their share of the recorded label's accidents."""
    from roadlens.functions.labels import weather_class

    w = current_weather.select(
        F.col("station").alias("nearest_station"), "year", "month", "day", "hour",
        weather_class(F.col("hourly_precipitation_total"), F.col("hourly_maximum_wind_speed"))
        .alias("measured"))
    pairs = (current.select("nearest_station", "year", "month", "day", "hour",
                            F.col("weather").alias("recorded"))
             .join(w, ["nearest_station", "year", "month", "day", "hour"], "inner")
             .groupBy("recorded", "measured").agg(F.count(F.lit(1)).alias("accidents")))
    totals = pairs.groupBy(F.col("recorded").alias("_r")).agg(F.sum("accidents").alias("_t"))
    return (pairs.join(totals, pairs["recorded"].eqNullSafe(totals["_r"]))
            .select("recorded", "measured", "accidents",
                    (F.col("accidents") / F.col("_t")).alias("share_of_recorded")))


def yearly_type_trend(current: DataFrame) -> DataFrame:
    """Accidents, deaths and injuries per year and general accident type."""
    return (current.where(F.col("year").isNotNull())
            .groupBy("year", "type_accident_general")
            .agg(F.count(F.lit(1)).alias("accidents"),
                 F.coalesce(F.sum("num_dead"), F.lit(0)).cast("long").alias("deaths"),
                 F.coalesce(F.sum("num_injured"), F.lit(0)).cast("long").alias("injured")))
