"""The accident star schema: one fact table and six dimensions.

Every dimension is a vertical slice of the enriched accident rows and every key is the
register case number: nothing is deduplicated and no surrogate key is made, so a case loaded
twice appears twice in each table. Two dimensions are enriched by joins:

* ``weather_dim``: a left equi-join on station and UTC date-hour. Accidents without a time
  skip the shuffle (they can never match), so a flood of them cannot skew one reducer.
* ``road_dim``: a left point-in-interval join on road number and metre position that keeps
  every matching survey row (``road_dim_best_match`` keeps at most one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.calendar import local_to_utc
from roadlens.functions.labels import redact
from roadlens.operators.intervals import DEFAULT_BIN_M, interval_join

STAR_TABLES = ("accident_fact", "time_dim", "location_dim", "masked_location_dim",
               "weather_dim", "road_dim", "parties_dim")

# Location columns that are redacted in the published warehouse.
MASKED_COLUMNS = ("address", "gps_x", "gps_y")

# Published name of each participant flag: (published column, accident column).
PARTY_FLAGS = (
    ("any_motor_vehicle_involved", "motor_vehicle_driver_involved"),
    ("cars_involved", "car_driver_involved"),
    ("pedestrian_involved", "pedestrian_involved"),
    ("low_speed_vehicles_involved", "light_vehicle_driver_involved"),
    ("elderly_driver_involved", "elder_driver_involved"),
    ("public_transportation_involved", "public_transport_driver_involved"),
    ("truck_involved", "truck_driver_involved"),
    ("motorcycle_involved", "motorcyclist_involved"),
)

WEATHER_DIM_MEASURES = (
    ("precipitation", "hourly_precipitation_total"),
    ("wind_speed", "hourly_maximum_wind_speed"),
    ("temperature", "air_temperature"),
    ("relative_humidity", "relative_humidity"),
)

ROAD_ATTRIBUTES = (
    ("road_geometry", "road_hill_type"),
    ("road_state_of_repair", "road_condition"),
    ("paving_type", "road_paving"),
    ("speed_limit", "speed_limit"),
    ("highway_number", "road_number"),
    ("highway_km", "road_kilometer"),
)


def accident_fact(accidents: DataFrame) -> DataFrame:
    key = F.col("case_id")
    return accidents.select(
        key.alias("id"), key.alias("time_id"), key.alias("location_id"), key.alias("weather_id"),
        key.alias("parties_id"), key.alias("road_id"),
        "num_people", "num_vehicles", "num_dead", "num_injured")


def time_dim(accidents: DataFrame) -> DataFrame:
    return accidents.select(F.col("case_id").alias("id"), "season", "year", "month", "day",
                            "hour", "weekday")


def location_dim(accidents: DataFrame) -> DataFrame:
    return accidents.select(
        F.col("case_id").alias("id"), "county", F.col("is_settlement").alias("urban"),
        F.col("commune").alias("municipality"), "village", "address",
        F.col("x").alias("gps_x"), F.col("y").alias("gps_y"))


def masked_location_dim(location: DataFrame, masked: tuple[str, ...] = MASKED_COLUMNS) -> DataFrame:
    """The location dimension with ``masked`` columns replaced by the redaction marker."""
    return location.withColumns({c: redact() for c in masked})


def parties_dim(accidents: DataFrame) -> DataFrame:
    return accidents.select(F.col("case_id").alias("id"),
                            *[F.col(src).alias(dst) for dst, src in PARTY_FLAGS])


def _weather_join(accidents: DataFrame, weather: DataFrame, keys: dict[str, F.Column]) -> DataFrame:
    """Left join of accidents to weather rows on station and the given date-hour parts."""
    acc = accidents.select(F.col("case_id").alias("id"),
                           F.col("nearest_station").alias("_k_station"),
                           *[c.alias(f"_k_{name}") for name, c in keys.items()])
    key_cols = ["_k_station", "_k_year", "_k_month", "_k_day", "_k_hour"]
    w = weather.select(F.col("station").alias("_k_station"),
                       *[F.col(p).alias(f"_k_{p}") for p in ("year", "month", "day", "hour")],
                       *[F.col(src).alias(dst) for dst, src in WEATHER_DIM_MEASURES])
    joinable = F.lit(True)
    for k in key_cols:
        joinable = joinable & F.col(k).isNotNull()
    matched = acc.where(joinable).join(w, key_cols, "left")
    unmatched = acc.where(~joinable).withColumns(
        {dst: F.lit(None).cast("double") for dst, _ in WEATHER_DIM_MEASURES})
    return matched.unionByName(unmatched).select("id", *[d for d, _ in WEATHER_DIM_MEASURES])


def weather_dim(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Every weather row of the accident's nearest station and (unshifted) hour; one row with
    NULL measures when there is none."""
    keys = {p: F.col(p) for p in ("year", "month", "day", "hour")}
    return _weather_join(accidents, weather, keys)


def weather_dim_local_time(accidents: DataFrame, weather: DataFrame,
                           zone: str = "Europe/Tallinn") -> DataFrame:
    """As ``weather_dim``, with accident times read as wall-clock time in ``zone`` and
    converted to UTC before the station-hour join."""
    utc = local_to_utc(F.col("time"), zone)
    keys = {"year": F.year(utc), "month": F.month(utc), "day": F.dayofmonth(utc), "hour": F.hour(utc)}
    return _weather_join(accidents, weather, keys)


def _road_rows(accidents: DataFrame) -> DataFrame:
    return accidents.select(F.col("case_id").alias("id"),
                            *[F.col(src).alias(dst) for dst, src in ROAD_ATTRIBUTES],
                            "year")


def road_dim(accidents: DataFrame, density: DataFrame, bin_m: int = DEFAULT_BIN_M) -> DataFrame:
    """Every survey row whose closed metre range holds kilometre × 1000 on the same road
    (survey year ignored, boundaries match both neighbours); one NULL-volume row when none."""
    segs = density.select(F.col("road_number").alias("_seg_road"),
                          F.col("start").alias("_seg_start"), F.col("end").alias("_seg_end"),
                          F.col("AADT_vehicles_per_day").alias("highway_cars_per_day"))
    joined = interval_join(_road_rows(accidents), segs, "highway_number",
                           F.col("highway_km") * F.lit(1000), "left", bin_m)
    return joined.select("id", *[d for d, _ in ROAD_ATTRIBUTES], "highway_cars_per_day")


def best_survey_per_point(points: DataFrame, density: DataFrame,
                          bin_m: int = DEFAULT_BIN_M) -> DataFrame:
    """For each distinct (road, whole metre, accident year) the volume of the survey that best
    fits: the latest survey year not after the accident year, else the earliest; then the
    greatest start; then the greatest volume (NULL lowest).

    ``points`` has ``road``, ``metre`` and ``year``. The choice depends only on those three
    values, so it is made once per distinct key rather than once per accident row."""
    keys = points.select("road", "metre", "year").distinct()
    segs = density.select(F.col("road_number").alias("_seg_road"),
                          F.col("start").alias("_seg_start"), F.col("end").alias("_seg_end"),
                          "survey_year", F.col("AADT_vehicles_per_day").alias("aadt"))
    cand = interval_join(keys, segs, "road", F.col("metre"), "inner", bin_m)
    fits = F.col("year").isNotNull() & (F.col("survey_year") <= F.col("year"))
    rank = F.struct(
        fits.alias("fits"),
        F.when(fits, F.col("survey_year")).otherwise(-F.col("survey_year")).alias("yr"),
        F.col("_seg_start").alias("start"),
        F.col("aadt").alias("aadt"),
    )
    return (cand.groupBy("road", "metre", "year")
            .agg(F.max(rank).alias("_best"))
            .select("road", "metre", "year", F.col("_best.aadt").alias("best_aadt")))


def road_dim_best_match(accidents: DataFrame, density: DataFrame,
                        bin_m: int = DEFAULT_BIN_M) -> DataFrame:
    """Road dimension with at most one survey per accident row (see ``best_survey_per_point``);
    the kilometre is rounded to whole metres, half away from zero."""
    rows = _road_rows(accidents).withColumns({
        "road": F.col("highway_number"),
        "metre": F.round(F.col("highway_km") * F.lit(1000)).cast("long"),
    })
    joinable = F.col("road").isNotNull() & F.col("metre").isNotNull()
    located = rows.where(joinable)
    best = best_survey_per_point(located, density, bin_m)
    joined = located.join(best, (located["road"] == best["road"])
                          & (located["metre"] == best["metre"])
                          & located["year"].eqNullSafe(best["year"]), "left")
    columns = [d for d, _ in ROAD_ATTRIBUTES]
    matched = joined.select("id", *[located[d] for d in columns],
                            F.col("best_aadt").alias("highway_cars_per_day"))
    unmatched = rows.where(~joinable).select(
        "id", *columns, F.lit(None).cast("int").alias("highway_cars_per_day"))
    return matched.unionByName(unmatched)


def build_star(accidents: DataFrame, weather: DataFrame, density: DataFrame) -> dict[str, DataFrame]:
    """The seven models as lazy DataFrames, keyed by table name."""
    location = location_dim(accidents)
    return {
        "accident_fact": accident_fact(accidents),
        "time_dim": time_dim(accidents),
        "location_dim": location,
        "masked_location_dim": masked_location_dim(location),
        "weather_dim": weather_dim(accidents, weather),
        "road_dim": road_dim(accidents, density),
        "parties_dim": parties_dim(accidents),
    }



def lake_sql(body: str, ctes: str = "") -> str:
    """Prefix DuckDB SQL with the three lake tables computed from the landed tables, plus any
    further common table expressions (``ctes`` starts with a comma)."""
    from roadlens.plans.ingest import ACCIDENTS_SQL, DENSITY_LAKE_SQL, WEATHER_LAKE_SQL

    return (f"WITH accidents AS ({ACCIDENTS_SQL}),\nweather AS ({WEATHER_LAKE_SQL}),\n"
            f"density AS ({DENSITY_LAKE_SQL}){ctes}\n{body}")


# DuckDB SQL of models, written as plain joins over the landed tables (independent check).
ACCIDENT_FACT_SQL = lake_sql("""
SELECT case_id AS id, case_id AS time_id, case_id AS location_id, case_id AS weather_id,
       case_id AS parties_id, case_id AS road_id, num_people, num_vehicles, num_dead, num_injured
FROM accidents""")

TIME_DIM_SQL = lake_sql("SELECT case_id AS id, season, year, month, day, hour, weekday FROM accidents")

LOCATION_DIM_SQL = lake_sql("""
SELECT case_id AS id, county, is_settlement AS urban, commune AS municipality, village, address,
       x AS gps_x, y AS gps_y
FROM accidents""")

MASKED_LOCATION_DIM_SQL = lake_sql("""
SELECT case_id AS id, county, is_settlement AS urban, commune AS municipality, village,
       '#####' AS address, '#####' AS gps_x, '#####' AS gps_y
FROM accidents""")

PARTIES_DIM_SQL = lake_sql("""
SELECT case_id AS id, motor_vehicle_driver_involved AS any_motor_vehicle_involved,
       car_driver_involved AS cars_involved, pedestrian_involved,
       light_vehicle_driver_involved AS low_speed_vehicles_involved,
       elder_driver_involved AS elderly_driver_involved,
       public_transport_driver_involved AS public_transportation_involved,
       truck_driver_involved AS truck_involved, motorcyclist_involved AS motorcycle_involved
FROM accidents""")

ROAD_DIM_BEST_MATCH_SQL = lake_sql("""
SELECT * FROM (WITH pts AS (SELECT *, row_number() OVER () AS _rid,
                 CAST(round(road_kilometer * 1000) AS BIGINT) AS _m FROM accidents),
ranked AS (
    SELECT p._rid, d.AADT_vehicles_per_day AS aadt,
           row_number() OVER (PARTITION BY p._rid ORDER BY
               (p.year IS NOT NULL AND d.survey_year <= p.year) DESC,
               CASE WHEN p.year IS NOT NULL AND d.survey_year <= p.year THEN d.survey_year
                    ELSE -d.survey_year END DESC,
               d.start DESC, d.AADT_vehicles_per_day DESC NULLS LAST) AS rk
    FROM pts p JOIN density d ON d.road_number = p.road_number AND p._m BETWEEN d.start AND d."end"
)
SELECT p.case_id AS id, p.road_hill_type AS road_geometry, p.road_condition AS road_state_of_repair,
       p.road_paving AS paving_type, p.speed_limit, p.road_number AS highway_number,
       p.road_kilometer AS highway_km, r.aadt AS highway_cars_per_day
FROM pts p LEFT JOIN ranked r ON r._rid = p._rid AND r.rk = 1)
""")
