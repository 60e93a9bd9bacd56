"""Dashboard reports over the star schema.

Both reports are averages over the inner join of the fact table with four dimensions on the
case id. Because ids repeat (a case loaded twice, a point matching two surveys), the join
multiplies rows: an id with k fact rows, k time rows, k location rows and m road rows stands
for k·k·k·m combined rows, and the averages are weighted by that fan-out.

Materialising the fan-out is quadratic in the repeats of a hot id. Instead every table is
first reduced per id (and per report key), and the joins meet one small row per (id, key). Each
table is shuffled once, by its id, for both the reduction and the joins. Sums over the combined rows factor exactly: the sum of
``num_dead`` over the product is the fact-side sum times the row counts of the other sides.
The result is the *report summary*: sums and counts per (year, season, county, raw urban
flag, speed limit, traffic band or weather class), from which either report follows for any
selection. Ratios are rounded half up in exact integer arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.calendar import SEASONS
from roadlens.functions.labels import (URBAN_RAW, WEATHER_CLASSES, density_band, rounded_ratio,
                                       urban_decode, weather_class)

DENSITY_REPORT = "density"
WEATHER_REPORT = "weather"

SUMMARY_KEYS = ("report", "year", "season", "county", "urban", "speed_limit", "density", "weather")
SUMMARY_MEASURES = ("dead_sum", "dead_n", "injured_sum", "injured_n", "casualty_sum", "row_count")

# Type of sums over combined rows.
EXACT = "decimal(38,0)"

# Default dashboard speed-limit range, inclusive.
DEFAULT_SPEED_MIN = 9
DEFAULT_SPEED_MAX = 121


@dataclass(frozen=True)
class Selection:
    """The five dashboard filters. ``None`` for years or counties means every non-NULL value;
    an empty tuple selects nothing. Values compare as exact text."""

    years: tuple[int, ...] | None = None
    seasons: tuple[str, ...] = SEASONS
    counties: tuple[str, ...] | None = None
    urban: tuple[str, ...] = URBAN_RAW
    speed_min: int = DEFAULT_SPEED_MIN
    speed_max: int = DEFAULT_SPEED_MAX

    def time_filter(self, year: Column, season: Column) -> Column:
        years = year.isNotNull() if self.years is None else year.isin(list(self.years))
        return years & season.isin(list(self.seasons))

    def location_filter(self, county: Column, urban: Column) -> Column:
        counties = county.isNotNull() if self.counties is None else county.isin(list(self.counties))
        return counties & urban.isin(list(self.urban))

    def road_filter(self, speed_limit: Column) -> Column:
        return speed_limit.between(F.lit(self.speed_min), F.lit(self.speed_max))

    def predicate(self, year: Column, season: Column, county: Column, urban: Column,
                  speed_limit: Column) -> Column:
        return (self.time_filter(year, season) & self.location_filter(county, urban)
                & self.road_filter(speed_limit))


DEFAULT_SELECTION = Selection()


# All tables meet on these: a number made of the id, and the id. Sorts compare numbers faster than texts.
CASE = ("_hash", "id")


def _by_case(df: DataFrame) -> DataFrame:
    """The rows that have an id, moved to where the same case's rows of the other tables go."""
    return df.where(F.col("id").isNotNull()).withColumn("_hash", F.xxhash64("id")).repartition(*CASE)


def _fact_per_id(fact: DataFrame) -> DataFrame:
    return (_by_case(fact)
            .groupBy(*CASE)
            .agg(F.count("id").alias("f_rows"),
                 F.coalesce(F.sum("num_dead"), F.lit(0)).alias("f_dead_sum"),
                 F.count("num_dead").alias("f_dead_n"),
                 F.coalesce(F.sum("num_injured"), F.lit(0)).alias("f_injured_sum"),
                 F.count("num_injured").alias("f_injured_n"),
                 F.coalesce(F.sum(F.col("num_dead") + F.col("num_injured")), F.lit(0))
                 .alias("f_casualty_sum")))


def _count_per(df: DataFrame, keys: list[Column], name: str) -> DataFrame:
    return _by_case(df).groupBy(*CASE, *keys).agg(F.count(F.lit(1)).alias(name))


def _classes_per_id(weather: DataFrame) -> DataFrame:
    """How many weather rows of each class a case has, in a column for each of WEATHER_CLASSES."""
    measured = F.col("precipitation").isNotNull() & F.col("wind_speed").isNotNull()
    label = weather_class(F.col("precipitation"), F.col("wind_speed"))
    return (_by_case(weather.where(measured)).withColumn("_class", label).groupBy(*CASE)
            .agg(*[F.count_if(F.col("_class").eqNullSafe(F.lit(name))).alias(column)
                   for column, name in _CLASS_COUNTS.items()]))


_CLASS_COUNTS = {f"w_{i}": name for i, name in enumerate(WEATHER_CLASSES)}


def _weighted(joined: DataFrame, weights: list[str], keys: list[str]) -> DataFrame:
    """Sums weighted by the product of ``weights``, as decimals: a case delivered ten thousand
    times stands for more combined rows than a 64-bit integer counts."""
    w = F.lit(1).cast(EXACT)
    for name in weights:
        w = (w * F.col(name).cast("decimal(19,0)")).cast(EXACT)
    return joined.groupBy(*keys).agg(
        *[F.sum((F.col(f"f_{source}").cast("decimal(19,0)") * w).cast(EXACT)).cast(EXACT).alias(name)
          for name, source in zip(SUMMARY_MEASURES,
                                  ("dead_sum", "dead_n", "injured_sum", "injured_n", "casualty_sum", "rows"))])


def _report_row(report: str, density: Column, weather: Column, times: Column) -> Column:
    return F.struct(F.lit(report).alias("report"), density.cast("string").alias("density"),
                    weather.cast("string").alias("weather"), times.cast("decimal(19,0)").alias("_times"))


def report_summary(star: dict[str, DataFrame], location_table: str = "masked_location_dim",
                   selection: Selection | None = None,
                   reports: tuple[str, ...] = (DENSITY_REPORT, WEATHER_REPORT)) -> DataFrame:
    """Sums and counts over the combined rows of both reports, one row per report and distinct
    (year, season, county, raw urban flag, speed limit, band, weather class); NULL is a value
    of its own. With ``selection`` its filters are applied to each table before aggregating.

    The tables are joined once for both reports. Only the sums of cases alike in everything that
    either report asks for are then counted for each report."""
    sel_time = sel_loc = sel_road = F.lit(True)
    if selection is not None:
        sel_time = selection.time_filter(F.col("year"), F.col("season"))
        sel_loc = selection.location_filter(F.col("county"), F.col("urban"))
        sel_road = selection.road_filter(F.col("speed_limit"))

    road = star["road_dim"].where(sel_road)
    band = density_band(F.col("highway_cars_per_day"))
    if WEATHER_REPORT not in reports:
        road = road.where(F.col("highway_cars_per_day").isNotNull())
    if DENSITY_REPORT not in reports:
        band = F.lit(None).cast("string")
    joined = (_fact_per_id(star["accident_fact"])
              .join(_count_per(star["time_dim"].where(sel_time), [F.col("year"), F.col("season")], "t_n"), [*CASE])
              .join(_count_per(star[location_table].where(sel_loc), [F.col("county"), F.col("urban")], "l_n"), [*CASE])
              .join(_count_per(road.withColumn("density", band), [F.col("speed_limit"), F.col("density")], "r_n"), [*CASE]))
    alike, none = ["year", "season", "county", "urban", "speed_limit"], F.lit(None)
    rows, classes = [], []
    if DENSITY_REPORT in reports:
        rows.append(F.when(F.col("density").isNotNull(), _report_row(DENSITY_REPORT, F.col("density"), none, F.lit(1))))
    if WEATHER_REPORT in reports:
        joined = joined.join(_classes_per_id(star["weather_dim"]), [*CASE], "left" if rows else "inner")
        classes = list(_CLASS_COUNTS)
        rows += [F.when(F.col(column) > 0, _report_row(WEATHER_REPORT, none, F.lit(name), F.col(column)))
                 for column, name in _CLASS_COUNTS.items()]
    sums = _weighted(joined, ["t_n", "l_n", "r_n"], [*alike, "density", *classes])
    return (sums.select(*alike, *SUMMARY_MEASURES, F.inline(F.array_compact(F.array(*rows))))
            .groupBy(*SUMMARY_KEYS)
            .agg(*[F.sum((F.col(m) * F.col("_times")).cast(EXACT)).cast(EXACT).alias(m) for m in SUMMARY_MEASURES]))


def deaths_by_density_from(summary: DataFrame, selection: Selection | None = DEFAULT_SELECTION,
                           extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean deaths per combined row by traffic band and decoded urban label, rounded to 4
    places; ordered by band text, then label."""
    rows = summary.where(F.col("report") == DENSITY_REPORT)
    if selection is not None:
        rows = rows.where(selection.predicate(F.col("year"), F.col("season"), F.col("county"),
                                              F.col("urban"), F.col("speed_limit")))
    out = (rows.groupBy(*extra_keys, "density", urban_decode(F.col("urban")).alias("urban"))
           .agg(F.sum("dead_sum").alias("n"), F.sum("dead_n").alias("m"))
           .select(*extra_keys, "density", rounded_ratio(F.col("n"), F.col("m"), 4).alias("deaths"),
                   "urban"))
    return out.orderBy(*extra_keys, F.col("density").asc_nulls_last(), F.col("urban").asc_nulls_last())


def severity_by_weather_from(summary: DataFrame, selection: Selection | None = DEFAULT_SELECTION,
                             extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per weather class: mean injuries (unrounded), mean deaths (4 places) and casualties per
    combined row (2 places)."""
    rows = summary.where(F.col("report") == WEATHER_REPORT)
    if selection is not None:
        rows = rows.where(selection.predicate(F.col("year"), F.col("season"), F.col("county"),
                                              F.col("urban"), F.col("speed_limit")))
    agg = rows.groupBy(*extra_keys, "weather").agg(
        F.sum("injured_sum").alias("inj_s"), F.sum("injured_n").alias("inj_n"),
        F.sum("dead_sum").alias("dead_s"), F.sum("dead_n").alias("dead_n"),
        F.sum("casualty_sum").alias("cas_s"), F.sum("row_count").alias("rows"))
    return agg.select(
        *extra_keys, "weather",
        F.when(F.col("inj_n") > 0, F.col("inj_s").cast("double") / F.col("inj_n").cast("double"))
        .alias("injured"),
        rounded_ratio(F.col("dead_s"), F.col("dead_n"), 4).alias("deaths"),
        rounded_ratio(F.col("cas_s"), F.col("rows"), 2).alias("avg_severity"))


def deaths_by_density(star: dict[str, DataFrame], selection: Selection = DEFAULT_SELECTION,
                      location_table: str = "masked_location_dim") -> DataFrame:
    """Deaths-by-traffic-band report for one selection; filters run before the joins."""
    summary = report_summary(star, location_table, selection, (DENSITY_REPORT,))
    return deaths_by_density_from(summary, selection)


def severity_by_weather(star: dict[str, DataFrame], selection: Selection = DEFAULT_SELECTION,
                        location_table: str = "masked_location_dim") -> DataFrame:
    """Severity-by-weather report for one selection; filters run before the joins."""
    summary = report_summary(star, location_table, selection, (WEATHER_REPORT,))
    return severity_by_weather_from(summary, selection)


def year_options(time: DataFrame) -> DataFrame:
    """Distinct years offered for selection, ascending, NULL last (kept as one row)."""
    return time.select("year").distinct().orderBy(F.col("year").asc_nulls_last())


def county_options(location: DataFrame) -> DataFrame:
    """Distinct non-NULL counties as exact text, ascending by code point."""
    return (location.where(F.col("county").isNotNull()).select("county").distinct()
            .orderBy(F.col("county").asc()))


def selection_combos(selections: DataFrame) -> DataFrame:
    """Every (year, season, county, raw urban) combination a stored selection admits, one row
    each, with its id and speed range. Repeated list values count once and an empty list
    admits nothing, so the combinations join the summary by plain equality."""
    return (selections
            .select("selection_id", "speed_min", "speed_max",
                    F.explode(F.array_distinct("years")).alias("year"),
                    "seasons", "counties", "urban")
            .select("*", F.explode(F.array_distinct("seasons")).alias("season")).drop("seasons")
            .select("*", F.explode(F.array_distinct("counties")).alias("county")).drop("counties")
            .select("*", F.explode(F.array_distinct("urban")).alias("_urban")).drop("urban")
            .withColumnRenamed("_urban", "urban"))


def summary_per_selection(summary: DataFrame, selections: DataFrame, report: str) -> DataFrame:
    """Summary rows of ``report`` admitted by each stored selection, tagged with its id."""
    combos = selection_combos(selections).alias("c")
    rows = summary.where(F.col("report") == report).alias("s")
    cond = ((F.col("s.year") == F.col("c.year")) & (F.col("s.season") == F.col("c.season"))
            & (F.col("s.county") == F.col("c.county")) & (F.col("s.urban") == F.col("c.urban"))
            & F.col("s.speed_limit").between(F.col("c.speed_min"), F.col("c.speed_max")))
    return rows.join(combos, cond).select("c.selection_id", "s.*")


def deaths_by_density_per_selection(summary: DataFrame, selections: DataFrame) -> DataFrame:
    rows = summary_per_selection(summary, selections, DENSITY_REPORT)
    return deaths_by_density_from(rows, None, ("selection_id",))


def severity_by_weather_per_selection(summary: DataFrame, selections: DataFrame) -> DataFrame:
    rows = summary_per_selection(summary, selections, WEATHER_REPORT)
    return severity_by_weather_from(rows, None, ("selection_id",))
