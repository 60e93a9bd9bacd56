"""Traffic-survey segment analytics: coverage, volumes, changes, overlaps and accident rates.

Segment work is grouped by (road, survey year). Pairwise checks never compare all segments of
a road: overlaps are found by a binned equi-join, and continuous stretches by a two-level scan
over fixed-width chunks of the road (running maximum of ends, running count of openings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadlens.operators.intervals import DEFAULT_BIN_M, point_bin, segment_bins

SEGMENT_KEY = ("road_number", "start", "end", "AADT_vehicles_per_day", "survey_year")


def clean_segments(density: DataFrame) -> DataFrame:
    """Distinct survey rows with start <= end (exact repeats count once)."""
    return density.select(*SEGMENT_KEY).distinct().where(F.col("start") <= F.col("end"))


def aadt_by_road_year(density: DataFrame) -> DataFrame:
    """Length-weighted average daily traffic per road and survey year."""
    segs = clean_segments(density).where(F.col("AADT_vehicles_per_day").isNotNull()
                                         & (F.col("start") < F.col("end")))
    length = F.col("end") - F.col("start")
    return (segs.groupBy("road_number", "survey_year")
            .agg(F.count(F.lit(1)).alias("segments"),
                 F.sum(length).cast("long").alias("covered_m"),
                 F.sum(F.col("AADT_vehicles_per_day").cast("double") * length).alias("_w"))
            .withColumn("weighted_aadt", F.col("_w") / F.col("covered_m"))
            .drop("_w"))


def density_survey_changes(per_year: DataFrame) -> DataFrame:
    """Change between consecutive surveyed years of each road (from ``aadt_by_road_year``)."""
    w = Window.partitionBy("road_number").orderBy("survey_year")
    return (per_year.select("road_number", "survey_year", F.col("weighted_aadt").alias("aadt"),
                            F.lag("survey_year").over(w).alias("previous_year"),
                            F.lag("weighted_aadt").over(w).alias("previous_aadt"))
            .where(F.col("previous_year").isNotNull())
            .select("road_number", "previous_year", "survey_year", "previous_aadt", "aadt",
                    (F.lit(100.0) * (F.col("aadt") - F.col("previous_aadt"))
                     / F.col("previous_aadt")).alias("change_pct")))


def density_overlap_check(density: DataFrame, bin_m: int = DEFAULT_BIN_M) -> DataFrame:
    """Pairs of distinct segments of one road and year whose ranges overlap by more than a
    shared boundary. Both sides are expanded to the bins they touch and joined on
    (road, year, bin); a pair is kept only in the bin where the later start falls, so each
    pair appears once without a global deduplication."""
    segs = clean_segments(density)
    binned = segment_bins(segs, segs.select("road_number", point_bin(F.col("start"), bin_m)), bin_m=bin_m)
    a = binned.select(
        "road_number", "survey_year", "_bin", F.col("start").alias("start_a"),
        F.col("end").alias("end_a"), F.col("AADT_vehicles_per_day").alias("aadt_a"))
    b = binned.select(
        "road_number", "survey_year", "_bin", F.col("start").alias("start_b"),
        F.col("end").alias("end_b"), F.col("AADT_vehicles_per_day").alias("aadt_b"))
    # a is the member with the smaller (start, end, AADT), NULL AADT smallest.
    a_first = F.struct("start_a", "end_a", "aadt_a") < F.struct(
        F.col("start_b").alias("start_a"), F.col("end_b").alias("end_a"), F.col("aadt_b").alias("aadt_a"))
    pairs = (a.join(b, ["road_number", "survey_year", "_bin"])
             .where((F.col("start_a") < F.col("end_b")) & (F.col("start_b") < F.col("end_a")) & a_first)
             .where(F.col("_bin") == point_bin(F.greatest("start_a", "start_b"), bin_m)))
    return pairs.select("road_number", "survey_year", "start_a", "end_a", "aadt_a", "start_b",
                        "end_b", "aadt_b",
                        (F.least("end_a", "end_b") - F.greatest("start_a", "start_b"))
                        .alias("overlap_m"))


def segment_chain_components(density: DataFrame, chunk_m: int = DEFAULT_BIN_M) -> DataFrame:
    """Continuous surveyed stretches per road and year: segments whose closed ranges touch or
    overlap are merged; each stretch reports its least start, greatest end and the number of
    distinct (start, end) ranges in it.

    Ordered by start, a range opens a new stretch when it starts beyond every earlier end, and
    its stretch number is the running count of such openings. Both running values are computed
    as a two-level scan so that no task sorts a whole road and year: ranges are grouped in
    fixed-width chunks of the road by their start; within a chunk a window supplies the running
    value, and a window over the per-chunk aggregates (one row per chunk) supplies what all
    earlier chunks contribute."""
    key = ["road_number", "survey_year"]
    ranges = (clean_segments(density).select(*key, "start", "end").distinct()
              .withColumn("_chunk", F.floor(F.col("start") / F.lit(chunk_m))))
    within = Window.partitionBy(*key, "_chunk").orderBy("start", "end")
    earlier_rows = within.rowsBetween(Window.unboundedPreceding, -1)
    by_chunk = Window.partitionBy(*key).orderBy("_chunk")
    earlier_chunks = by_chunk.rowsBetween(Window.unboundedPreceding, -1)

    chunk_reach = (ranges.groupBy(*key, "_chunk").agg(F.max("end").alias("_chunk_end"))
                   .withColumn("_reach_before", F.max("_chunk_end").over(earlier_chunks))
                   .drop("_chunk_end"))
    reach = F.greatest(F.max("end").over(earlier_rows), F.col("_reach_before"))
    marked = (ranges.join(chunk_reach, [*key, "_chunk"])
              .withColumn("_reach", reach)
              .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("start") > F.col("_reach")), 1)
                          .otherwise(0)))
    chunk_opens = (marked.groupBy(*key, "_chunk").agg(F.sum("_new").alias("_opens"))
                   .withColumn("_opened_before",
                               F.coalesce(F.sum("_opens").over(earlier_chunks), F.lit(0)))
                   .drop("_opens"))
    numbered = (marked.join(chunk_opens, [*key, "_chunk"])
                .withColumn("_stretch", F.col("_opened_before") + F.sum("_new").over(
                    within.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy(*key, "_stretch")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.count(F.lit(1)).alias("segments"))
            .drop("_stretch"))


def road_segment_accident_rates(current: DataFrame, density: DataFrame,
                                bin_m: int = DEFAULT_BIN_M) -> DataFrame:
    """Accidents per million vehicle-kilometres of each segment, counting the current accidents
    of its survey year whose whole-metre position lies in the closed range. Accidents are first
    counted per (road, year, metre), so a busy spot is one row in the join."""
    segs = clean_segments(density).where(F.col("AADT_vehicles_per_day").isNotNull())
    spots = (current.select("road_number", "year",
                            F.round(F.col("road_kilometer") * F.lit(1000)).cast("long").alias("metre"))
             .where(F.col("road_number").isNotNull() & F.col("year").isNotNull()
                    & F.col("metre").isNotNull())
             .groupBy("road_number", "year", "metre").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("_bin", point_bin(F.col("metre"), bin_m)))
    binned = segment_bins(segs, spots.select("road_number", "_bin"), bin_m=bin_m)
    cond = ((binned["road_number"] == spots["road_number"]) & (binned["_bin"] == spots["_bin"])
            & (binned["survey_year"] == spots["year"])
            & spots["metre"].between(binned["start"], binned["end"]))
    counts = (binned.join(spots, cond)
              .groupBy(binned["road_number"], binned["start"], binned["end"], binned["survey_year"],
                       binned["AADT_vehicles_per_day"])
              .agg(F.sum("n").alias("accidents")))
    vehicle_km = (F.col("aadt").cast("double") * F.lit(365.0) * (F.col("end") - F.col("start"))
                  / F.lit(1000.0))
    return (segs.join(counts, list(SEGMENT_KEY), "left")
            .select("road_number", "start", "end", "survey_year",
                    F.col("AADT_vehicles_per_day").alias("aadt"),
                    F.coalesce("accidents", F.lit(0)).cast("long").alias("accidents"))
            .withColumn("vehicle_km", vehicle_km)
            .withColumn("rate", F.when(F.col("vehicle_km") != 0,
                                       F.col("accidents") * F.lit(1_000_000.0) / F.col("vehicle_km"))))


def top_dangerous_segments(rates: DataFrame, top: int = 10, min_accidents: int = 3) -> DataFrame:
    """The ``top`` segments by accident rate in each survey year (a top-k report; Spark applies
    the limit per partition before the shuffle)."""
    w = Window.partitionBy("survey_year").orderBy(
        F.col("rate").desc(), F.col("accidents").desc(), "road_number", "start", "end", "aadt")
    return (rates.where((F.col("accidents") >= min_accidents) & F.col("rate").isNotNull())
            .withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= top)
            .select("survey_year", "position", "road_number", "start", "end", "aadt", "accidents",
                    "rate"))
