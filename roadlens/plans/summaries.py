"""A stored report summary that follows the lake by what each delivery changed.

Both reports add up what single cases contribute, so a delivery changes the summary only through the
cases it touches: delivered ones, ones whose station-hour got new rows, and ones on newly surveyed road
stretches. Their former contributions are taken out of the stored summary and their present ones put in.

Every state of the summary is a folder of its own, recorded when complete together with the loads that
it covers. So readers keep the previous one until then, and a delivery is never applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.intervals import interval_join
from roadlens.plans import deliveries, star
from roadlens.plans.reports import EXACT, SUMMARY_KEYS, SUMMARY_MEASURES, report_summary
from roadlens.session import new_build_id
from roadlens.sources.tables import read_if_present


def changed_cases(before: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """case_id of every case whose contribution the ``new`` lake rows may change."""
    parts = [new["accidents"].select("case_id")] if "accidents" in new else []
    if "weather" in new:
        hour = ["nearest_station", "year", "month", "day", "hour"]
        hours = new["weather"].withColumnRenamed("station", "nearest_station").select(*hour).distinct()
        parts.append(before["accidents"].join(hours, hour, "left_semi").select("case_id"))
    if "density" in new:
        stretches = new["density"].select(F.col("road_number").alias("_seg_road"), F.col("start").alias("_seg_start"),
                                          F.col("end").alias("_seg_end")).distinct()
        places = before["accidents"].select("case_id", "road_number", "road_kilometer").distinct()
        parts.append(interval_join(places, stretches, "road_number", F.col("road_kilometer") * F.lit(1000), "inner").select("case_id"))
    cases = parts[0]
    for part in parts[1:]:
        cases = cases.unionAll(part)
    return cases.distinct()


def _summary(lake: dict[str, DataFrame], cases: DataFrame | None = None) -> DataFrame:
    """What all accidents of the lake, or those of the given cases, contribute to the reports."""
    accidents = lake["accidents"] if cases is None else lake["accidents"].join(cases, "case_id", "left_semi")
    return report_summary(star.build_star(accidents, lake["weather"], lake["density"]))


def _combined(parts: list[tuple[int, DataFrame]]) -> DataFrame:
    """The signed sum of summaries; rows that nothing contributes to any more are gone."""
    signed = [part.select(*SUMMARY_KEYS, *[(F.col(m) * sign).cast(EXACT).alias(m) for m in SUMMARY_MEASURES]) for sign, part in parts]
    rows = signed[0]
    for part in signed[1:]:
        rows = rows.unionByName(part)
    return (rows.groupBy(*SUMMARY_KEYS).agg(*[F.sum(m).cast(EXACT).alias(m) for m in SUMMARY_MEASURES])
            .where(F.col("row_count") != 0))


def update_summary(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored summary up to the lake under ``root`` and return it.

    Without new loads nothing is written. The first summary, and one after a delivered file changed in
    place, is made from the whole lake."""
    records = read_if_present(spark, f"{root}/summaries/completed")
    last = None if records is None else records.orderBy(F.desc("summary")).first()
    loads = deliveries.load_ids(spark, root)
    if last and set(last["loads"]) == set(loads):
        return spark.read.parquet(f"{root}/summaries/{last['summary']}")
    lake = deliveries.read_lake(spark, root)
    if last is None or deliveries.has_replaced_files(spark, root):
        summary = _summary(lake)
    else:
        before = deliveries.read_lake(spark, root, loads=last["loads"])
        cases = changed_cases(before, deliveries.read_lake(spark, root, loads=[x for x in loads if x not in last["loads"]]))
        summary = _combined([(1, spark.read.parquet(f"{root}/summaries/{last['summary']}")), (-1, _summary(before, cases)),
                             (1, _summary(lake, cases))])
    name = new_build_id()
    summary.write.mode("errorifexists").parquet(f"{root}/summaries/{name}")
    (spark.createDataFrame([(name, loads)], "summary string, loads array<string>").coalesce(1)
     .write.mode("append").parquet(f"{root}/summaries/completed"))
    return spark.read.parquet(f"{root}/summaries/{name}")


def mark_changed(summary: DataFrame, earlier: DataFrame) -> DataFrame:
    """``summary`` with ``changed``: whether a row is new, or differs in a measure, since ``earlier``."""
    then, same = earlier.toDF(*[f"_{c}" for c in earlier.columns]), F.lit(True)
    for key in SUMMARY_KEYS:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    equal = F.lit(True)
    for measure in SUMMARY_MEASURES:
        equal = equal & F.col(measure).eqNullSafe(F.col(f"_{measure}"))
    return summary.join(then, same, "left").select(*summary.columns, (~equal).alias("changed"))
