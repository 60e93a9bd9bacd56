"""Load, build, publish and governance jobs against independent DuckDB SQL, plus the laws of
the published copy and the catalog snapshot."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadlens.jobs import common
from roadlens.jobs import warehouse as jobs
from roadlens.plans import  ingest, reports, star, summaries
from roadlens.plans import warehouse_sql as sql
from roadlens.plans.star import ACCIDENT_FACT_SQL
from roadlens.session import JVM_METHOD_LIMIT, METHOD_LIMIT_CONF, SPARK_METHOD_LIMIT

from .conftest import assert_same_rows, duck_for

CASES = [
    (jobs.ingest_weather, sql.INGEST_WEATHER_SQL),
    (jobs.ingest_density, sql.INGEST_DENSITY_SQL),
    (jobs.lake_row_counts, sql.LAKE_ROW_COUNTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_matches_sql_small(spark, small_dir, job, query):
    assert_same_rows(job(spark, small_dir), duck_for(small_dir).execute(query).df())


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_matches_sql_odd_rows(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir).execute(query).df())


def test_wide_accident_rows_run_in_methods_that_the_jvm_compiles(spark, small_dir):
    before = spark.conf.get(METHOD_LIMIT_CONF)
    try:
        for chosen, kept in ((SPARK_METHOD_LIMIT, JVM_METHOD_LIMIT), ("5000", "5000")):
            spark.conf.set(METHOD_LIMIT_CONF, chosen)
            common.accidents(spark, small_dir)
            assert spark.conf.get(METHOD_LIMIT_CONF) == kept
    finally:
        spark.conf.set(METHOD_LIMIT_CONF, before)


def test_catalog_snapshot_counts_and_marks_removed_tables(spark, small_dir):
    snap = jobs.catalog_snapshot(spark, small_dir)
    rows = {(r.table_name, r.column_name): r for r in snap.collect()}
    fact = rows[("star/accident_fact", "num_dead")]
    raw = duck_for(small_dir).execute(
        f"SELECT count(*), count(*) - count(num_dead) FROM ({ACCIDENT_FACT_SQL})").fetchone()
    assert (fact.row_count, fact.null_count) == raw
    assert rows[("star/road_dim", "highway_number")].data_type == "bigint"
    assert rows[("lake/weather", "hour")].data_type == "int"


def test_updated_summary_equals_a_full_one(spark, small_dir):
    updated = jobs.update_report_summary(spark, small_dir)
    rows = updated.drop("changed")
    full = reports.report_summary(common.star_models(spark, small_dir))
    assert rows.schema.names == full.schema.names and dict(rows.dtypes) == dict(full.dtypes)
    assert rows.exceptAll(full).isEmpty() and full.exceptAll(rows).isEmpty()
    assert {r.changed for r in updated.select("changed").distinct().collect()} == {True, False}


def test_summary_is_written_once_per_delivery(spark, small_dir, tmp_path):
    root = str(tmp_path)
    jobs._load_delivery(spark, small_dir, root, first=True)
    summaries.update_summary(spark, root)
    summaries.update_summary(spark, root)
    assert spark.read.parquet(f"{root}/summaries/completed").count() == 1


def test_much_repeated_case_is_summed_exactly(spark, small_dir, tmp_path):
    """One case delivered 10,000 times stands for 10,000 rows of every table that the reports join."""
    for name in ("weather_hours", "traffic_counts", "weather_stations", "report_selections"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    case = common.crashes(spark, small_dir).where("road_number IS NOT NULL AND x > 6000000 AND year(loaded_at) = 2011 AND num_dead IS NOT NULL").limit(1)
    case.select("*", F.explode(F.sequence(F.lit(1), F.lit(10_000))).alias("_n")).drop("_n").write.parquet(str(tmp_path / "crash_records.parquet"))
    counts = {r.table_name: r.row_count for r in jobs.end_to_end_refresh(spark, str(tmp_path)).collect()}
    assert counts["star/accident_fact"] == 10_000 and counts["report_summary"] > 0


def test_density_load_fails_without_a_required_column(spark, small_dir):
    from roadlens.plans import ingest
    from roadlens.sources.tables import read_table

    counts = read_table(spark, small_dir, "traffic_counts").drop("survey_year")
    with pytest.raises(ValueError, match="survey_year"):
        ingest.ingest_density(counts)


def test_weather_load_checks_column_types(spark, small_dir):
    from roadlens.plans import ingest
    from roadlens.sources.tables import read_table

    hours = read_table(spark, small_dir, "weather_hours").withColumn("hour", F.col("hour").cast("string"))
    with pytest.raises(ValueError, match="hour"):
        ingest.ingest_weather(hours)


def test_incremental_refresh_equals_one_load_and_reruns_alike(spark, small_dir):
    def rows() -> list:
        return sorted((tuple(r) for r in jobs.incremental_warehouse_refresh(spark, small_dir).collect()), key=str)

    first = rows()
    assert rows() == first
    crashes = common.crashes(spark, small_dir).unionByName(jobs.read_register_csv(spark, small_dir))
    whole = star.build_star(ingest.ingest_accidents(crashes, common.stations(spark, small_dir)),
                            common.weather(spark, small_dir), common.density(spark, small_dir))
    want = [(2, "density", r.density, r.urban, None, None, r.deaths, None) for r in reports.deaths_by_density(whole).collect()]
    want += [(2, "weather", None, None, r.weather, r.injured, r.deaths, r.avg_severity)
             for r in reports.severity_by_weather(whole).collect()]
    assert [r for r in first if r[0] == 2] == sorted(want, key=str)
    assert any(r[0] == 1 for r in first)


def test_refresh_loads_what_arrived_between_two_runs(spark, small_dir, tmp_path):
    """New part files are added, a file that changed in place replaces its earlier rows, and nothing
    counts twice: the second build always equals one load of everything."""
    for name in ("weather_hours", "traffic_counts", "weather_stations", "register_exports"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    crashes = pq.read_table(f"{small_dir}/crash_records.parquet")
    folder = tmp_path / "crash_records.parquet"
    folder.mkdir()

    def second_build() -> list:
        rows = jobs.incremental_warehouse_refresh(spark, str(tmp_path)).where("build = 2").drop("build", "report").collect()
        return sorted(map(str, rows))

    def one_load() -> list:
        rows = common.crashes(spark, str(tmp_path)).unionByName(jobs.read_register_csv(spark, small_dir))
        whole = star.build_star(ingest.ingest_accidents(rows, common.stations(spark, small_dir)),
                                common.weather(spark, small_dir), common.density(spark, small_dir))
        null = F.lit(None).cast("string")
        density = reports.deaths_by_density(whole).select("density", "urban", null.alias("weather"), null.cast("double").alias("injured"),
                                                          "deaths", null.cast("double").alias("avg_severity"))
        weather = reports.severity_by_weather(whole).select(null.alias("density"), null.alias("urban"), "weather", "injured", "deaths",
                                                            "avg_severity")
        return sorted(map(str, density.collect() + weather.collect()))

    seen = []
    half = len(crashes) // 2
    for rows, name in ((crashes[:half], "a.parquet"), (crashes[half:], "b.parquet"), (crashes[:half // 2], "a.parquet")):
        pq.write_table(rows, folder / name)
        seen.append(second_build())
        assert seen[-1] == one_load()
    assert second_build() == seen[-1] and len({str(s) for s in seen}) == 3
