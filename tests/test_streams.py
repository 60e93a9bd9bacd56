"""Incremental and streaming jobs: final state against batch SQL, and stop/restart safety on
deliveries split into several files."""

from __future__ import annotations

import glob
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadlens.jobs import streams as jobs
from roadlens.streaming import sql, upsert

from .conftest import assert_same_rows, duck_for, rows_of

CASES = [
    (jobs.incremental_ingest_weather, sql.INCREMENTAL_INGEST_WEATHER_SQL),
    (jobs.incremental_ingest_density, sql.INCREMENTAL_INGEST_DENSITY_SQL),
    (jobs.upsert_weather_hours, sql.UPSERT_WEATHER_HOURS_SQL),
    (jobs.daily_accidents_stream, sql.DAILY_ACCIDENTS_STREAM_SQL),
]
KEY_AND_VERSION = ["station", "year", "month", "day", "hour", "loaded_at"]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_final_state_matches_batch(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir).execute(query).df())


def assert_current_rows(merged, con) -> None:
    """One row per station-hour with its latest delivery time, and every row one of the
    deliveries of that time (which of several differing ones is left open)."""
    assert_same_rows(merged.select(*KEY_AND_VERSION),
                     con.execute(f"SELECT {', '.join(KEY_AND_VERSION)} FROM ({sql.UPSERT_WEATHER_HOURS_SQL})").df())
    versions = con.execute(sql.UPSERT_WEATHER_HOURS_SQL.split("QUALIFY")[0]).df()
    delivered = set(rows_of(versions, list(versions.columns)))
    got = rows_of(merged.toPandas(), merged.columns)
    assert all(r in delivered for r in got)


def test_upsert_keeps_latest_delivery(spark, odd_dir):
    assert_current_rows(jobs.upsert_weather_hours(spark, odd_dir), duck_for(odd_dir))


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_rerun_adds_nothing(spark, small_dir, job, query):
    first = job(spark, small_dir).count()
    assert job(spark, small_dir).count() == first


def _deliveries(spark, folder: str, name: str, parts: int) -> tuple[str, list]:
    """Split one table into ``parts`` delivery files by load time, oldest first."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at")))
    return name, [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]


def _land(files: list, landing: str, name: str, upto: int) -> None:
    for i in range(upto):
        files[i].coalesce(1).write.mode("ignore").parquet(f"{landing}/stage-{i:03d}")
        for f in glob.glob(f"{landing}/stage-{i:03d}/part-*.parquet"):
            shutil.copy(f, f"{landing}/{name}-{i:03d}.parquet")


def test_upserts_write_what_they_change(spark, monkeypatch):
    monkeypatch.setattr(upsert, "MOST_CHANGES", 3)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rng, want, written = random.Random(2), {}, []

    def merge(rows: list, batch: int) -> None:
        df = spark.createDataFrame(rows, "part int, id int, at int, value string")
        upsert.merge_into(df, batch, table, ["part", "id"], "at", "part")
        written.append(spark.read.parquet(f"{table}/data/version={batch}").count() if rows else 0)

    def current() -> dict:
        rows = upsert.read_current(spark, table, ["part", "id"], "part", ["id", "value", "part", "at"]).collect()
        assert len(rows) == len({(r.part, r.id) for r in rows})
        return {(r.part, r.id): (r.at, r.value) for r in rows}

    for batch in range(7):
        rows = [(p, i, 0, "first") for p in (1, 2, None) for i in range(50)] if batch == 0 else [
            (rng.choice([1, 1, None]), rng.randrange(60), rng.randrange(9), f"{batch}") for _ in range(4)] + [(1, 0, batch, "newer"), (2, 0, 0, "late")]
        for p, i, at, value in sorted(rows, key=lambda r: r[2:]):
            if (p, i) not in want or want[p, i][0] < at or (want[p, i][0] == at and want[p, i][1] == f"{batch}"):
                want[p, i] = at, value
        merge(rows, batch)
        assert current() == want
    # Only the batch that found three versions of a partition wrote it whole.
    assert written[0] == 150 and all(n <= 5 for n in written[1:3]) and written[3] > 50 and written[4] <= 5
    # A batch that runs again after a failure changes nothing.
    merge(rows, 6)
    assert current() == want


def test_tables_of_several_part_files(spark, small_dir):
    """The same rows come out whether a table is one file or a folder of part files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("weather_hours", "traffic_counts", "crash_records"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.incremental_ingest_weather, jobs.incremental_ingest_density, jobs.daily_accidents_stream):
        one, many = job(spark, small_dir), job(spark, folder)
        assert one.count() > 0
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    assert jobs.upsert_weather_hours(spark, folder).count() == jobs.upsert_weather_hours(spark, small_dir).count()
