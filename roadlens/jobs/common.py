"""Shared building blocks of the jobs: the lake plans and the star over one input folder.

Every job takes the session and the folder that holds the landed tables. Outputs go under
the session's shared output root (see ``roadlens.session``), in a folder keyed by the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans import ingest, star
from roadlens.session import job_dir, new_build_id
from roadlens.sources.tables import (CRASH_RECORDS, REPORT_SELECTIONS, TRAFFIC_COUNTS,
                                     WEATHER_HOURS, WEATHER_STATIONS, read_table, spread)


def crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, CRASH_RECORDS))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_STATIONS)


def weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_HOURS)


def traffic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAFFIC_COUNTS)


def selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPORT_SELECTIONS)


def accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched accident rows (the accident lake table), as a lazy plan."""
    return ingest.ingest_accidents(crashes(spark, data_dir), stations(spark, data_dir))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather lake rows, as a lazy plan."""
    return ingest.ingest_weather(weather_rows(spark, data_dir))


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road segment volume lake rows, as a lazy plan."""
    return ingest.ingest_density(traffic_rows(spark, data_dir))


def star_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven star models as lazy plans over the input folder."""
    return star.build_star(accidents(spark, data_dir), weather(spark, data_dir),
                           density(spark, data_dir))


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new build of the table at ``path`` and return the written build. Each
    build gets its own folder (``build=<id>``), so the previous build stays readable until the
    new one is complete, and nothing an earlier run wrote is removed."""
    folder = f"{path}/build={new_build_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def table_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of the builds of a single-table job output."""
    return job_dir(spark, data_dir, "tables", name)
