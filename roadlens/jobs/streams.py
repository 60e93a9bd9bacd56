"""Incremental and streaming jobs over a delivery folder.

The folder is read as a stream of delivery files (here the feed's Parquet file in the input
folder); progress is kept in a checkpoint under the output root, so a rerun processes only new
deliveries and a stopped run resumes without loss or repetition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans import ingest, warehouse
from roadlens.session import job_dir
from roadlens.sources.tables import (CRASH_RECORDS, TRAFFIC_COUNTS, WEATHER_HOURS, read_table, table_path)
from roadlens.streaming import daily, incremental, upsert

STATION_HOUR = ["station", "year", "month", "day", "hour"]

# Version of the stored stream state. A change to a stateful operator or to the layout of its
# output gets a new number, and with it new folders: a checkpoint is only ever resumed by the
# operator that wrote it.
STATE_LAYOUT = "layout-5"


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return incremental.delivery_stream(spark, table_path(data_dir, name), read_table(spark, data_dir, name).schema)


def incremental_ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly delivered station-hour rows to the weather lake, each row exactly once."""
    root = job_dir(spark, data_dir, "incremental", "weather", STATE_LAYOUT)
    schema = read_table(spark, data_dir, WEATHER_HOURS).schema
    incremental.ingest_new_files(spark, table_path(data_dir, WEATHER_HOURS), schema,
                                 ingest.ingest_weather, f"{root}/lake", f"{root}/checkpoint",
                                 partition_by=("year",))
    return warehouse.read_parquet(spark, f"{root}/lake", ingest.WEATHER_LAKE_COLUMNS)


def incremental_ingest_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly delivered survey rows to the density lake, each row exactly once."""
    root = job_dir(spark, data_dir, "incremental", "density", STATE_LAYOUT)
    schema = read_table(spark, data_dir, TRAFFIC_COUNTS).schema
    incremental.ingest_new_files(spark, table_path(data_dir, TRAFFIC_COUNTS), schema,
                                 ingest.ingest_density, f"{root}/lake", f"{root}/checkpoint")
    return warehouse.read_parquet(spark, f"{root}/lake", ingest.DENSITY_LAKE_COLUMNS)


UPSERT_WEATHER_COLUMNS = ingest.WEATHER_LAKE_COLUMNS + ("loaded_at",)


def upsert_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge weather deliveries into one current row per station-hour."""
    root = job_dir(spark, data_dir, "upsert", "weather_hours", STATE_LAYOUT)
    stream = ingest.ingest_weather_versions(_feed(spark, data_dir, WEATHER_HOURS))
    upsert.upsert_stream(stream, f"{root}/table", f"{root}/checkpoint", STATION_HOUR,
                         "loaded_at", "year")
    current = upsert.read_current(spark, f"{root}/table", STATION_HOUR, "year", UPSERT_WEATHER_COLUMNS)
    if current is None:
        if not read_table(spark, data_dir, WEATHER_HOURS).isEmpty():
            raise RuntimeError(f"weather_hours has rows, but the stream wrote none to {root}")
        return spark.createDataFrame([], stream.schema).select(*UPSERT_WEATHER_COLUMNS)
    return current


def daily_accidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily accident, death and injury counts per county that later versions correct."""
    root = job_dir(spark, data_dir, "stream", "daily_accidents", STATE_LAYOUT)
    daily.run_daily_counts(_feed(spark, data_dir, CRASH_RECORDS), f"{root}/daily",
                           f"{root}/checkpoint")
    counts = daily.current_daily_counts(spark, f"{root}/daily")
    if counts is None:
        if not read_table(spark, data_dir, CRASH_RECORDS).isEmpty():
            raise RuntimeError(f"crash_records has rows, but the stream wrote none to {root}")
        return spark.createDataFrame([], daily.DAILY_SCHEMA)
    return counts
