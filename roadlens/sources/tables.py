"""Reading the landed input tables and checking their columns.

Each feed is one Parquet table per name inside a folder (``<folder>/<name>.parquet``); the
folder is always an argument. Schemas are checked by name and type before any work starts, so
a feed whose layout drifted fails loudly instead of producing silent NULLs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CRASH_RECORDS = "crash_records"
WEATHER_HOURS = "weather_hours"
TRAFFIC_COUNTS = "traffic_counts"
WEATHER_STATIONS = "weather_stations"
REPORT_SELECTIONS = "report_selections"
REGISTER_EXPORTS = "register_exports"

# Names the file that a row came from, in tables that keep track of it.
DELIVERED_FILE = "delivered_file"

# Columns of the weather workbook rows after their headers were mapped, with their types.
WEATHER_HOURS_COLUMNS = {
    "source_file": T.StringType(),
    "year": T.IntegerType(),
    "month": T.IntegerType(),
    "day": T.IntegerType(),
    "hour": T.DoubleType(),
    "air_temperature": T.DoubleType(),
    "hourly_min_air_temperature": T.DoubleType(),
    "hourly_max_air_temperature": T.DoubleType(),
    "ten_min_average_wind_speed": T.DoubleType(),
    "hourly_maximum_wind_speed": T.DoubleType(),
    "hourly_precipitation_total": T.DoubleType(),
    "air_pressure_at_station_height": T.DoubleType(),
    "relative_humidity": T.DoubleType(),
    "loaded_at": T.TimestampNTZType(),
}

# The eight hourly measures, in workbook order.
WEATHER_MEASURES = (
    "air_temperature",
    "hourly_min_air_temperature",
    "hourly_max_air_temperature",
    "ten_min_average_wind_speed",
    "hourly_maximum_wind_speed",
    "hourly_precipitation_total",
    "air_pressure_at_station_height",
    "relative_humidity",
)

# The five survey columns the road join needs, with their types.
DENSITY_COLUMNS = {
    "road_number": T.LongType(),
    "start": T.LongType(),
    "end": T.LongType(),
    "AADT_vehicles_per_day": T.IntegerType(),
    "survey_year": T.IntegerType(),
}

STATION_COLUMNS = {
    "ordinal": T.LongType(),
    "station": T.StringType(),
    "lat": T.DoubleType(),
    "lon": T.DoubleType(),
}


SPREAD_BYTES = 1 << 30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def with_file(table: DataFrame) -> DataFrame:
    """A table just read from storage, with the file of each row."""
    return table.withColumn(DELIVERED_FILE, F.col("_metadata.file_path"))


def file_column(df: DataFrame) -> tuple[str, ...]:
    """``delivered_file``, if ``df`` keeps track of it."""
    return (DELIVERED_FILE,) if DELIVERED_FILE in df.columns else ()


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet. A table that
    is there but can't be read is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def spread(df: DataFrame) -> DataFrame:
    """Spread a small table that arrives in fewer scan partitions than the cluster has cores (a
    single row group cannot be split) over all cores before CPU-heavy work. Tables above
    SPREAD_BYTES are never reshuffled: they scan in partitions enough."""
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        if size > SPREAD_BYTES:
            return df
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except (PySparkNotImplementedError, AttributeError):
        # Sessions without a JVM context (Spark Connect) leave partitioning to Spark.
        return df
    return df if partitions >= cores else df.repartition(cores)


def _same_type(actual: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.TimestampNTZType):
        return isinstance(actual, (T.TimestampNTZType, T.TimestampType))
    return actual == wanted


def check_columns(df: DataFrame, wanted: dict[str, T.DataType], feed: str) -> DataFrame:
    """Fail when a wanted column is missing or has another type; return ``df`` unchanged."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in wanted if c not in fields]
    if missing:
        raise ValueError(f"{feed}: missing required columns {missing}")
    wrong = [f"{c}: {fields[c].simpleString()} (wanted {t.simpleString()})"
             for c, t in wanted.items() if not _same_type(fields[c], t)]
    if wrong:
        raise ValueError(f"{feed}: columns of unexpected type: {wrong}")
    return df
