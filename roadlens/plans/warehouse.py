"""Lake, warehouse and published-copy writers.

Layout under a root folder (any shared file system or object store path):

* ``lake/<load_id>/accidents``, ``.../weather`` (partitioned by year) and ``.../density``: the
  three ingest outputs of one full load; a new load never touches an earlier one.
* ``warehouse/builds/<build_id>/<table>``: the seven star models of one build, plus the
  ``report_summary`` computed from them. A build never overwrites another, so readers keep
  seeing the previous build while a new one is written.
* ``warehouse/completed``: one appended row per finished build. The current build is the
  greatest completed id; a build that failed half-way is never listed.
* ``published/<build_id>/<table>``: the six-table masked copy (``location_dim`` holds the
  redacted rows; nothing else of the location is written).
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.plans import reports, star

PUBLISHED_TABLES = ("accident_fact", "time_dim", "location_dim", "weather_dim", "road_dim",
                    "parties_dim")

# Published table name -> the star model whose rows it holds.
PUBLISHED_SOURCE = {name: name for name in PUBLISHED_TABLES} | {"location_dim": "masked_location_dim"}


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Write ``df`` to a new folder ``path``; an existing folder is never replaced."""
    writer = df.write.mode("errorifexists")
    cols = tuple(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def write_all(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> None:
    """Write independent tables (path -> (DataFrame, partition columns)) as concurrent Spark
    jobs, so small tables fill the cluster together; any failure is raised after all finish."""
    if not tables:
        return
    with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
        futures = [pool.submit(write_parquet, df, path, cols) for path, (df, cols) in tables.items()]
    for future in futures:
        future.result()


def read_parquet(spark: SparkSession, path: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read a written table, restoring the column order (partition columns come back last)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """(table_name, row_count) of written tables, as one lazy union of counts."""
    parts = [spark.read.parquet(path).select(F.lit(name).alias("table_name"),
                                             F.count(F.lit(1)).alias("row_count"))
             for name, path in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lake_paths(root: str, load_id: str) -> dict[str, str]:
    return {name: f"{root}/lake/{load_id}/{name}" for name in ("accidents", "weather", "density")}


def write_lake(root: str, load_id: str, accidents: DataFrame, weather: DataFrame,
               density: DataFrame) -> dict[str, str]:
    """Write the three lake tables of one full load; returns their paths by lake name."""
    paths = lake_paths(root, load_id)
    write_all({paths["accidents"]: (accidents, ()), paths["weather"]: (weather, ("year",)),
               paths["density"]: (density, ())})
    return paths


def read_lake(spark: SparkSession, root: str, load_id: str) -> dict[str, DataFrame]:
    from roadlens.plans.ingest import DENSITY_LAKE_COLUMNS, WEATHER_LAKE_COLUMNS

    paths = lake_paths(root, load_id)
    return {
        "accidents": spark.read.parquet(paths["accidents"]),
        "weather": read_parquet(spark, paths["weather"], WEATHER_LAKE_COLUMNS),
        "density": read_parquet(spark, paths["density"], DENSITY_LAKE_COLUMNS),
    }


def build_warehouse(spark: SparkSession, root: str, load_id: str, build_id: str) -> dict[str, str]:
    """Build the seven models from one lake load under a fresh build folder. Returns the table
    paths; the caller marks the build complete once everything it needs is written."""
    return build_from(spark, read_lake(spark, root, load_id), root, build_id)


def build_from(spark: SparkSession, lake: dict[str, DataFrame], root: str, build_id: str) -> dict[str, str]:
    """Build the seven models from the given lake tables under a fresh build folder."""
    models = star.build_star(lake["accidents"], lake["weather"], lake["density"])
    build_root = f"{root}/warehouse/builds/{build_id}"
    paths = {name: f"{build_root}/{name}" for name in star.STAR_TABLES}
    write_all({paths[name]: (models[name], ()) for name in star.STAR_TABLES})
    return paths


def mark_complete(spark: SparkSession, root: str, build_id: str) -> None:
    (spark.createDataFrame([(build_id,)], "build_id string")
     .write.mode("append").parquet(f"{root}/warehouse/completed"))


def current_build(spark: SparkSession, root: str) -> str | None:
    """The id of the latest completed build (a one-row aggregate read by the driver)."""
    row = spark.read.parquet(f"{root}/warehouse/completed").agg(F.max("build_id")).first()
    return row[0] if row else None


def current_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star tables of the latest completed build."""
    build_id = current_build(spark, root)
    if build_id is None:
        raise RuntimeError(f"no completed build under {root}")
    return read_star(spark, {name: f"{root}/warehouse/builds/{build_id}/{name}" for name in star.STAR_TABLES})


def read_star(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def publish_masked(spark: SparkSession, star_paths: dict[str, str], publish_root: str) -> dict[str, str]:
    """Write the six published tables; ``location_dim`` gets the redacted rows. Raw addresses
    and coordinates are never read into this copy."""
    paths = {name: f"{publish_root}/{name}" for name in PUBLISHED_TABLES}
    write_all({paths[name]: (spark.read.parquet(star_paths[PUBLISHED_SOURCE[name]]), ())
               for name in PUBLISHED_TABLES})
    return paths


def published_star(spark: SparkSession, published: dict[str, str]) -> dict[str, DataFrame]:
    """The published copy under the model names the reports use."""
    tables = read_star(spark, published)
    tables["masked_location_dim"] = tables["location_dim"]
    return tables


def write_report_summary(spark: SparkSession, star_paths: dict[str, str], path: str) -> str:
    """Write the report summary of a build next to it. Its sums stay decimals: a case delivered ten
    thousand times stands for more combined rows than a 64-bit integer counts."""
    write_parquet(reports.report_summary(read_star(spark, star_paths)), path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written in the same run, on any file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
