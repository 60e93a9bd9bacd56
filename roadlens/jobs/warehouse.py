"""Load, build, publish and govern: jobs that write the lake, the warehouse and its copies.

All outputs of one input folder live under one folder of the output root; every build gets a fresh
folder, so a failed step leaves earlier outputs readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.jobs import common
from roadlens.jobs.analytics import current_accidents
from roadlens.plans import deliveries, governance, ingest, privacy, quality, reports, star, summaries, warehouse
from roadlens.session import job_dir, new_build_id
from roadlens.sources import register
from roadlens.sources.tables import (CRASH_RECORDS, DELIVERED_FILE, REGISTER_EXPORTS, TRAFFIC_COUNTS, WEATHER_HOURS,
                                     read_table, spread, table_path, with_file)


def _root(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, data_dir, "warehouse")


def _load(spark: SparkSession, data_dir: str) -> tuple[str, dict[str, str]]:
    load_id = new_build_id()
    paths = warehouse.write_lake(_root(spark, data_dir), load_id, common.accidents(spark, data_dir),
                                 common.weather(spark, data_dir), common.density(spark, data_dir))
    return load_id, paths


def _lake_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of a new full load of one lake table (the newest load is the current one)."""
    return warehouse.lake_paths(_root(spark, data_dir), new_build_id())[name]


def ingest_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load enriched accident rows as a new full load of the accident lake table."""
    path = _lake_table(spark, data_dir, "accidents")
    warehouse.write_parquet(common.accidents(spark, data_dir), path)
    return spark.read.parquet(path)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly weather rows as a new full load of the weather lake table, by year."""
    path = _lake_table(spark, data_dir, "weather")
    warehouse.write_parquet(common.weather(spark, data_dir), path, ("year",))
    return warehouse.read_parquet(spark, path, ingest.WEATHER_LAKE_COLUMNS)


def ingest_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the road segment volume rows as a new full load of the density lake table."""
    path = _lake_table(spark, data_dir, "density")
    warehouse.write_parquet(common.density(spark, data_dir), path)
    return warehouse.read_parquet(spark, path, ingest.DENSITY_LAKE_COLUMNS)


def lake_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each lake table next to the rows of its input, for load reconciliation."""
    pairs = [("accidents", common.accidents(spark, data_dir), common.crashes(spark, data_dir)),
             ("weather", common.weather(spark, data_dir), common.weather_rows(spark, data_dir)),
             ("density", common.density(spark, data_dir), common.traffic_rows(spark, data_dir))]
    parts = [lake.agg(F.count(F.lit(1)).alias("row_count"))
             .withColumn("input_rows", raw.select(F.count(F.lit(1))).scalar())
             .select(F.lit(name).alias("lake"), "row_count", "input_rows")
             for name, lake, raw in pairs]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _build(spark: SparkSession, data_dir: str) -> tuple[str, str, dict[str, str]]:
    root = _root(spark, data_dir)
    load_id, _ = _load(spark, data_dir)
    build_id = new_build_id()
    paths = warehouse.build_warehouse(spark, root, load_id, build_id)
    warehouse.mark_complete(spark, root, build_id)
    return root, build_id, paths


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake and build the seven star tables under a fresh warehouse root."""
    _, _, paths = _build(spark, data_dir)
    return warehouse.row_counts(spark, paths)


def _publish(spark: SparkSession, root: str, build_id: str, paths: dict[str, str]) -> dict[str, str]:
    return warehouse.publish_masked(spark, paths, f"{root}/published/{build_id}")


def publish_masked_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, then publish the six-table masked copy under its own root."""
    root, build_id, paths = _build(spark, data_dir)
    return warehouse.row_counts(spark, _publish(spark, root, build_id, paths))


def masked_copy_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the masked copy, then measure how many of its cases can be singled out."""
    root, build_id, paths = _build(spark, data_dir)
    return privacy.masked_copy_uniqueness(warehouse.read_star(spark, _publish(spark, root, build_id, paths)))


def publish_k_anonymous_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accidents under a root of their own, no more finely described than five of them share."""
    current = current_accidents(spark, data_dir, "county", "commune", "village", "year", "month", "num_dead", "num_injured")
    path = job_dir(spark, data_dir, "published-anonymous", new_build_id())
    warehouse.write_parquet(privacy.k_anonymous_accidents(current), path)
    return spark.read.parquet(path)


def refresh_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, then write the report summary next to the build and return it, its exact decimals as
    64-bit integers (an error if one does not fit)."""
    root, build_id, paths = _build(spark, data_dir)
    path = warehouse.write_report_summary(spark, paths, f"{root}/warehouse/builds/{build_id}/report_summary")
    return spark.read.parquet(path).withColumns({m: F.col(m).cast("long") for m in reports.SUMMARY_MEASURES})


def masked_report_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dashboard reports for every stored selection, over the built star and over the
    published copy, compared row for row."""
    root, build_id, paths = _build(spark, data_dir)
    published = _publish(spark, root, build_id, paths)
    return governance.report_parity(warehouse.read_star(spark, paths),
                                    warehouse.published_star(spark, published),
                                    common.selections(spark, data_dir))


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three feeds, build the star, publish the masked copy, rebuild the report
    summary and answer every stored selection from it."""
    root = _root(spark, data_dir)
    load_id, lake = _load(spark, data_dir)
    build_id = new_build_id()
    paths = warehouse.build_warehouse(spark, root, load_id, build_id)
    published = _publish(spark, root, build_id, paths)
    build_root = f"{root}/warehouse/builds/{build_id}"
    summary_path = warehouse.write_report_summary(spark, paths, f"{build_root}/report_summary")
    answers = reports.deaths_by_density_per_selection(spark.read.parquet(summary_path),
                                                      common.selections(spark, data_dir))
    answers_path = f"{build_root}/selection_answers"
    warehouse.write_parquet(answers, answers_path)
    warehouse.mark_complete(spark, root, build_id)
    tables = ({f"lake/{k}": v for k, v in lake.items()}
              | {f"star/{k}": v for k, v in paths.items()}
              | {f"masked/{k}": v for k, v in published.items()}
              | {"report_summary": summary_path, "selection_answers": answers_path})
    return warehouse.row_counts(spark, tables)


def star_key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique and not-null tests on the id of each star model."""
    return quality.key_tests(common.star_models(spark, data_dir))


def duplicate_model_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every star id occurring more than once, with its multiplicity."""
    return quality.duplicate_ids(common.star_models(spark, data_dir))


def _store_models(spark: SparkSession, data_dir: str, root: str, staging: bool = False) -> None:
    """Write the lake tables and the star models built from them to folders under ``root``; with
    ``staging`` the models are built from second copies in staging/."""
    rows = {"accidents": common.accidents(spark, data_dir), "weather": common.weather(spark, data_dir),
            "density": common.density(spark, data_dir)}
    warehouse.write_all({f"{root}/lake/{name}": (table, ()) for name, table in rows.items()})
    source = {name: spark.read.parquet(f"{root}/lake/{name}") for name in rows}
    if staging:
        warehouse.write_all({f"{root}/staging/{name}_tmp": (table, ()) for name, table in source.items()})
        source = {name: spark.read.parquet(f"{root}/staging/{name}_tmp") for name in rows}
    models = star.build_star(source["accidents"], source["weather"], source["density"])
    warehouse.write_all({f"{root}/star/{name}": (table, ()) for name, table in models.items()})


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lake and star tables and harvest the catalog of what storage then holds. The harvest
    is kept, so that the next one can mark tables that disappeared."""
    root = job_dir(spark, data_dir, "stored", new_build_id())
    _store_models(spark, data_dir, root)
    return governance.harvest(spark, root, job_dir(spark, data_dir, "catalog"))


def catalog_deleted_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest the stored tables before and after this run drops its staging copies; tables that the
    second harvest no longer finds are marked as deleted."""
    run = job_dir(spark, data_dir, "stored", new_build_id())
    root, catalog = f"{run}/tables", f"{run}/catalog"
    _store_models(spark, data_dir, root, staging=True)
    governance.harvest(spark, root, catalog)
    warehouse.remove_folder(spark, f"{root}/staging")
    governance.harvest(spark, root, catalog)
    return governance.deleted_tables(spark, catalog)


def read_register_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed crash records of the delivered register export files, ready for the accident load."""
    return register.read_exports(read_table(spark, data_dir, REGISTER_EXPORTS))


# The tables as two deliveries: what had arrived when this year began, and all the rest.
FIRST_DELIVERY_BEFORE = 2018


def _load_delivery(spark: SparkSession, data_dir: str, root: str, first: bool, exports: bool = True) -> str:
    """Add what is new in one of the two deliveries to the lake under ``root``, the second with or
    without the register exports; returns its name."""
    delivery = "first" if first else "second"
    early = {name: F.coalesce(before < FIRST_DELIVERY_BEFORE, F.lit(False))
             for name, before in ((CRASH_RECORDS, F.year("loaded_at")), (WEATHER_HOURS, F.year("loaded_at")),
                                  (TRAFFIC_COUNTS, F.col("survey_year")), (REGISTER_EXPORTS, F.lit(None).cast("int")))}
    stations = common.stations(spark, data_dir)
    feeds = [(CRASH_RECORDS, "accidents", lambda rows: ingest.ingest_accidents(spread(rows), stations)),
             (REGISTER_EXPORTS, "accidents", lambda rows: ingest.ingest_accidents(register.read_exports(rows), stations)),
             (WEATHER_HOURS, "weather", ingest.ingest_weather),
             (TRAFFIC_COUNTS, "density", ingest.ingest_density)]
    for name, table, transform in feeds:
        if name == REGISTER_EXPORTS and (first or not exports):
            continue
        rows = with_file(read_table(spark, data_dir, name)).where(early[name] if first else ~early[name])
        deliveries.load_new_files(
            spark, root, table, deliveries.stored_files(spark, table_path(data_dir, name)),
            lambda files: transform(rows.where(F.col(DELIVERED_FILE).isin(files))), delivery)
    return delivery


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two deliveries into the lake, build the warehouse after each, and answer both dashboard
    reports from the latest completed build. The second delivery brings the register exports too.

    The lake stays: a later run loads the files that arrived or changed since, and nothing twice.
    """
    root = job_dir(spark, data_dir, "delivered", "by-file")
    answers, done = [], []
    for number, first in enumerate((True, False), 1):
        done.append(_load_delivery(spark, data_dir, root, first))
        build_id = new_build_id()
        warehouse.build_from(spark, deliveries.read_lake(spark, root, done), root, build_id)
        warehouse.mark_complete(spark, root, build_id)
        built = warehouse.current_star(spark, root)
        for name, report in (("density", reports.deaths_by_density(built)), ("weather", reports.severity_by_weather(built))):
            answers.append(report.withColumns({"build": F.lit(number), "report": F.lit(name)}))
    columns = {"density": "string", "urban": "string", "weather": "string", "injured": "double", "deaths": "double",
               "avg_severity": "double"}
    rows = [a.select("build", "report", *[F.col(c) if c in a.columns else F.lit(None).cast(kind).alias(c)
                                          for c, kind in columns.items()]) for a in answers]
    return rows[0].unionAll(rows[1]).unionAll(rows[2]).unionAll(rows[3])


def update_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a first delivery for both reports, update the stored summary by what a second one
    changes, and mark the rows that differ. Every call starts a lake of its own."""
    root = job_dir(spark, data_dir, "summarised", new_build_id())
    _load_delivery(spark, data_dir, root, first=True)
    first = summaries.update_summary(spark, root)
    _load_delivery(spark, data_dir, root, first=False, exports=False)
    return summaries.mark_changed(summaries.update_summary(spark, root), first)
