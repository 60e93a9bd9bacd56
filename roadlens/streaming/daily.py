"""Streaming daily accident counts that late records and revisions correct.

Per-case state lives in the stream's state store: a streaming aggregation keyed by case keeps
the case's latest version (greatest load time) and, in update mode, emits only the cases a
micro-batch touched. For those cases the batch looks up their previous version in a case
table (changes by case bucket, see ``roadlens.streaming.upsert``), retracts the
old version's contribution to its day and county and adds the new one. A late record
therefore counts on its own day, and a revision replaces its earlier version instead of
adding to it. Work per batch grows with the cases it touches, not with all cases seen.

Both tables are written as versions named by the batch id, each computed from the versions
below it, so a replayed batch rewrites exactly what it wrote before; readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.calendar import parse_register_time
from roadlens.session import ensure_shared_dir
from roadlens.sources.tables import read_if_present
from roadlens.streaming.upsert import partition_values, read_current, write_changes

DAILY_COLUMNS = ("accident_date", "county", "accidents", "deaths", "injured")
DAILY_SCHEMA = "accident_date date, county string, accidents long, deaths long, injured long"
CASE_COLUMNS = ("case_id", "bucket", "loaded_at", "accident_date", "county", "num_dead",
                "num_injured")

# Partitions of the case table, so that a batch reads only the buckets of its cases.
CASE_BUCKETS = 64


def latest_case_versions(crashes: DataFrame, buckets: int = CASE_BUCKETS) -> DataFrame:
    """Per case, its latest delivered version: accident date (NULL when the time does not
    parse), county and counts. Works on a stream (state kept per case) or a batch."""
    ts = parse_register_time(F.col("time"))
    version = F.struct(
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        F.to_date(ts).alias("accident_date"),
        F.col("county").alias("county"),
        F.col("num_dead").alias("num_dead"),
        F.col("num_injured").alias("num_injured"))
    bucket = F.pmod(F.xxhash64("case_id"), F.lit(buckets)).cast("int")
    return (crashes.groupBy("case_id", bucket.alias("bucket")).agg(F.max(version).alias("v"))
            .select("case_id", "bucket", "v.*"))


def _contribution(cases: DataFrame, sign: int) -> DataFrame:
    return (cases.where(F.col("accident_date").isNotNull())
            .select("accident_date", "county", F.lit(sign).cast("long").alias("accidents"),
                    (F.lit(sign) * F.coalesce(F.col("num_dead"), F.lit(0))).cast("long").alias("deaths"),
                    (F.lit(sign) * F.coalesce(F.col("num_injured"), F.lit(0))).cast("long")
                    .alias("injured")))


def _daily_before(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    versions = read_if_present(spark, table)
    if versions is None:
        return None
    versions = versions.where(F.col("batch_id") < batch_id)
    last = versions.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return versions.where(F.col("batch_id") == last).select(*DAILY_COLUMNS)


def fold_batch(changed: DataFrame, batch_id: int, daily_table: str, case_table: str) -> None:
    """Apply one micro-batch of changed case versions to the case table and the daily table."""
    spark = changed.sparkSession
    ensure_shared_dir(spark)
    # Materialise the batch once: it is read by several joins below.
    changed = changed.select(*CASE_COLUMNS).checkpoint()
    buckets = partition_values(changed, "bucket")
    stored = read_current(spark, case_table, ["case_id"], "bucket", CASE_COLUMNS, batch_id, buckets)
    write_changes(changed, batch_id, case_table, ["case_id"], "bucket", buckets)
    delta = _contribution(changed, 1)
    if stored is not None:
        previous = stored.join(changed.select("case_id"), "case_id", "left_semi")
        delta = delta.unionByName(_contribution(previous, -1))
    before = _daily_before(spark, daily_table, batch_id)
    combined = delta if before is None else before.unionByName(delta)
    (combined.groupBy("accident_date", "county")
     .agg(F.sum("accidents").alias("accidents"), F.sum("deaths").alias("deaths"),
          F.sum("injured").alias("injured"))
     .where(F.col("accidents") != 0)
     .write.mode("overwrite").parquet(f"{daily_table}/batch_id={batch_id}"))


def run_daily_counts(crash_stream: DataFrame, table: str, checkpoint: str,
                     case_table: str | None = None) -> None:
    """Process every available delivery and fold the changed cases into ``table``."""
    cases = case_table or f"{table}_cases"
    (latest_case_versions(crash_stream).writeStream
     .outputMode("update")
     .foreachBatch(lambda df, batch_id: fold_batch(df, batch_id, table, cases))
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def current_daily_counts(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest version of the daily table, or None before the first."""
    versions = read_if_present(spark, table)
    if versions is None:
        return None
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == last).select(*DAILY_COLUMNS)
