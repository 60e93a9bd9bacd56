"""Keyed upserts from a delivery stream into a versioned, partitioned Parquet table.

A micro-batch writes only the rows that it adds or changes, as ``data/version=<batch>/<partition>=
<value>``, and a small manifest records which partitions that version holds. A reader takes, for
each key, the row of the newest version. Once a partition has gathered MOST_CHANGES versions, the
next batch that changes it writes it whole, and readers start from there. No earlier file is ever
removed.

A batch replayed after a failure starts from the versions below it and rewrites its own folder, and
a repeated manifest row changes nothing.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.operators.versions import latest_per_key
from roadlens.session import ensure_shared_dir
from roadlens.sources.tables import read_if_present

MOST_CHANGES = 16

# The folder that Spark gives to rows without a partition value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_values(rows: DataFrame, partition_col: str) -> set[str]:
    """The partitions that ``rows`` belong to, as their folders are named."""
    value = F.coalesce(F.col(partition_col).cast("string"), F.lit(_NO_VALUE))
    return {r[0] for r in rows.select(value).distinct().collect()}


def _versions(spark: SparkSession, table: str, before: int | None) -> dict[str, list[int]]:
    """The versions that make up each partition: the newest whole one and all later changes."""
    manifest = read_if_present(spark, f"{table}/manifest")
    if manifest is None:
        return {}
    if before is not None:
        manifest = manifest.where(F.col("version") < before)
    whole = F.max(F.when(F.col("whole"), F.col("version"))).over(Window.partitionBy("value"))
    needed = manifest.withColumn("_whole", whole).where("_whole IS NULL OR version >= _whole")
    return {r["value"]: r["versions"] for r in needed.groupBy("value").agg(F.collect_set("version").alias("versions")).collect()}


def read_current(spark: SparkSession, table: str, keys: Sequence[str], partition_col: str, columns: Sequence[str],
                 before: int | None = None, values: Collection[str] | None = None) -> DataFrame | None:
    """``columns`` of the current row of each key, or None where there are no rows. ``before``
    leaves out that version and all later ones, which is what a replayed batch must start from;
    ``values`` names the only partitions to read."""
    held = {v: found for v, found in _versions(spark, table, before).items() if values is None or v in values}
    needed = list(dict.fromkeys([*keys, *columns]))
    # Partitions of a single version have one row per key already.
    settled, changing = ([f"{table}/data/version={n}/{partition_col}={value}" for value, found in held.items()
                          if (len(found) > 1) == several for n in found] for several in (False, True))
    parts = []
    if settled:
        parts.append(spark.read.option("basePath", f"{table}/data").parquet(*settled).select(*columns))
    if changing:
        rows = spark.read.option("basePath", f"{table}/data").parquet(*changing).select("version", *needed)
        newest = F.max_by(F.struct(*needed), "version").alias("_row")
        parts.append(rows.groupBy(*keys).agg(newest).select("_row.*").select(*columns))
    return parts[0].unionByName(parts[-1]) if len(parts) > 1 else parts[0] if parts else None


def _without(rows: DataFrame, others: DataFrame, keys: Sequence[str], order_col: str | None = None) -> DataFrame:
    """The rows whose key ``others`` don't have (with ``order_col``: not as late or later)."""
    names = [*keys, order_col] if order_col else keys
    others = others.select(*[F.col(c).alias(f"_other_{c}") for c in names])
    same = F.lit(True)
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_other_{key}"))
    if order_col:
        same &= F.col(order_col).isNull() | (F.col(f"_other_{order_col}") >= F.col(order_col))
    return rows.join(others, same, "left_anti")


def write_changes(rows: DataFrame, batch_id: int, table: str, keys: Sequence[str], partition_col: str,
                  values: Collection[str]) -> None:
    """Write ``rows``, one per new or changed key in the partitions ``values``, as version
    ``batch_id``. Partitions of many versions are written whole."""
    spark = rows.sparkSession
    many = [v for v, found in _versions(spark, table, batch_id).items() if v in values and len(found) >= MOST_CHANGES]
    if many:
        stored = read_current(spark, table, keys, partition_col, rows.columns, batch_id, many)
        rows = rows.unionByName(_without(stored, rows, keys))
    folder = f"{table}/data/version={batch_id}"
    rows.write.mode("overwrite").partitionBy(partition_col).parquet(folder)
    value = F.coalesce(F.col(partition_col).cast("string"), F.lit(_NO_VALUE))
    (spark.read.schema(rows.schema).parquet(folder).select(value.alias("value")).distinct()
     .select("value", F.lit(batch_id).cast("long").alias("version"), F.col("value").isin(many).alias("whole"))
     .write.mode("append").parquet(f"{table}/manifest"))


def merge_into(batch: DataFrame, batch_id: int, table: str, keys: Sequence[str], order_col: str,
               partition_col: str) -> None:
    """Merge ``batch`` into the table at ``table``: a row with a later ``order_col`` replaces the
    stored one, an equal or earlier one changes nothing. ``keys`` include the partition column."""
    ensure_shared_dir(batch.sparkSession)
    changes = latest_per_key(batch, keys, order_col).checkpoint()
    values = partition_values(changes, partition_col)
    stored = read_current(batch.sparkSession, table, keys, partition_col, [*keys, order_col], batch_id, values)
    if stored is not None:
        changes = _without(changes, stored, keys, order_col)
    write_changes(changes, batch_id, table, keys, partition_col, values)


def upsert_stream(stream: DataFrame, table: str, checkpoint: str, keys: Sequence[str],
                  order_col: str, partition_col: str) -> None:
    """Run ``stream`` to the end of what is available, merging every micro-batch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            merge_into(batch, batch_id, table, keys, order_col, partition_col)

    (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
