"""Intermediate tables of the text jobs, written once to the session's shared folder.

A written table cuts the lineage and survives lost executors. Where an operator reads an
intermediate result more than once, it reads the written rows, so every reader sees the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadlens.session import new_build_id, output_root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder under the shared output root that nothing has used yet."""
    return f"{output_root(spark)}/llm/{name}-{new_build_id()}"


# Bytes of rows that a task hands to Python at once. Spark holds several copies of them outside its
# heap, and the default of 64 MB for each core doesn't leave a small executor enough.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """While it lasts, queries hand rows to Python in batches of about BATCH_BYTES."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder under the shared output root; return the rows."""
    path = fresh_path(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
