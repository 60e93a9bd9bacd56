"""Session helpers: a local session for tools and tests, and the shared output root.

Jobs never invent storage locations of their own. Every table a job writes lands under the
shared folder the session names: ``spark.roadlens.output.dir`` when set, otherwise a
``roadlens`` folder inside ``spark.checkpoint.dir`` (the folder every executor can reach).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.roadlens.output.dir"

# Largest generated method that Spark runs, in bytes, and what the JVM compiles of it at most.
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
SPARK_METHOD_LIMIT = "65535"
JVM_METHOD_LIMIT = "8000"


def local_session(app: str = "roadlens", cpus: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_conf(total_cores: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Settings for large inputs: adaptive execution coalesces the generous initial shuffle
    width down to partitions of about ``target_partition_mb`` and splits skewed join
    partitions; scans split files to the same size. Pass to the session builder."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.shuffle.partitions": str(max(200, total_cores * 4)),
        "spark.sql.session.timeZone": "UTC",
    }


def keep_methods_compiled(spark: SparkSession) -> None:
    """Have Spark split the work on wide rows into methods that the JVM compiles. It generates one
    method for all columns otherwise, which the JVM then interprets, at several times the cost. A
    limit that the session sets itself stays."""
    if spark.conf.get(METHOD_LIMIT_CONF, SPARK_METHOD_LIMIT) == SPARK_METHOD_LIMIT:
        spark.conf.set(METHOD_LIMIT_CONF, JVM_METHOD_LIMIT)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def output_root(spark: SparkSession) -> str:
    """Root folder for every table written by the jobs of this package."""
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark) or _local_fallback(spark)
    if not shared:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir (or spark.roadlens.output.dir) "
            "to a location that every executor can reach."
        )
    return f"{shared}/roadlens"


def _local_fallback(spark: SparkSession) -> str | None:
    """In local mode only, a fresh private folder when no shared folder is configured; a
    cluster must name its shared folder instead."""
    if not spark.sparkContext.master.startswith("local"):
        return None
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadlens-"))
    return checkpoint_dir(spark)


def ensure_shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up as ``output_root`` would (local mode only)."""
    output_root(spark)
    folder = checkpoint_dir(spark)
    if folder is None:
        raise RuntimeError("No checkpoint folder: set spark.checkpoint.dir")
    return folder


def input_key(data_dir: str) -> str:
    """A short stable token for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Stable folder for the outputs of one job over one input folder."""
    return "/".join([output_root(spark), input_key(data_dir), *parts])


def new_build_id() -> str:
    """Sortable unique id for a fresh build folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    """Point the session at ``folder`` for checkpoints, only when none is configured."""
    if checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(folder)
