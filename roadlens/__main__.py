"""Run one job from the command line.

    python -m roadlens JOB DATA_DIR [--show N] [--out PATH]

JOB is the name of a function in ``roadlens.jobs`` (for example ``deaths_by_density`` or
``end_to_end_refresh``), DATA_DIR the folder holding the landed tables. The result is shown,
or written as Parquet to a new folder PATH. Session settings come from spark-submit or
``spark-defaults.conf``; set ``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import roadlens.jobs


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The public job function called ``name`` in the ``roadlens.jobs`` modules."""
    for info in pkgutil.iter_modules(roadlens.jobs.__path__):
        module = importlib.import_module(f"roadlens.jobs.{info.name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and job.__module__ == module.__name__:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m roadlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"roadlens {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
