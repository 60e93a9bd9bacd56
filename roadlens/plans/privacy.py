"""How well published accidents hide their cases, and a copy in which no case stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Published columns by which a reader might recognise an accident: (table, columns) of each set.
ATTRIBUTES = {"place": ("location_dim", ("county", "municipality", "village")),
              "time": ("time_dim", ("year", "month", "day", "hour")),
              "road": ("road_dim", ("highway_number", "highway_km"))}

# From the finest description of an accident to the coarsest.
LEVELS = (("county", "municipality", "village", "year", "month"), ("county", "municipality", "year", "month"),
          ("county", "municipality", "year"), ("county", "year"), ("year",))


def masked_copy_uniqueness(published: dict[str, DataFrame]) -> DataFrame:
    """For each set of attributes, and for all of them together, the cases of the published copy and
    how many have a combination of values that no other case has. NULL is a value like any other;
    repeated rows of a case never make it less unique."""
    sets = {name: published[table].select("id", *columns).distinct() for name, (table, columns) in ATTRIBUTES.items()}
    sets["all"] = sets["place"].join(sets["time"], "id").join(sets["road"], "id")
    parts = []
    for name, rows in sets.items():
        values = [c for c in rows.columns if c != "id"]
        alone = rows.groupBy(*values).agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1").select("id").distinct()
        counts = rows.agg(F.count_distinct("id").alias("cases")).withColumn("unique_cases", alone.select(F.count("*")).scalar())
        parts.append(counts.select(F.lit(name).alias("attributes"), "cases", "unique_cases",
                                   F.try_divide("unique_cases", "cases").alias("unique_share")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def k_anonymous_accidents(current: DataFrame, least: int = 5) -> DataFrame:
    """Accidents described by place and time as finely as at least ``least`` of them share.

    A case is published at the first of LEVELS at which the cases not yet published form a group of
    that size; the finer columns are NULL there. Cases that find none are withheld."""
    finest = list(LEVELS[0])
    left = current.withColumnRenamed("commune", "municipality").groupBy(*finest).agg(F.count("*").alias("n"))
    levels = None
    for number, columns in enumerate(LEVELS, 1):
        # Groups are counted from those of the finest level, never from the accidents again.
        sizes = left.groupBy(*[F.col(c).alias(f"_{c}") for c in columns]).agg(F.sum("n").alias("_size"))
        same = F.lit(True)
        for c in columns:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        sized = left.join(sizes, same)
        done = sized.where(F.col("_size") >= least).select(*finest, F.lit(number).alias("level"))
        levels = done if levels is None else levels.unionByName(done)
        left = sized.where(F.col("_size") < least).select(*finest, "n")
    rows, same = current.withColumnRenamed("commune", "municipality"), F.lit(True)
    for c in finest:
        same = same & rows[c].eqNullSafe(F.col(f"_{c}"))
    kept = rows.join(levels.withColumnsRenamed({c: f"_{c}" for c in finest}), same)
    shown = {c: F.col("level").isin([n for n, columns in enumerate(LEVELS, 1) if c in columns]) for c in finest}
    return kept.select("level", *[F.when(shown[c], F.col(c)).alias(c) for c in finest], "num_dead", "num_injured")
