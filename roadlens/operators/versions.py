"""Keep the current version of each key.

``latest_per_key`` is an aggregate (``max`` over a struct led by the version column), not a
window: partial aggregation collapses the versions of a key inside each input partition before the
shuffle, so a key that holds a third of all rows costs one row per partition, never a sort
of all its versions in one task.

Most keys of wide tables have one row, which needs no comparing. ``split_repeated`` sets them apart, so
that only rows of the other keys are sorted and shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


# Repeated keys that are handed to every task (about 100 bytes each).
REPEATED_LIMIT = 2_000_000


def split_repeated(df: DataFrame, key: str, limit: int = REPEATED_LIMIT) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` no other row has, and all others. Where more than ``limit`` keys
    are repeated, the first part is empty and the second is ``df``."""
    repeated = df.groupBy(F.col(key).alias("_repeated")).agg(F.count("*").alias("_n")).where("_n > 1").select("_repeated")
    if repeated.limit(limit + 1).count() > limit:
        return df.limit(0), df
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    return df.join(F.broadcast(repeated), same, "left_anti"), df.join(F.broadcast(repeated), same, "left_semi")


def latest_wide_row(df: DataFrame, key: str, order_col: str = "loaded_at", limit: int = REPEATED_LIMIT) -> DataFrame:
    """``latest_per_key`` for tables of many columns."""
    alone, several = split_repeated(df, key, limit)
    return alone.unionByName(latest_per_key(several, [key], order_col))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "loaded_at") -> DataFrame:
    """One row per distinct ``keys``: the row with the greatest ``order_col``. Rows tied on it
    are told apart by their remaining values in column order (greatest first, NULL lowest), so
    the choice is deterministic. Columns and their order are kept."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(F.col(order_col).alias("_order"), *[F.col(c) for c in others])
    return (df.groupBy(*keys)
            .agg(F.max(packed).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
            .select(*df.columns))


def version_history(df: DataFrame, key: str, order_col: str = "loaded_at", limit: int = REPEATED_LIMIT) -> DataFrame:
    """Every version of each key: version (from 1), valid_from, valid_to (NULL for the current one)
    and changed, the names of the columns that differ from the version before, joined by commas (NULL
    for the first). Rows equal in key and ``order_col`` are copies and count once.

    NULL equals NULL and NaN equals NaN. The versions of one key are sorted in one task."""
    others = [c for c in df.columns if c not in (key, order_col)]
    alone, several = split_repeated(df, key, limit)
    order = Window.partitionBy(key).orderBy(order_col)
    before = F.col("_before")
    rows = (several.dropDuplicates([key, order_col])
            .withColumns({"version": F.row_number().over(order), "valid_to": F.lead(order_col).over(order),
                          "_before": F.lag(F.struct(*others)).over(order)}))
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in others])
    first = alone.select(key, F.lit(1).alias("version"), F.col(order_col).alias("valid_from"),
                         F.lit(None).cast(df.schema[order_col].dataType).alias("valid_to"), F.lit(None).cast("string").alias("changed"))
    return first.unionByName(rows.select(key, "version", F.col(order_col).alias("valid_from"), "valid_to",
                                         F.when(F.col("version") > 1, changed).alias("changed")))
