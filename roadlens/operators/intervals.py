"""Point-in-interval joins along a road, binned so busy roads never compare all pairs.

A plain equi-join on the road number alone sends every accident of a busy road to the same
task and compares it with every survey segment of that road. Here each segment is expanded to
the fixed-width bins its closed metre range touches, and each point has exactly one bin, so
the join is an equi-join on (road, bin) with the exact range test as a residual condition.
A point meets only the segments that share its bin; no deduplication is needed, because a
point lies in one bin. Reversed ranges (start > end) can never contain a point and are dropped
before expansion.

A range with a mistyped end may touch millions of bins. Very long ranges therefore take only the
bins in which points lie; all other ranges keep the bins, and the comparisons, that they have anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BIN_M = 10_000
MOST_BINS = 100  # a range over more bins than this is long


def segment_bins(segments: DataFrame, occupied: DataFrame, road: str = "road_number", start: str = "start",
                 end: str = "end", bin_m: int = DEFAULT_BIN_M) -> DataFrame:
    """One row per segment and bin (``_bin``) it touches; segments with start > end are dropped.
    Of long ranges only the bins count that ``occupied`` (road and _bin, in this order) holds."""
    first, last = point_bin(F.col(start), bin_m), point_bin(F.col(end), bin_m)
    ranges = segments.where(F.col(start) <= F.col(end))
    long = last - first >= MOST_BINS
    binned = ranges.where(~long).withColumn("_bin", F.explode(F.sequence(first, last)))
    if ranges.where(long).isEmpty():
        return binned
    held = occupied.toDF("_held_road", "_bin").distinct()
    inside = (F.col(road) == F.col("_held_road")) & F.col("_bin").between(first, last)
    return binned.unionByName(ranges.where(long).join(held, inside).drop("_held_road"))


def point_bin(position: Column, bin_m: int = DEFAULT_BIN_M) -> Column:
    """The bin of a position on the same grid as ``segment_bins``."""
    return F.floor(position / F.lit(bin_m)).cast("long")


def interval_join(points: DataFrame, segments: DataFrame, road: str, position: Column,
                  how: str = "left", bin_m: int = DEFAULT_BIN_M,
                  seg_road: str = "_seg_road", seg_start: str = "_seg_start",
                  seg_end: str = "_seg_end") -> DataFrame:
    """Join ``points`` to every segment of the same road whose closed range holds ``position``.

    ``segments`` must already carry the columns ``seg_road``, ``seg_start`` and ``seg_end``
    (renamed by the caller so nothing clashes with the point columns). Points without a road
    or position skip the join entirely (a left join then gives them NULL segment columns), so
    a flood of unlocated points never lands on one reducer."""
    pos_col = "_pos"
    pts = points.withColumn(pos_col, position)
    joinable = F.col(road).isNotNull() & F.col(pos_col).isNotNull()
    pts_in = pts.where(joinable).withColumn("_bin", point_bin(F.col(pos_col), bin_m))
    segs = segment_bins(segments, pts_in.select(road, "_bin"), seg_road, seg_start, seg_end, bin_m)
    cond = ((pts_in[road] == segs[seg_road]) & (pts_in["_bin"] == segs["_bin"])
            & (pts_in[pos_col] >= segs[seg_start]) & (pts_in[pos_col] <= segs[seg_end]))
    joined = pts_in.join(segs, cond, how).drop(segs["_bin"]).drop(pts_in["_bin"])
    if how == "left":
        skipped = pts.where(~joinable)
        for c in segments.columns:
            skipped = skipped.withColumn(c, F.lit(None).cast(segments.schema[c].dataType))
        joined = joined.unionByName(skipped)
    return joined.drop(pos_col)
