"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; component is the smallest node that
    links reach.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node
    known near it. Links turn into stars around the smallest nodes in a number of rounds that
    grows with the logarithm of the longest path. A node with very many links is one row per link
    in a join, never one group in a task.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = (both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = stored(larger.filter("a <> b").distinct(), "links-larger")
        nearest = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(nearest, "a")
        edges = stored(smaller.select("a", F.col("least").alias("b"))
                       .unionAll(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .filter("a <> b").distinct(), "links-smaller")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select("b", "b").distinct().toDF("node", "component"))
