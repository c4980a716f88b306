"""Connected components of a graph that is given as a table of links.

Alternates two steps until nothing changes. First every node links its larger
neighbours to the smallest one it knows, then it links its smaller neighbours
to their smallest one. The links shrink towards stars around the smallest node
of each component, in a number of passes that grows with the logarithm of the
graph. Minima are taken by aggregation before the shuffle, so a node with very
many links sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyfeed.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b: long).

    ``component`` is the smallest node reachable. Links from a node to itself
    and links with a null end say nothing and are left out; nodes without any
    other link do not appear.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, mark = _written(pairs)
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outer = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        outer = outer.unionByName(lowest.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        inner = inner.unionByName(least.select("a", F.col("low").alias("b"))).distinct()
        edges, now = _written(inner)
        if now == mark:
            break
        mark = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The stored links, and a mark that changes when they do."""
    seen = Observation()
    watched = edges.observe(seen, F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("mix"))
    table = stored(watched, "links")
    return table, (seen.get["n"], seen.get["mix"])
