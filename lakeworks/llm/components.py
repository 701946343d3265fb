"""Connected components of a link table, entirely as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each pass hangs the neighbours of every node on the smallest of them,
    first the larger neighbours, then the smaller ones.  The links shrink to
    one star per component in a number of passes that grows with the
    logarithm of the longest path.  Links with a null end and loops are ignored.
    """
    edges = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        larger = both.filter("v > u").join(least, "u").select("v", F.col("m").alias("u")).distinct()
        lowest = larger.groupBy("v").agg(F.min("u").alias("m"))
        hung = larger.join(lowest, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).filter("v <> u")
        after = materialize(hung.unionByName(lowest.select("v", F.col("m").alias("u"))).distinct())
        same = edges.join(after, ["v", "u"], "left_anti").isEmpty() and after.join(edges, ["v", "u"], "left_anti").isEmpty()
        edges = after
        if same:
            break
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
