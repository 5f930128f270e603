"""Connected components of an edge list, by repeated star rewiring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), the component being its smallest node.

    Each pass points the larger neighbours of every node at the smallest one,
    then does the same for the smaller neighbours. The edges turn into stars
    after a number of passes logarithmic in the longest path. Every pass is two
    aggregations and joins over written tables.
    """
    stars = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), "edges")
    while True:
        before = stars
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = saved(large, "edges")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b"))).distinct())
        stars = saved(small, "edges")
        if stars.count() == before.count() and stars.join(before, ["a", "b"], "left_anti").isEmpty():
            break
    roots = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
