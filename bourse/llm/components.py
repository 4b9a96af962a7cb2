"""Connected components of a graph of links, by repeated joins of the link table with itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.text import saved


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that it is connected with.

    Every node points to a smaller one. In each round, the larger neighbours of a node are moved to its smallest neighbour
    (first those of all nodes, then those of the smaller side), until every group is a star around its smallest
    node. That takes about as many rounds as the logarithm of the longest path.
    """
    stars = saved(spark, links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "stars")
    while True:
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select(
            F.col("high").alias("of"), F.least("least", "high").alias("least"))
        # larger neighbours of each node move to its smallest neighbour, or to itself if it is the smallest
        large = both.join(least, both.high == least.of).where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "of")
        # smaller neighbours of each node, and the node itself, move to the smallest of them
        joined = large.join(lowest, large.high == lowest.of)
        small = joined.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        after = saved(spark, small.unionByName(lowest.select(F.col("of").alias("high"), F.col("least").alias("low"))).distinct(), "stars")
        if after.exceptAll(stars).isEmpty() and stars.exceptAll(after).isEmpty():
            return after.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                after.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        stars = after
