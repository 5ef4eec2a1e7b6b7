"""Connected components of a graph held as a table of links, found by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from screenlake.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); the component is its smallest node.

    Each round ties the larger neighbours of every node, then the smaller ones, to the smallest node around, until
    every component is a star. The number of rounds grows with the logarithm of a component's size. Rounds are written
    to the shared folder, so a lost executor costs one round at most.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = saved(links, "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")).select("x.*")
        tied = saved(small.where("a != b").distinct(), "links")
        # A star: every node but the smallest has one link, and no smallest node is tied to another.
        loose = tied.groupBy("a").count().where("count > 1").select("a").unionByName(tied.select("b").distinct().join(tied.select(F.col("a").alias("b")), "b", "left_semi").withColumnRenamed("b", "a"))
        links = tied
        if loose.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
