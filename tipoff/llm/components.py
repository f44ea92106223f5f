"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a and b); the component is its smallest node.

    Distributed union-find in rounds. Each round hangs all neighbours of a
    node under the smallest of them: first the larger ones, then the smaller.
    Trees become stars after about log(nodes) rounds. Minima are combined
    before the shuffle, so a node with very many neighbours is no hot spot,
    and every round starts from files. No links give an empty table.
    """
    spark = links.sparkSession
    edge = lambda a, b: [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]
    edges = stage(spark, links.where("a != b").select(*edge(F.col("a"), F.col("b"))).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        # what is left of each node: its smaller neighbours, all under the smallest
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = stage(spark, moved.union(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
