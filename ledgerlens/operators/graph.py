"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Name each linked node's component by its smallest node.

    ``links`` has columns a and b (integers, either way round). Each round hangs the larger
    neighbours of every node, then its smaller ones, below the smallest; this keeps the
    components and turns each into a star within a number of rounds that grows with the
    logarithm of its size. Returns node and component, for every node but the smallest ones.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = materialize(links.join(least, "a").selectExpr("if(b = m, a, b) as a", "m as b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
