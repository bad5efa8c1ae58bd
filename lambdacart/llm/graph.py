"""Connected components of an undirected graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lambdacart.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b): a component is named for its
    least node, which has no row of its own.

    Each round points every node and its neighbours at the least node among them. Links
    shrink to stars around the least nodes, in a number of rounds that grows with the
    logarithm of the longest path. No round holds a node's neighbours in one row.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    known = _fingerprint(links)
    while True:
        # Large star: link each greater neighbour to the least node in the neighbourhood.
        sides = links.union(links.select("b", "a"))
        least = sides.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = sides.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: link each lesser neighbour, and the node itself, to the least one.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        following = stored(small.where("a != b").distinct(), "links")
        found = _fingerprint(following)
        if found == known:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links, known = following, found


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
