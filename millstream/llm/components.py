"""Connected components of a link table by repeated contraction, with links and labels kept in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.session import stable


def _to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link every neighbour of a node (or only the smaller ones, and the node) to the smallest of them all."""
    if not smaller_only:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    near = links.join(least, "a")
    if smaller_only:
        own = least.select("a", "low")
        near = near.select(F.col("b").alias("a"), "low").union(own)
    else:
        near = near.filter("b > a").select(F.col("b").alias("a"), "low")
    return near.filter("a > low").select("a", F.col("low").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    `links` has the columns a and b; the result has a row (node, component) for each node that has a link.
    Alternates linking the larger and the smaller neighbours of every node to the smallest one, until every
    component is a star, which takes a number of steps logarithmic in its size.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stable(edges.filter("a > b").distinct())
    state = None
    while True:
        edges = stable(_to_smallest(_to_smallest(edges, False), True))
        now = tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
