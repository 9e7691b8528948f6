"""Connected components of a graph given as links between numbered nodes.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) rewire the links until each node links
to the smallest node of its component.  A step is an aggregation and a join over
the links, so no component ever has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star(links: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or the other) neighbours of every node to its smallest neighbour."""
    both = links.select("a", "b")
    if large:
        both = both.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = both.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a")) if large else joined.union(least.select("a", F.col("a").alias("b"), "least"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def component_of(links: DataFrame) -> DataFrame:
    """``node, root`` of every linked node but the roots; a root is the smallest node of its component."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = star(star(links, large=True), large=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
