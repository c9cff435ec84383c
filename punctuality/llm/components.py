"""Connected components of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    In each round every node joins its smallest neighbour, if that is smaller
    than itself, and links are drawn anew between what was joined. The nodes
    must be hashes: with random numbers, a round removes a fixed share of the
    nodes of any graph, chains included. Two nodes share a component exactly
    if links lead from one to the other.
    """
    left = kept(links.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "links")
    joined = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "joined")
        joined.append(smallest)
        to_a = smallest.select(F.col("node").alias("a"), F.col("component").alias("new_a"))
        to_b = smallest.select(F.col("node").alias("b"), F.col("component").alias("new_b"))
        drawn = left.join(to_a, "a").join(to_b, "b").where(F.col("new_a") != F.col("new_b"))
        left = kept(drawn.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
    if not joined:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = joined[0]
    for later in joined[1:]:
        then = later.select(F.col("node").alias("component"), F.col("component").alias("last"))
        found = found.join(then, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
    return found
