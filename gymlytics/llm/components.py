"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymlytics.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of links (a, b); component is the smallest node reachable.

    In each step a node moves to the neighbour (or itself) that comes first in a fixed random
    order, and the links follow. This at least halves long chains on average, so the number of
    steps grows with the logarithm of the longest one, and a hub with any number of neighbours
    only feeds a minimum. An empty table gives an empty one.
    """
    rank = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("node"))
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    placed = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("m"))
                       .select("node", F.least("m", rank("node")).getField("node").alias("to")), "moves")
        placed = moves if placed is None else stored(
            placed.join(moves.select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left")
            .select("node", F.coalesce("next", "to").alias("to")), "places")
        edges = stored(edges.join(moves.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                       .join(moves.select(F.col("node").alias("b"), F.col("to").alias("y")), "b").where("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if placed is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    lowest = placed.groupBy("to").agg(F.min("node").alias("component"))
    return placed.join(lowest, "to").select("node", "component")
