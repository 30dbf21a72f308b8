"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenix.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node it can reach, for every node with a link.

    links: a, b, in either direction and as often as you like. Every node is
    tied to its smallest neighbour again and again, first from its larger
    neighbours' side, then from its own, until all are tied to the smallest
    of their component. The number of rounds grows with the logarithm of the
    longest path.
    """
    smaller, larger = F.least("a", "b").alias("to"), F.greatest("a", "b").alias("node")
    edges = stored(links.select(larger, smaller).filter("node > to").distinct())
    state = None
    while True:
        both = edges.union(edges.select("to", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        tied = both.join(lowest, "node").filter("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        lowest = tied.groupBy("node").agg(F.min("to").alias("low"))
        own = lowest.select("node", F.col("low").alias("to"))
        others = tied.join(lowest, "node").filter("to > low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        edges = stored(own.union(others).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == state:
            break
        state = now
    tops = edges.select(F.col("to").alias("node")).distinct().withColumn("to", F.col("node"))
    return edges.union(tops).select("node", F.col("to").alias("component"))
