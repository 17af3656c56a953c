"""Connected components of an edge table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygraph.session import checkpoint_root

# Edges that one task stores at least, if there are so many. No round has more edges than the one before.
TASK_EDGES = 100_000


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``: the smallest node it is connected with.

    Each round first ties every node's larger neighbours to its smallest one, then the smaller ones, which
    ends in stars after a number of rounds that grows with the logarithm of the table. Neighbour lists are
    only reduced to their minimum, never gathered; each round is checkpointed, in files that grow with the table."""
    checkpoint_root(edges.sparkSession)
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = edges.where("a != b").select(high, low).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.union(least).distinct().coalesce(now[0] // TASK_EDGES + 1).checkpoint()
    return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")
