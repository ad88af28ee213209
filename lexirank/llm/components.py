"""Connected components of a link table, by alternating star contractions.

Every round points each node at the smallest node it can see: first across its
larger neighbours, then across its smaller ones.  A component ends as a star
around its smallest node after a number of rounds that grows with the logarithm
of its size, also when it is one long chain.  Minima are pre-aggregated and
joined back, so a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.storage import stored


def _links(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.select(F.least(x, y).alias("lo"), F.greatest(x, y).alias("hi")).where("lo < hi").distinct()


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select(F.col("lo").alias("u"), F.col("hi").alias("v")).union(links.select("hi", "lo"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _links(both.where("v > u").join(least, "u"), "v", "m")


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    return _links(least, "hi", "m").union(_links(links.join(least, "hi"), "lo", "m")).distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` for every node that is not the smallest of its component.

    ``links`` holds undirected links between integer nodes; ``root`` is the
    smallest node reachable.  Nodes that are absent are their own root.
    """
    now = stored(_links(links, left, right), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("lo", "hi"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        before = state
        now = stored(_smaller_to_smallest(_larger_to_smallest(now)), "links")
