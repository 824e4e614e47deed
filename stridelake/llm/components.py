"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.common import store


def with_smallest(links: DataFrame) -> DataFrame:
    """Links u, v and ``low``, the smallest of u and all that it is linked to."""
    low = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return links.join(low, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (u, v).

    Links are rewired to ever smaller neighbours until each component is a star
    around its smallest node.  This takes a number of rounds that grows with the
    logarithm of the longest chain; a round aggregates before it joins, so a
    node with very many links is not gathered in one place.
    """
    links = store(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        # Each node hands its larger neighbours to the smallest one ...
        both = links.union(links.select(F.col("v"), F.col("u")))
        large = with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        # ... and then itself and its smaller neighbours.
        small = with_smallest(large)
        small = (small.select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(small.select("u", F.col("low").alias("v"))).where("u != v").distinct())
        links = store(small, "links")
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v") % 1_000_003)).first()
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
