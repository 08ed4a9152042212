"""Connected components of a link table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest vertex reachable from each linked vertex.

    ``links`` has the columns ``a`` and ``b``. Returns ``vertex`` and
    ``component`` for every vertex that has a link to another one. Each round
    hangs the larger neighbours of a vertex, then its smaller ones, onto the
    smallest neighbour (alternating large and small stars); the number of rounds
    grows with the logarithm of the longest path. Groups are only aggregated,
    never gathered, so a vertex may have any number of links.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.unionByName(smallest.select("a", F.col("low").alias("b"))).where("a != b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        before = state
