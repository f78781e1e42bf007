"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for nodes that aren't it themselves.

    ``links`` has longs ``a`` and ``b``. Each round first ties every node's larger
    neighbours to its smallest one, then its smaller neighbours (large and small stars), until
    all that is left are stars around the smallest nodes. Rounds grow with the logarithm of
    a component's length; minima are taken before the shuffle, so a node with very many
    neighbours costs its task no more than others do.
    """
    stars = _directed(links.select("a", "b"))
    stars = cut_lineage(stars)
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _directed(large)
        least = _least(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = cut_lineage(_directed(small.unionByName(least.select("a", F.col("least").alias("b")))))


def _least(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or itself if it is smaller."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
