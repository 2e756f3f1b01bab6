"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlight.session import checkpoint


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every node's larger neighbours to the least of the node and all its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Ties every node and its smaller neighbours to the least of them; ``a`` is the larger end of each link."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    smaller = links.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, any order); a component's name is its least node.

    Ties to larger and to smaller neighbours alternate until they change nothing.
    Every node then points straight at the least one.  Neither adds links, and the
    number of rounds grows with the logarithm of the number of nodes.
    """
    links = checkpoint(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        links = checkpoint(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state = now
    ties = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ties.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
