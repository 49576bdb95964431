"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkpi.llm.stored import stored


def _digest(edges: DataFrame) -> tuple:
    # the sum wraps modulo 2**64 through decimals, so no row order and no overflow matters
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long) that isn't its component's smallest.

    Each round points every neighbour of a node at the smallest node around it,
    first the larger neighbours, then the smaller ones.  Rounds repeat until the
    links are stars around the smallest nodes, which takes about the logarithm of
    the longest path.  Links never meet in one task: minima are pre-aggregated
    and joined back, and a hub's rows can be split.  Links with a null end and
    links of a node to itself are ignored.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = _digest(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        around = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = stored(larger, "larger-star")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(lowest.select("a", "low")).distinct(), "smaller-star")
        before, seen = seen, _digest(edges)
        if before == seen:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
