"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node near it."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (links point down: u > v)."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return (links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``node``, ``component``.

    Alternates large-star and small-star steps on links ``a``, ``b`` until all links point
    at the smallest node of their component.  Every step is a grouped minimum and a join, and
    is checkpointed in the shared folder.  Links of a node to itself and null links are ignored.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    ends = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return ends.union(ends.select("component", "component").distinct())
