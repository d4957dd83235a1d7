"""Connected components of large sparse graphs given as (a, b) links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import stored


def _least_neighbours(links: DataFrame, end: str) -> DataFrame:
    """(`end`, least): each node's smallest neighbour, or the node itself if that is smaller."""
    both = links.select(F.col("a").alias(end), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias(end), F.col("a").alias("other"))
    )
    return stored(both.groupBy(end).agg(F.min(F.least(end, "other")).alias("least")), "least")


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node in a; links from a node to itself go."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link down, to a node that has none."""
    roles = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("root"))
    )
    nodes = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("root").alias("root"))
    return nodes.filter("up + root > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in a link; a component is named by its smallest node.

    Large-star and small-star steps take turns: the first ties the larger
    neighbours of a node to its smallest one, the second does so with the
    smaller neighbours. Neither adds links, and the links end as stars around
    the smallest node of each component. Repeated links and links from a node
    to itself change nothing, and no links give no rows.
    """
    links = stored(_ordered(links), "links")
    while not _settled(links):
        tied = links.join(_least_neighbours(links, "b"), "b")
        links = stored(_ordered(tied.select("a", F.col("least").alias("b"))), "links")
        tied = links.join(_least_neighbours(links, "a"), "a").select("a", "b", "least")
        pairs = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(_ordered(pairs), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
