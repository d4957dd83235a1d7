"""Click distances: a breadth-first search, one join per level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import vertices
from linkrank.plans.graphs import DumpGraph
from linkrank.plans.pagerank import RankEngine, RankGraph
from linkrank.sources.storage import materialize

#: After this many levels the titles found so far are written as one table, which keeps plans short.
MERGED_LEVELS = 16


def click_distance(graph: DumpGraph, start: str) -> DataFrame:
    """(title, is_page, distance): the fewest links from `start` to every vertex.

    distance is null for titles that can't be reached, and for all titles when
    `start` is not a vertex. Each level only follows the links of the titles
    that the level before it found, and the links stay where they are.
    """
    titles = materialize(vertices(graph.parsed, graph.links()))
    links = RankEngine(RankGraph(titles, graph.edges, n=1, pages_ready=True))
    level = materialize(titles.filter(F.col("title") == start).select("title", F.lit(0).alias("distance")))
    found, distance = level, 0
    while not level.isEmpty():
        distance += 1
        reached = links.along(level.select("title")).select(F.col("dst").alias("title")).distinct()
        level = materialize(reached.join(found, "title", "left_anti").withColumn("distance", F.lit(distance)))
        found = found.unionByName(level)
        if distance % MERGED_LEVELS == 0:
            found = materialize(found)
    links.release()
    return titles.join(found, "title", "left").select("title", "is_page", "distance")
