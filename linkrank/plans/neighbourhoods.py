"""How densely titles are linked among themselves: core numbers and clustering.

Both look at joined titles: a link in either direction joins two titles once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.plans.graphs import DumpGraph
from linkrank.plans.numbered import joined_pairs, links_by_source, numbered_graph
from linkrank.sources.storage import materialize


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _h_index(counts: Column) -> Column:
    """The greatest h so that h values are at least h, from an array of (value, n)."""
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("best"))

    def add(state: Column, entry: Column) -> Column:
        seen = state["seen"] + entry["n"]
        return F.struct(seen.alias("seen"), F.greatest(state["best"], F.least(seen, entry["value"])).alias("best"))

    return F.aggregate(F.sort_array(counts, asc=False), start, add, lambda state: state["best"])


def core_numbers(graph: DumpGraph) -> DataFrame:
    """(title, core): the greatest k so that the title is in a set whose members are each joined to k others of it.

    Each title starts at its number of joined titles. In every round it takes
    the greatest h so that h of its neighbours stand at h or more, until nothing
    changes. Neighbours are counted by value before they meet, so a hub gathers
    as many entries as there are different values, not neighbours.
    """
    numbered = numbered_graph(graph)
    links = links_by_source(numbered.titles, _both_ways(materialize(joined_pairs(numbered.links))))
    degrees = links.along(numbered.titles.select(F.col("id").alias("title"))).groupBy(F.col("src").alias("id"))
    state, changed = materialize(degrees.agg(F.count(F.lit(1)).alias("value"))), 1
    while changed:
        met = links.along(state.select(F.col("id").alias("title"), "value"))
        counts = met.groupBy(F.col("dst").alias("id"), "value").agg(F.count(F.lit(1)).alias("n"))
        reached = counts.groupBy("id").agg(_h_index(F.collect_list(F.struct("value", "n"))).alias("reached"))
        seen = Observation()
        new = state.join(reached, "id").observe(seen, F.count_if(F.col("reached") < F.col("value")).alias("n"))
        state = materialize(new.select("id", F.least("value", "reached").alias("value")))
        changed = int(seen.get["n"])
    links.release()
    return numbered.named(state, F.coalesce("value", F.lit(0)).cast("int").alias("core"))


def link_clustering(graph: DumpGraph) -> DataFrame:
    """(title, n_neighbours, n_triangles, clustering): how far a title's neighbours are joined to each other.

    clustering is the share of the pairs of neighbours that are joined, null
    with fewer than two neighbours. All counts are exact.

    Every pair is kept with the title that has fewer neighbours. No title then
    keeps more than about the square root of twice the number of pairs, however
    many titles link to it. The lists of both ends of a pair have in common the
    titles that close a triangle, and each triangle is found once.
    """
    numbered = numbered_graph(graph)
    pairs = materialize(joined_pairs(numbered.links))
    degrees = materialize(_both_ways(pairs).groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("n")))
    for end in ("a", "b"):
        pairs = pairs.join(degrees.select(F.col("id").alias(end), F.struct("n", F.col("id").alias("id")).alias(f"of_{end}")), end)
    kept = materialize(pairs.select(F.least("of_a", "of_b")["id"].alias("a"), F.greatest("of_a", "of_b")["id"].alias("b")))
    lists = materialize(kept.groupBy("a").agg(F.collect_list("b").alias("others")))
    closing = kept.join(lists, "a").join(lists.select(F.col("a").alias("b"), F.col("others").alias("theirs")), "b").select(
        "a", "b", F.array_intersect("others", "theirs").alias("third")
    )
    closing = materialize(closing.filter(F.size("third") > 0))
    ends = closing.select(F.explode(F.array("a", "b")).alias("id"), F.size("third").cast("long").alias("t"))
    thirds = closing.select(F.explode("third").alias("id"), F.lit(1).cast("long").alias("t"))
    triangles = ends.unionByName(thirds).groupBy("id").agg(F.sum("t").alias("t"))
    counts = degrees.join(triangles, "id", "left").withColumn("t", F.coalesce("t", F.lit(0)))
    possible = F.col("n") * (F.col("n") - 1) / 2
    return numbered.named(
        counts, F.coalesce("n", F.lit(0)).alias("n_neighbours"), F.coalesce("t", F.lit(0)).alias("n_triangles"),
        F.when(F.col("n") > 1, F.col("t") / possible).alias("clustering"),
    )
