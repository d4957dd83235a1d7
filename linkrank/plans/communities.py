"""Communities of titles that link mostly among themselves.

Titles move to the community of a neighbour while that raises the modularity.
Each community then becomes one vertex of a smaller graph, where whole
communities move in the same way, until nothing is gained any more.

All titles look at the same state of a round. Only a random half of them may
move in it, and the other half in the next one, since titles that follow each
other at the same time would undo their gains. The best state of each level is
kept, so the modularity never falls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.plans.graphs import DumpGraph
from linkrank.plans.numbered import joined_pairs, links_by_source, numbered_graph
from linkrank.plans.pagerank import RankEngine
from linkrank.plans.strong_components import smallest_sources
from linkrank.sources.storage import materialize, written

#: A round that adds less modularity than this has stalled; two in a row end a level.
LEAST_ROUND_GAIN = 4e-3
#: A level that adds less is the last one.
LEAST_LEVEL_GAIN = 2e-3
_ROUNDING = 1e-9


def _moved(engine: RankEngine, state: DataFrame, ends: float, round_: int) -> tuple[DataFrame, float]:
    """The state (id, strength, inner, community) after a round of moves, and the modularity before it.

    strength is the weight of all link ends at a vertex, inner that of the links
    inside it, and `ends` the weight of all link ends of the graph.
    """
    nearby = engine.along(state.select(F.col("id").alias("title"), "community"))
    options = nearby.select(F.col("dst").alias("id"), F.col("community").alias("to"), "weight").unionByName(
        state.select("id", F.col("community").alias("to"), F.lit(0.0).alias("weight"))
    ).groupBy("id", "to").agg(F.sum("weight").alias("weight"))
    totals = state.groupBy(F.col("community").alias("to")).agg(F.sum("strength").alias("total"), F.count(F.lit(1)).alias("members"))
    own = F.col("to") == F.col("community")
    others = F.col("total") - F.when(own, F.col("strength")).otherwise(0.0)
    option = F.struct(
        (F.col("weight") - F.col("strength") * others / ends).alias("value"), (-F.col("to")).alias("to"), "members", "weight", "total"
    )
    chosen = options.join(totals, "to").join(state, "id").groupBy("id", "strength", "inner", "community").agg(
        F.max(F.when(own, option)).alias("stay"), F.max(F.when(~own, option)).alias("go")
    )
    seen = Observation()
    chosen = chosen.observe(
        seen, F.sum((F.col("inner") + F.col("stay.weight")) / ends - F.col("strength") * F.col("stay.total") / (ends * ends)).alias("modularity")
    )
    turn = F.pmod(F.xxhash64("id", F.lit(round_ // 2)), F.lit(2)) == round_ % 2
    # Two single vertices must not change places.
    swap = (F.col("stay.members") == 1) & (F.col("go.members") == 1) & (-F.col("go.to") > F.col("community"))
    goes = turn & (F.col("go.value") > F.col("stay.value") + _ROUNDING) & ~swap
    community = F.when(goes, -F.col("go.to")).otherwise(F.col("community"))
    new = written(chosen.select("id", "strength", "inner", community.alias("community")), "communities")
    return new, float(seen.get["modularity"])


def _settled(engine: RankEngine, state: DataFrame, ends: float) -> tuple[DataFrame, float, float]:
    """The best state that rounds of moves reach, its modularity and that of the first state."""
    first = best = None
    kept, stalled, round_ = state, 0, 0
    while stalled < 2:
        new, modularity = _moved(engine, state, ends, round_)
        if best is None:
            first = best = modularity
        else:
            stalled = 0 if modularity > best + LEAST_ROUND_GAIN else stalled + 1
            if modularity > best:
                kept, best = state, modularity
        state, round_ = new, round_ + 1
    return kept, best, first


def _contracted(engine: RankEngine, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One vertex per community: its state, and the summed links (a, b, weight) between communities."""
    ends = state.select(F.col("id").alias("dst"), F.col("community").alias("b"))
    between = engine.along(state.select(F.col("id").alias("title"), F.col("community").alias("a"))).join(ends, "dst")
    links = written(between.groupBy("a", "b").agg(F.sum("weight").alias("weight")), "community-links")
    inside = links.filter("a = b").select(F.col("a").alias("id"), F.col("weight").alias("inside"))
    sums = state.groupBy(F.col("community").alias("id")).agg(F.sum("strength").alias("strength"), F.sum("inner").alias("inner"))
    vertices = sums.join(inside, "id", "left").select(
        "id", "strength", (F.col("inner") + F.coalesce("inside", F.lit(0.0))).alias("inner"), F.col("id").alias("community")
    )
    return written(vertices, "communities"), links.filter("a != b")


def link_communities(graph: DumpGraph) -> DataFrame:
    """(title, community, n_titles, modularity) of every vertex, ghosts included.

    Two titles are joined when either links to the other. community is the
    smallest title of a community by code point, and n_titles its size. All
    members of a community can reach each other inside it. modularity is that of
    the whole division, the same on every row: the share of joined pairs that
    lie inside communities, less the share expected if links were drawn at
    random. Titles without links are communities of their own, and without any
    links at all modularity is null.
    """
    numbered = numbered_graph(graph)
    pairs = joined_pairs(numbered.links).withColumn("weight", F.lit(1.0))
    links = materialize(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")))
    ends = float(links.count())
    if not ends:
        return numbered.titles.select(
            "title", F.col("title").alias("community"), F.lit(1).cast("long").alias("n_titles"), F.lit(None).cast("double").alias("modularity")
        )
    start = written(links.groupBy(F.col("a").alias("id")).agg(F.sum("weight").alias("strength")).select(
        "id", "strength", F.lit(0.0).alias("inner"), F.col("id").alias("community")
    ), "communities")
    titles = links_by_source(start, links)
    engine, state, members = titles, start, start.select("id", "community")
    while True:
        state, best, first = _settled(engine, state, ends)
        members = written(
            members.withColumnRenamed("community", "vertex")
            .join(state.select(F.col("id").alias("vertex"), "community"), "vertex").select("id", "community"),
            "community-members",
        )
        last = best < first + LEAST_LEVEL_GAIN
        if not last:
            state, links = _contracted(engine, state)
        if engine is not titles:
            engine.release()
        if last or links.isEmpty():
            break
        engine = links_by_source(state, links)
    # A member that moved away may have been the only tie between the others.
    whole = smallest_sources(members.select("id", F.col("community").alias("area")), titles).select("id", F.col("least").alias("community"))
    _, modularity = _moved(titles, start.drop("community").join(whole, "id"), ends, 0)
    titles.release()
    named = numbered.titles.join(whole, "id", "left").withColumn("community", F.coalesce("community", "id"))
    sizes = named.groupBy("community").agg(F.count(F.lit(1)).alias("n_titles"))
    names = numbered.titles.select(F.col("id").alias("community"), F.col("title").alias("name"))
    return named.join(sizes, "community").join(names, "community").select(
        "title", F.col("name").alias("community"), "n_titles", F.lit(modularity).alias("modularity")
    )
