"""Groups of titles that can all be reached from one another.

Titles that nothing links to, or that link to nothing, are components of their
own. They are trimmed first, which may free others to be trimmed. Every title
left then takes the smallest number that reaches it. All members of a component
are reached by the same titles, so they end with equal numbers; and the titles
that reach back to the one whose number they carry are its component. The rest
starts anew, and links between titles with different numbers no longer count.

Messages carry the number of their sender's area, and a title only takes those
of its own area. Links therefore stay where they are through all rounds, and each
round moves only what the round before it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.plans.graphs import DumpGraph
from linkrank.plans.numbered import links_by_source, numbered_graph
from linkrank.plans.pagerank import RankEngine
from linkrank.sources.storage import materialize

#: After this many partial results they are written as one table, which keeps plans short.
MERGED_PARTS = 16


class _Found:
    """The (id, component) rows found so far."""

    def __init__(self) -> None:
        self.parts: list[DataFrame] = []

    def add(self, rows: DataFrame) -> None:
        self.parts.append(rows.select("id", F.col("component").cast("long").alias("component")))
        if len(self.parts) == MERGED_PARTS:
            self.parts = [materialize(self.all())]

    def all(self) -> DataFrame:
        rows = self.parts[0]
        for part in self.parts[1:]:
            rows = rows.unionByName(part)
        return rows


def _counted(state: DataFrame, condition: str) -> tuple[DataFrame, int]:
    """The stored state, and how many of its rows meet a condition."""
    seen = Observation()
    state = materialize(state.observe(seen, F.count_if(F.expr(condition)).alias("n")))
    return state, int(seen.get["n"])


def _degrees(kept: DataFrame, sent: list[tuple[RankEngine, str]], senders: DataFrame, sign: int) -> tuple[DataFrame, int]:
    """`kept` (id, area, ins, outs) after counting the senders' links in or out, and how many may be trimmed."""
    rows = kept.withColumn("own", F.lit(1))
    for engine, column in sent:
        counts = {c: F.lit(sign if c == column else 0).cast("long").alias(c) for c in ("ins", "outs")}
        rows = rows.unionByName(
            engine.along(senders).select(F.col("dst").alias("id"), "area", *counts.values(), F.lit(0).alias("own"))
        )
    totals = rows.groupBy("id", "area").agg(*[F.sum(c).alias(c) for c in ("ins", "outs", "own")])
    return _counted(totals.filter("own = 1").drop("own"), "ins = 0 OR outs = 0")


def _trimmed(alive: DataFrame, forward: RankEngine, backward: RankEngine, found: _Found) -> DataFrame:
    """The (id, area) rows that are left when no title without links in or out remains."""
    sent, zero = [(forward, "ins"), (backward, "outs")], F.lit(0).cast("long")
    senders = alive.select(F.col("id").alias("title"), "area")
    state, loose = _degrees(alive.select("id", "area", zero.alias("ins"), zero.alias("outs")), sent, senders, 1)
    while loose:
        gone = state.filter("ins = 0 OR outs = 0")
        found.add(gone.withColumn("component", F.col("id")))
        senders = gone.select(F.col("id").alias("title"), "area")
        state, loose = _degrees(state.filter("ins > 0 AND outs > 0"), sent, senders, -1)
    return state.select("id", "area")


def smallest_sources(alive: DataFrame, forward: RankEngine) -> DataFrame:
    """(id, area, least): the smallest id of its area that reaches each title, itself included."""
    state, news = alive.withColumn("least", F.col("id")).withColumn("news", F.lit(True)), 1
    while news:
        sent = forward.along(state.filter("news").select(F.col("id").alias("title"), "area", "least"))
        rows = state.select("id", "area", "least", F.col("least").alias("old")).unionByName(
            sent.select(F.col("dst").alias("id"), "area", "least", F.lit(None).cast("long").alias("old"))
        )
        least = rows.groupBy("id", "area").agg(F.min("least").alias("least"), F.min("old").alias("old"))
        known = least.filter("old IS NOT NULL")
        state, news = _counted(known.select("id", "area", "least", (F.col("least") < F.col("old")).alias("news")), "news")
    return state.select("id", "least")


def _reaching_back(state: DataFrame, backward: RankEngine) -> DataFrame:
    """(id, area, inside): whether a title reaches the one whose number, now its area, it carries."""
    start = F.col("id") == F.col("least")
    state = state.select("id", F.col("least").alias("area"), start.alias("inside"), start.alias("news"))
    news = 1
    while news:
        sent = backward.along(state.filter("news").select(F.col("id").alias("title"), "area"))
        rows = state.select("id", "area", "inside", F.lit(False).alias("met")).unionByName(
            sent.select(F.col("dst").alias("id"), "area", F.lit(None).cast("boolean").alias("inside"), F.lit(True).alias("met"))
        )
        known = rows.groupBy("id", "area").agg(F.bool_or("inside").alias("inside"), F.bool_or("met").alias("met")).filter("inside IS NOT NULL")
        state, news = _counted(
            known.select("id", "area", F.expr("inside OR met").alias("inside"), F.expr("met AND NOT inside").alias("news")), "news"
        )
    return state.select("id", "area", "inside")


def strong_components(graph: DumpGraph) -> DataFrame:
    """(title, component, n_titles) of every vertex, ghosts included.

    Two titles share a component when each can be reached from the other over
    any number of links. component is its smallest title by code point, and
    n_titles its size. The number of rounds grows with the length of the longest
    shortest path and of the longest chain outside all circles of links.
    """
    numbered = numbered_graph(graph)
    forward = links_by_source(numbered.titles, numbered.links)
    backward = links_by_source(numbered.titles, numbered.links, "b", "a")
    alive, found = numbered.titles.select("id", F.lit(0).cast("long").alias("area")), _Found()
    found.add(alive.limit(0).withColumn("component", F.col("id")))
    while not alive.isEmpty():
        rest = _trimmed(alive, forward, backward, found)
        if rest.isEmpty():
            break
        state = _reaching_back(smallest_sources(rest, forward), backward)
        found.add(state.filter("inside").withColumn("component", F.col("area")))
        alive = state.filter("NOT inside").select("id", "area")
    components = materialize(found.all())
    forward.release()
    backward.release()
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("n_titles"))
    names = numbered.titles.select(F.col("id").alias("component"), F.col("title").alias("name")).join(sizes, "component")
    return numbered.titles.join(components, "id").join(names, "component").select(
        "title", F.col("name").alias("component"), "n_titles"
    )
