"""Building rankable graphs from a dump or from a stored graph table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.edges import edges_by_rule
from linkrank.operators.edits import winning_edits
from linkrank.operators.extract import link_mentions, link_targets, parsed_pages
from linkrank.operators.graph import adjacency
from linkrank.plans.pagerank import RankGraph, materialize


@dataclass
class DumpGraph:
    """A parsed dump: page titles and an edge table (src, dst, pos) under one link rule.

    `parsed` is the materialised compact parse (title, raw_title, mentions); the
    dump text is read once, and neither bodies nor raw lines are kept.
    """

    parsed: DataFrame
    pages: DataFrame
    edges: DataFrame

    def rank_graph(self) -> RankGraph:
        return RankGraph(self.pages, self.edges.select("src", "dst"))

    def adjacency(self) -> DataFrame:
        return adjacency(self.pages, self.edges)

    def links(self) -> DataFrame:
        """Every resolved link mention, repeats and self-links included."""
        return link_targets(link_mentions(self.parsed))

    def with_rule(self, rule: str) -> "DumpGraph":
        """The same pages with the edges of another link rule."""
        return DumpGraph(self.parsed, self.pages, edges_by_rule(self.links(), rule))


def dump_graph(dump: DataFrame, rule: str = "default") -> DumpGraph:
    """Parse a dump once and derive its pages and edges under a link rule."""
    return _parsed_graph(materialize(parsed_pages(dump)), rule)


def _parsed_graph(parsed: DataFrame, rule: str = "default") -> DumpGraph:
    links = link_targets(link_mentions(parsed))
    return DumpGraph(parsed, parsed.select("title").distinct(), edges_by_rule(links, rule))


def merged_pages(parsed: DataFrame, winners: DataFrame) -> DataFrame:
    """Parsed pages after the winning edits: edited titles go, and their new versions come in."""
    kept = parsed.join(winners.select("title"), "title", "left_anti")
    return kept.unionByName(parsed_pages(winners.filter(F.col("value").isNotNull())))


def refreshed_graph(graph: DumpGraph, edits: DataFrame) -> DumpGraph:
    """The graph of a parsed dump after merging an edit feed into it.

    Only the compact parse meets the edited titles; no text of the dump is read
    again or moved.
    """
    return _parsed_graph(materialize(merged_pages(graph.parsed, materialize(winning_edits(edits)))))


def stored_graph(table: DataFrame) -> RankGraph:
    """A rank graph from (title, outlinks) rows: every outlinks entry is an edge.

    Repeated entries are parallel edges, so deg(u) is the length of u's list.
    """
    pages = table.select("title").distinct()
    edges = table.select(F.col("title").alias("src"), F.explode("outlinks").alias("dst"))
    return RankGraph(pages, edges)


def graph_store(dump: DataFrame, path: str) -> None:
    """Parse a dump and store its unranked graph: (title, outlinks, rank = null) per page.

    Ranking can start from this table alone, without reading the dump again.
    """
    graph = dump_graph(dump)
    table = graph.adjacency().select("title", "outlinks", F.lit(None).cast("double").alias("rank"))
    table.write.mode("errorifexists").parquet(path)


def read_graph_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("title string, outlinks array<string>, rank double").parquet(path)
