"""Edge tables under the three link rules found in dumps of this format.

Lines that share a trimmed title are one page: its mentions are the union of
its lines' mentions, so an exact repeat of a line changes nothing.

* `link_edges`: the simple graph, one edge per (source, trimmed target), with
  self-links removed. This is the default graph for ranking.
* `link_edges_raw`: whitespace-sensitive; padded spellings of one target are
  separate edges and a padded self-link survives.
* `link_edges_mixed`: every padded mention is kept; unpadded mentions are kept
  once per target, unless they point at the page itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.patterns import strip_controls
from linkrank.operators.extract import link_drop_self


def link_edges(links: DataFrame, drop_self: bool = True) -> DataFrame:
    """(src, dst, pos): distinct edges, pos the first position of dst in the page.

    A grouped minimum, so partial aggregation collapses repeats before the
    shuffle and a hub target costs one row per map task.
    """
    kept = link_drop_self(links) if drop_self else links
    return kept.groupBy("src", "dst").agg(F.min("pos").alias("pos"))


def link_edges_raw(links: DataFrame) -> DataFrame:
    """(src, dst, pos) under the whitespace-sensitive rule; rows may repeat.

    Mentions whose untrimmed target equals their line's untrimmed title are
    dropped; of the rest, the first mention of each untrimmed target is kept.
    """
    kept = links.filter(F.col("raw_dst") != F.col("raw_title"))
    first = kept.groupBy("src", "raw_dst").agg(F.min("pos").alias("pos"))
    return first.select("src", strip_controls(F.col("raw_dst")).alias("dst"), "pos")


def link_edges_mixed(links: DataFrame) -> DataFrame:
    """(src, dst, pos) keeping every padded mention; rows may repeat.

    Mentions are taken once per (page, pos, untrimmed target). A padded mention
    (raw_dst differs from dst) is always kept. An unpadded one is kept when it
    does not point at the page and is the page's earliest mention of its dst;
    at equal pos an unpadded mention comes before a padded one.
    """
    distinct = links.select("src", "pos", "raw_dst", "dst").dropDuplicates(
        ["src", "pos", "raw_dst"]
    )
    padded = F.col("raw_dst") != F.col("dst")
    first_pos = F.min("pos").over(Window.partitionBy("src", "dst"))
    kept = distinct.withColumn("_first", first_pos).filter(
        padded | ((F.col("dst") != F.col("src")) & (F.col("pos") == F.col("_first")))
    )
    return kept.select("src", "dst", "pos")


EDGE_RULES = {
    "default": link_edges,
    "raw": link_edges_raw,
    "mixed": link_edges_mixed,
}


def edges_by_rule(links: DataFrame, rule: str = "default") -> DataFrame:
    """Edge table of resolved links under a named rule: default, raw or mixed."""
    try:
        build = EDGE_RULES[rule]
    except KeyError:
        raise ValueError(f"unknown link rule {rule!r}; use one of {sorted(EDGE_RULES)}") from None
    return build(links)
