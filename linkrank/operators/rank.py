"""One ranking round, step by step, over (title, rank) tables.

These are the stages of a synchronous round of the random-surfer model:

    contributions: every edge u -> v carries rank(u) / deg(u)
    keep_unlinked: every page also gets a 0.0 share, so it survives the round
    inflow:        shares summed per title
    step:          rank = alpha / N + (1 - alpha) * inflow

Rank held by vertices without outlinks is dropped, not redistributed, so ranks
need not sum to 1; link targets without a page (ghosts) are ranked from round 1
on but do not count in N. The iterative plans in `linkrank.plans.pagerank` run
the same stages with the edge table prepared once for all rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.rankmath import jump_rank, moved


def rank_init(pages: DataFrame, n: int) -> DataFrame:
    """(title, rank): every page starts at 1/N; no rows when N is 0."""
    if n <= 0:
        return pages.select("title", F.lit(None).cast("double").alias("rank")).limit(0)
    return pages.select("title", F.lit(1.0 / n).alias("rank"))


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """(src, dst, share): share = rank(src) / out_degree(src) for every edge of a ranked source.

    `edges` carries (src, dst, deg), where deg is the source's number of edge
    rows; sources without a rank send nothing.
    """
    joined = edges.join(ranks.select("title", "rank"), F.col("src") == F.col("title"))
    return joined.select("src", "dst", (F.col("rank") / F.col("deg")).alias("share"))


def keep_unlinked(contributions: DataFrame, pages: DataFrame) -> DataFrame:
    """(title, share): the contributions plus one 0.0 share per page, rows not merged."""
    return contributions.select(F.col("dst").alias("title"), "share").unionByName(
        pages.select("title", F.lit(0.0).alias("share"))
    )


def rank_inflow(shares: DataFrame) -> DataFrame:
    """(title, inflow): shares summed per title, with partial sums before the shuffle."""
    return shares.groupBy("title").agg(F.sum("share").alias("inflow"))


def rank_step(inflow: DataFrame, n: int, alpha: float) -> DataFrame:
    """(title, rank) = alpha / N + (1 - alpha) * inflow; no rows when N is 0."""
    if n <= 0:
        return inflow.select("title", F.lit(None).cast("double").alias("rank")).limit(0)
    return inflow.select("title", jump_rank(alpha, n, F.col("inflow")).alias("rank"))


def node_state(ranks: DataFrame, adjacency_table: DataFrame) -> DataFrame:
    """(title, outlinks, rank): ranks with their outlinks; [] for ghosts and dangling pages."""
    lists = adjacency_table.select(F.col("title").alias("_t"), "outlinks")
    joined = ranks.join(lists, F.col("title") == F.col("_t"), "left")
    return joined.select(
        "title",
        F.coalesce(F.col("outlinks"), F.array().cast("array<string>")).alias("outlinks"),
        "rank",
    )


def rank_movement(old: DataFrame, new: DataFrame, tolerance_pct: float = 0.5) -> DataFrame:
    """(n_moved, n_compared) between two rounds, over titles ranked in both."""
    pair = old.select("title", F.col("rank").alias("_old")).join(
        new.select("title", F.col("rank").alias("_new")), "title"
    )
    return pair.agg(
        F.count_if(moved(F.col("_old"), F.col("_new"), tolerance_pct)).cast("bigint").alias("n_moved"),
        F.count(F.lit(1)).cast("bigint").alias("n_compared"),
    )
