"""Keeping a settled ranking current while pages are edited.

The settled ranks are the one solution of

    rank(v) = alpha/N + (1 - alpha) * sum over links u -> v of rank(u) / deg(u)

They are stored as scores, N times the rank, so that a new or deleted page
changes no other page's score through N. Next to its score each title has a
rest: what the right-hand side is still above or below the score. Passing a rest
on adds it to the title's score and sends it, divided and damped, along the
title's links. Ranking a whole dump starts with every score at 0 and every rest
at alpha.

After edits only the links of changed pages have rests to hand out: what they
sent along their old links is taken back and sent along the new ones. Each round
moves the rests above the tolerance and nothing else, so a small change spreads
as far as it matters and no further.

When no rest is above tolerance * alpha, every rank is within `tolerance`
(relative) of the exact solution, because the exact scores are what the rests of
alpha alone add up to. Stored rests and those of an update get half of it each,
so the errors of many updates don't add up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.rankmath import DEFAULT_ALPHA, check_alpha
from linkrank.operators.edits import winning_edits
from linkrank.operators.graph import vertices
from linkrank.plans.graphs import dump_graph
from linkrank.plans.keys import title_keys
from linkrank.plans.pagerank import RankEngine, RankGraph
from linkrank.sources.storage import materialize, refuse_existing

DEFAULT_TOLERANCE = 1e-8
#: So many states in a row are mixed; more save hardly any rounds.
MIXED_STATES = 3

LINKS_SCHEMA = "src string, dst string"
SCORES_SCHEMA = "title string, is_page boolean, score double, rest double"


@dataclass
class SettledRanking:
    """A stored ranking: its links, per title the score and the rest not yet passed on, and alpha."""

    links: DataFrame
    scores: DataFrame
    alpha: float

    def ranks(self) -> DataFrame:
        """(title, rank) of every vertex; no rows when there is no page."""
        pages = self.scores.agg(F.count_if("is_page").alias("n"))
        rank = (F.col("score") / F.col("n")).alias("rank")
        return self.scores.join(F.broadcast(pages.filter("n > 0"))).select("title", rank)


def _store_links(links: DataFrame, path: str) -> DataFrame:
    links.select("src", "dst").write.mode("errorifexists").parquet(f"{path}/links")
    return _read_links(links.sparkSession, path)


def _read_links(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LINKS_SCHEMA).parquet(f"{path}/links")


def read_settled(spark: SparkSession, path: str) -> SettledRanking:
    scores = spark.read.schema(SCORES_SCHEMA).parquet(f"{path}/scores")
    alpha = spark.read.schema("alpha double").parquet(f"{path}/settings").first()["alpha"]
    return SettledRanking(_read_links(spark, path), scores, alpha)


def _store_scores(scores: DataFrame, alpha: float, path: str) -> SettledRanking:
    spark = scores.sparkSession
    scores.select("title", "is_page", "score", "rest").write.mode("errorifexists").parquet(f"{path}/scores")
    spark.range(1).select(F.lit(alpha).alias("alpha")).write.mode("errorifexists").parquet(f"{path}/settings")
    return read_settled(spark, path)


def _best_mix(products: dict[str, float], known: int) -> list[float]:
    """How much of each of the `known` last states, newest first, gives the smallest rests; the parts add up to 1."""
    of = np.array([[products[f"p{min(i, j)}{max(i, j)}"] for j in range(known)] for i in range(known)])
    # Steps from the newest state towards the older ones, by least squares.
    steps = of[0, 0] - of[0, 1:, None] - of[0, None, 1:] + of[1:, 1:]
    parts = np.linalg.lstsq(steps, of[0, 0] - of[0, 1:], rcond=None)[0]
    return [1.0 - float(parts.sum()), *map(float, parts)]


def pass_on_rests(links: DataFrame, state: DataFrame, alpha: float, tolerance: float) -> DataFrame:
    """(title, score, rest) once no rest is above tolerance * alpha.

    `state` has the same columns and may leave out titles whose rest is 0. Each
    round joins the rests that are still too large with the links, which stay
    partitioned by source, and stores the result.

    Rests follow from scores by a linear rule, so a mix of states whose parts add
    up to 1 has the same mix of rests. Each round starts from the mix of the last
    three states that has the smallest rests, which takes far fewer rounds than
    the last state alone. Should the rests ever grow that way, the remaining
    rounds start from the last state, where they can only shrink.
    """
    limit = tolerance * alpha
    largest = state.agg(F.max(F.abs("rest"))).first()[0] or 0.0
    if largest <= limit:
        return state
    titles = links.select(F.col("src").alias("title")).distinct().unionByName(links.select(F.col("dst").alias("title")).distinct())
    keys = title_keys(titles.unionByName(state.select("title")))
    state = materialize(keys.keyed(state.select("title", F.col("score").alias("score0"), F.col("rest").alias("rest0")), "title"))
    engine = RankEngine(RankGraph(state, keys.keyed(links.select("src", "dst"), "src", "dst"), n=1, pages_ready=True))
    mix, total, mixing, round_ = [1.0], None, True, 0
    while largest > limit:
        round_ += 1
        score, rest = (sum(F.lit(part) * F.col(f"{c}{i}") for i, part in enumerate(mix)) for c in ("score", "rest"))
        known = min(len(mix) + 1, MIXED_STATES)
        older = [f"{c}{i}" for i in range(known - 1) for c in ("score", "rest")]
        mixed = state.select("title", score.alias("score"), rest.alias("rest"), *older)
        going = F.abs("rest") > limit
        sent = engine.contributions(mixed.filter(going).select("title", F.col("rest").alias("rank")))
        received = sent.groupBy(F.col("dst").alias("title")).agg(F.sum("share").alias("received"))
        new = mixed.join(received, "title", "full").select(
            "title",
            F.coalesce(F.col("score") + F.when(going, F.col("rest")).otherwise(0.0), F.lit(0.0)).alias("score0"),
            (F.coalesce(F.when(going, 0.0).otherwise(F.col("rest")), F.lit(0.0))
             + (1.0 - alpha) * F.coalesce("received", F.lit(0.0))).alias("rest0"),
            *[F.coalesce(f"{c}{i}", F.lit(0.0)).alias(f"{c}{i + 1}") for i in range(known - 1) for c in ("score", "rest")],
        )
        seen = Observation(f"rests_{round_}_{id(engine)}")
        products = [F.sum(F.col(f"rest{i}") * F.col(f"rest{j}")).alias(f"p{i}{j}") for i in range(known) for j in range(i, known)]
        state = materialize(new.observe(seen, F.max(F.abs("rest0")).alias("largest"), F.sum(F.abs("rest0")).alias("total"), *products))
        figures = seen.get
        largest = figures["largest"] or 0.0
        mixing = mixing and (total is None or figures["total"] <= total)
        total = figures["total"]
        mix = _best_mix(figures, known) if mixing else [1.0]
    engine.release()
    return materialize(keys.named(state.select("title", F.col("score0").alias("score"), F.col("rest0").alias("rest"))))


def _alpha_above_zero(alpha: float) -> float:
    if check_alpha(alpha) == 0:
        raise ValueError("alpha must be above 0: without random jumps there may be no single solution")
    return float(alpha)


def store_settled_ranking(
    dump: DataFrame, path: str, alpha: float = DEFAULT_ALPHA, tolerance: float = DEFAULT_TOLERANCE
) -> SettledRanking:
    """Rank a dump until its ranks are settled, and store links and scores under `path`."""
    alpha = _alpha_above_zero(alpha)
    spark = dump.sparkSession
    refuse_existing(spark, path)
    graph = dump_graph(dump)
    links = _store_links(graph.edges, path)
    titles = materialize(vertices(graph.pages, links))
    state = pass_on_rests(links, titles.select("title", F.lit(0.0).alias("score"), F.lit(alpha).alias("rest")), alpha, tolerance / 2)
    return _store_scores(titles.join(state, "title"), alpha, path)


def _among(df: DataFrame, column: str, titles: DataFrame, how: str) -> DataFrame:
    """Rows whose `column` is one of the titles (left_semi), or none of them (left_anti)."""
    return df.join(titles.select(F.col("title").alias(column)), column, how)


def _shares(links: DataFrame, scores: DataFrame, factor: float) -> DataFrame:
    """(title, rest): what the sources of complete link sets send along them, times `factor`."""
    degrees = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    sent = scores.select(F.col("title").alias("src"), "score").join(degrees, "src").select(
        "src", (factor * F.col("score") / F.col("deg")).alias("rest")
    )
    return links.join(sent, "src").select(F.col("dst").alias("title"), "rest")


def update_settled_ranking(
    spark: SparkSession, stored_path: str, edits: DataFrame, path: str, tolerance: float = DEFAULT_TOLERANCE
) -> SettledRanking:
    """Apply an edit feed to a stored ranking, and store the result in the same form under `path`.

    The new ranking is that of the dump after merging the edits into it. Neither
    the dump nor the stored ranks of untouched titles are ranked again: the work
    starts from the links that the edits add or remove. alpha is the stored one.
    """
    refuse_existing(spark, path)
    stored = read_settled(spark, stored_path)
    scores, alpha = stored.scores, stored.alpha
    edited = materialize(winning_edits(edits).select("title", "value"))
    new = dump_graph(edited.filter(F.col("value").isNotNull()).select("value"))
    written = materialize(new.pages)
    # A new version may carry another title than its edit; that page then gets its links as well.
    touched = materialize(edited.select("title").unionByName(written).distinct())

    before = _among(stored.links, "src", touched, "left_semi")
    after = _among(before, "src", edited, "left_anti").unionByName(new.edges.select("src", "dst")).distinct()
    sides = before.withColumn("old", F.lit(True)).withColumn("new", F.lit(False)).unionByName(
        after.withColumn("old", F.lit(False)).withColumn("new", F.lit(True))
    )
    sides = materialize(sides.groupBy("src", "dst").agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new")))
    changes = sides.filter("old != new")
    sources = materialize(changes.select(F.col("src").alias("title")).distinct())
    changed = materialize(_among(sides, "src", sources, "left_semi"))

    kept = _among(stored.links, "src", sources, "left_anti")
    links = _store_links(kept.unionByName(changed.filter("new").select("src", "dst")), path)

    # Titles that may have become a vertex, stopped being one, or changed between page and ghost.
    asked = materialize(touched.unionByName(changes.select(F.col("dst").alias("title"))).distinct())
    unedited = _among(scores.filter("is_page"), "title", edited, "left_anti").select("title")
    pages = _among(unedited.unionByName(written), "title", asked, "left_semi").distinct()
    standing = materialize(vertices(pages, _among(links, "dst", asked, "left_semi")))
    gone = _among(asked, "title", standing, "left_anti")

    fresh = _among(standing, "title", scores, "left_anti").select("title", F.lit(alpha).alias("rest"))
    taken_back = _shares(changed.filter("old").select("src", "dst"), scores, alpha - 1.0)
    sent_anew = _shares(changed.filter("new").select("src", "dst"), scores, 1.0 - alpha)
    too_large = F.abs("rest") > tolerance / 2 * alpha
    waiting = scores.filter(too_large).select("title", "rest")
    start = waiting.unionByName(fresh).unionByName(taken_back).unionByName(sent_anew).groupBy("title").agg(F.sum("rest").alias("rest"))
    start = materialize(_among(start, "title", gone, "left_anti").select("title", F.lit(0.0).alias("score"), "rest"))
    moved = pass_on_rests(links, start, alpha, tolerance / 2)

    same = _among(scores, "title", asked, "left_anti").select("title", "is_page")
    settled = scores.select("title", "score", F.when(too_large, 0.0).otherwise(F.col("rest")).alias("rest"))
    sums = settled.unionByName(moved).groupBy("title").agg(F.sum("score").alias("score"), F.sum("rest").alias("rest"))
    return _store_scores(same.unionByName(standing).join(sums, "title"), alpha, path)


def ranking_update(
    dump: DataFrame, edits: DataFrame, path: str, alpha: float = DEFAULT_ALPHA, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """(title, rank, old_rank): settled ranks after the edits, and before them where the title was ranked.

    The ranking before the edits is stored under `path`/before, the updated one
    under `path`/after.
    """
    old = store_settled_ranking(dump, f"{path}/before", alpha, tolerance)
    new = update_settled_ranking(dump.sparkSession, f"{path}/before", edits, f"{path}/after", tolerance)
    old_ranks = old.ranks().withColumnRenamed("rank", "old_rank")
    return new.ranks().join(old_ranks, "title", "left").select("title", "rank", "old_rank")
