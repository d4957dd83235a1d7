"""Iterative ranking over a prepared edge table.

Preparation runs once per graph:

* out-degrees are counted with one grouped aggregate;
* a source with more edges than an average partition (total / P, P the
  shuffle partitions) is *hot*. There are fewer than P hot sources by
  construction, so their ranks can always be broadcast;
* cold edges are hash-partitioned by source, given their degree inside each
  partition and persisted, so no round moves or sorts them again; hot edges
  are spread over all partitions and checkpointed on their own.

Each round is then one plan: cold edges join the previous ranks by source in
a shuffled hash join (only the ranks move, hashed per partition), hot edges
join a broadcast of the hot sources' ranks, every page adds a 0.0 share, and
one grouped sum with map-side partial aggregation produces the new ranks. The
new ranks are checkpointed (or written as a snapshot) so lineage never grows
past one round and a lost executor costs one round at most. Only scalars such
as N and the count of moving vertices reach the driver.

Whole runs rank short keys in place of titles (see linkrank.plans.keys) and name
the ranks at their end.

Several jump probabilities can share one run: each gets its own rank column,
and every round still reads the edges once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions.rankmath import (
    DEFAULT_ALPHA,
    DEFAULT_MAX_ROUNDS,
    DEFAULT_ROUNDS,
    DEFAULT_TOLERANCE_PCT,
    check_alpha,
    check_rounds,
    jump_rank,
    moved,
)
from linkrank.operators.rank import rank_contributions
from linkrank.plans.keys import TitleKeys, title_keys
from linkrank.sources.storage import materialize

RANKS_SCHEMA = T.StructType(
    [T.StructField("title", T.StringType()), T.StructField("rank", T.DoubleType())]
)


@dataclass
class RankGraph:
    """What a ranking run needs.

    pages: (title) distinct; every page is ranked in every round, inlinks or not.
    edges: (src, dst); parallel edges and self-loops are allowed and each row
           carries a share; deg(u) is the number of u's rows. A `weight` column
           goes along with the links but does not change ranks.
    n:     the divisor N; None counts the pages.
    pages_ready: the pages are already materialised (and n given), so several
           runs over one page table do not copy it again.
    """

    pages: DataFrame
    edges: DataFrame
    n: int | None = None
    pages_ready: bool = False


def _partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


class RankEngine:
    """A graph prepared for repeated rounds; see the module docstring for the plan.

    hot_degree fixes the hot threshold instead of total / P (mainly for tests);
    at most total / hot_degree sources are then hot.
    """

    def __init__(self, graph: RankGraph, hot_degree: int | None = None):
        self.spark = graph.edges.sparkSession
        partitions = _partitions(self.spark)
        ready = graph.pages_ready and graph.n is not None
        self.pages = graph.pages.select("title") if ready else materialize(graph.pages.select("title"))
        self.n = int(graph.n) if graph.n is not None else self.pages.count()
        # The edge table is used three times below; it is kept for the duration
        # of preparation. Its lineage reaches back only to the caller's input,
        # which the graph builders materialise.
        self.ruled = "rule" in graph.edges.columns
        keys = ["src", "rule"] if self.ruled else ["src"]
        self.weights = [c for c in graph.edges.columns if c == "weight"]
        carried = keys[1:] + self.weights
        edges = graph.edges.select("src", "dst", *carried).persist(StorageLevel.MEMORY_AND_DISK)
        stats = (
            edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
            .agg(F.sum("deg").alias("total"), F.max("deg").alias("top"))
            .first()
        )
        total, top = int(stats["total"] or 0), int(stats["top"] or 0)
        threshold = hot_degree if hot_degree is not None else total // partitions
        self.hot = None
        self.hot_titles = None
        cold = edges
        if top > threshold:
            # Fewer than `partitions` sources can each hold more than total / partitions
            # edges, which bounds what is broadcast here and in every round.
            hot = materialize(
                edges.groupBy(F.col("src").alias("title"))
                .agg(F.count(F.lit(1)).alias("deg"))
                .filter(F.col("deg") > threshold)
            )
            self.hot_titles = hot.select("title")
            if self.ruled:
                # Degrees per (source, rule) of the few hot sources: at most
                # `partitions` times the number of rules rows.
                hot = materialize(
                    edges.join(F.broadcast(self.hot_titles), F.col("src") == F.col("title"))
                    .groupBy(F.col("src").alias("title"), "rule")
                    .agg(F.count(F.lit(1)).alias("deg"))
                )
            on = [F.col("src") == F.col("title")] + ([edges["rule"] == hot["rule"]] if self.ruled else [])
            self.hot = materialize(
                edges.join(F.broadcast(hot), on)
                .select("src", "dst", "deg", *[edges[k] for k in carried])
                .repartition(partitions, "src", "dst")
            )
            cold = edges.join(F.broadcast(self.hot_titles), F.col("src") == F.col("title"), "left_anti")
        # Cold edges: hash-partitioned by source once, each row with its source's
        # degree counted inside the partition, and kept in memory or on local disk.
        # A lost block is rebuilt from the edges' own short lineage.
        self.cold = (
            cold.repartition(partitions, "src")
            .withColumn("deg", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self.cold.count()
        edges.unpersist()

    def release(self) -> None:
        """Drop the cached edges once the ranks of interest are materialised."""
        self.cold.unpersist()

    def initial(self, columns: Sequence[str]) -> DataFrame:
        """Round 0: every page at 1/N in each rank column."""
        return self.pages.select("title", *[F.lit(1.0 / self.n).alias(c) for c in columns])

    def along(self, values: DataFrame) -> DataFrame:
        """(src, dst, ...): the links of every source in `values` (title, ...), with its other columns.

        Only `values` moves to meet the links.
        """
        columns = ["src", "dst", *self.weights, *[c for c in values.columns if c != "title"]]
        found = self.cold.join(values.hint("shuffle_hash"), F.col("src") == F.col("title")).select(*columns)
        if self.hot is None:
            return found
        hot = values.join(F.broadcast(self.hot_titles), "title")
        return found.unionByName(self.hot.join(F.broadcast(hot), F.col("src") == F.col("title")).select(*columns))

    def contributions(self, ranks: DataFrame) -> DataFrame:
        """(src, dst, share): what every edge of a source in `ranks` (title, rank) carries."""
        shares = rank_contributions(self.cold, ranks.hint("shuffle_hash"))
        if self.hot is None:
            return shares
        hot_ranks = ranks.join(F.broadcast(self.hot_titles), "title")
        return shares.unionByName(rank_contributions(self.hot, F.broadcast(hot_ranks)))

    def step(self, ranks: DataFrame, alphas: Sequence[float], columns: Sequence[str]) -> DataFrame:
        """One round from `ranks` (title, *columns) to the next round's ranks."""

        def shares(joined: DataFrame) -> DataFrame:
            # With rules, column i takes only the shares of rule i. Its sum stays
            # null for a title that no page and no rule-i edge gives a share.
            values = [F.col(c) / F.col("deg") for c in columns]
            if self.ruled:
                values = [F.when(F.col("rule") == i, value) for i, value in enumerate(values)]
            return joined.select(F.col("dst").alias("title"), *[v.alias(c) for v, c in zip(values, columns)])

        previous = ranks.select("title", *columns)
        # Only the ranks move to meet the edges; they are the hashed build side.
        parts = [shares(self.cold.join(previous.hint("shuffle_hash"), F.col("src") == F.col("title")))]
        if self.hot is not None:
            hot_ranks = previous.join(F.broadcast(self.hot_titles), "title")
            parts.append(shares(self.hot.join(F.broadcast(hot_ranks), F.col("src") == F.col("title"))))
        parts.append(self.pages.select("title", *[F.lit(0.0).alias(c) for c in columns]))
        received = parts[0]
        for part in parts[1:]:
            received = received.unionByName(part)
        inflow = received.groupBy("title").agg(*[F.sum(c).alias(c) for c in columns])
        return inflow.select("title", *[jump_rank(a, self.n, F.col(c)).alias(c) for a, c in zip(alphas, columns)])

    def run(
        self,
        rounds: int,
        alphas: Sequence[float],
        columns: Sequence[str],
        start: DataFrame | None = None,
        keep: Callable[[int, DataFrame], DataFrame] | None = None,
        first_round: int = 1,
    ) -> DataFrame:
        """Run `rounds` rounds; `keep(k, ranks)` materialises round k (default: checkpoint)."""
        ranks = start if start is not None else self.initial(columns)
        for k in range(first_round, first_round + rounds):
            new = self.step(ranks, alphas, columns)
            ranks = keep(k, new) if keep is not None else materialize(new)
        return ranks


def keyed_engine(graph: RankGraph, hot_degree: int | None = None) -> tuple[RankEngine, TitleKeys]:
    """The graph prepared with keys in place of its titles, and the keys to name the ranks again."""
    pages, edges = graph.pages.select("title"), graph.edges.persist(StorageLevel.MEMORY_AND_DISK)
    keys = title_keys(pages.unionByName(edges.select(F.explode(F.array("src", "dst")).alias("title"))))
    short = RankGraph(keys.keyed(pages, "title"), keys.keyed(edges, "src", "dst"), graph.n, graph.pages_ready)
    engine = RankEngine(short, hot_degree)
    edges.unpersist()
    return engine, keys


def empty_ranks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RANKS_SCHEMA)


def pagerank_fixed(
    graph: RankGraph,
    rounds: int = DEFAULT_ROUNDS,
    alpha: float = DEFAULT_ALPHA,
    hot_degree: int | None = None,
) -> DataFrame:
    """(title, rank) after a fixed number of rounds; round 0 gives each page 1/N."""
    alpha = check_alpha(alpha)
    rounds = check_rounds(rounds)
    if rounds == 0:
        # Round 0 needs only the pages and N, not a prepared edge table.
        pages = graph.pages.select("title") if graph.pages_ready else materialize(graph.pages.select("title"))
        n = int(graph.n) if graph.n is not None else pages.count()
        if n == 0:
            return empty_ranks(graph.edges.sparkSession)
        return pages.select("title", F.lit(1.0 / n).alias("rank"))
    engine, keys = keyed_engine(graph, hot_degree)
    if engine.n == 0:
        engine.release()
        return empty_ranks(engine.spark)
    ranks = materialize(keys.named(engine.run(rounds, [alpha], ["rank"])))
    engine.release()
    return ranks


def round_shares(graph: RankGraph, k: int, alpha: float = DEFAULT_ALPHA) -> tuple[DataFrame, DataFrame, int]:
    """The (src, dst, share) rows that follow round k, with the pages and N."""
    alpha, k = check_alpha(alpha), check_rounds(k)
    engine = RankEngine(graph)
    if engine.n == 0:
        shares = engine.spark.createDataFrame([], "src string, dst string, share double")
    else:
        shares = materialize(engine.contributions(engine.run(k, [alpha], ["rank"])))
    engine.release()
    return shares, engine.pages, engine.n


def pagerank_alpha_sweep(
    graph: RankGraph,
    alphas: Sequence[float] = (0.15, 0.5, 0.85),
    rounds: int = DEFAULT_ROUNDS,
    hot_degree: int | None = None,
) -> DataFrame:
    """(alpha, title, rank) for several jump probabilities in one run over the edges."""
    values = []
    for a in alphas:
        a = check_alpha(a)
        if a not in values:
            values.append(a)
    rounds = check_rounds(rounds)
    spark = graph.edges.sparkSession
    schema = "alpha double, title string, rank double"
    if not values:
        return spark.createDataFrame([], schema)
    engine, keys = keyed_engine(graph, hot_degree)
    if engine.n == 0:
        engine.release()
        return spark.createDataFrame([], schema)
    columns = [f"rank_{i}" for i in range(len(values))]
    ranks = materialize(keys.named(engine.run(rounds, values, columns)))
    engine.release()
    tagged = F.array(
        *[F.struct(F.lit(a).alias("alpha"), F.col(c).alias("rank")) for a, c in zip(values, columns)]
    )
    return ranks.select("title", F.explode(tagged).alias("r")).select(
        F.col("r.alpha").alias("alpha"), "title", F.col("r.rank").alias("rank")
    )


def beside_old_ranks(new: DataFrame, old: DataFrame) -> DataFrame:
    """Every row of `new` (title, rank) with that of the round before, as new.* and old.*.

    The old ranks keep their column names until they have met the new ones.
    They are then shuffled once a round, for the links and for this join.
    """
    return new.alias("new").join(old.select("title", "rank").alias("old"), F.col("new.title") == F.col("old.title"), "left")


@dataclass
class SettledRun:
    ranks: DataFrame
    rounds: int
    converged: bool


def run_until_settled(
    engine: RankEngine,
    alpha: float,
    tolerance_pct: float,
    max_rounds: int,
    start: DataFrame,
    first_round: int = 1,
    keep: Callable[[int, DataFrame], DataFrame] | None = None,
) -> SettledRun:
    """Rounds first_round.. until none moves or round max_rounds is done.

    The moved count is observed while a round is materialised: the new ranks
    meet the old ones (only the old ranks move) and an observed aggregate
    counts the vertices that moved, so no separate job compares the rounds.
    Only whether the count is zero decides the stop, which a retried task
    cannot change.
    """
    ranks = start
    k = first_round - 1
    converged = False
    while k < max_rounds:
        k += 1
        counted = Observation(f"moved_{k}_{id(engine)}")
        new = (
            beside_old_ranks(engine.step(ranks, [alpha], ["rank"]), ranks)
            .observe(
                counted,
                F.count_if(
                    F.col("old.rank").isNotNull() & moved(F.col("old.rank"), F.col("new.rank"), tolerance_pct)
                ).alias("n_moved"),
            )
            .select("new.title", "new.rank")
        )
        ranks = keep(k, new) if keep is not None else materialize(new)
        if int(counted.get["n_moved"]) == 0:
            converged = True
            break
    return SettledRun(ranks, k, converged)


def pagerank_converged(
    graph: RankGraph,
    alpha: float,
    tolerance_pct: float = DEFAULT_TOLERANCE_PCT,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    hot_degree: int | None = None,
) -> DataFrame:
    """(title, rank, rounds, converged): rank until no vertex moves or max_rounds.

    A vertex moves when 100 * |old - new| / old > tolerance_pct; only vertices
    ranked in both rounds are compared, so ghosts new in round 1 never move.
    """
    alpha = check_alpha(alpha)
    max_rounds = check_rounds(max_rounds, minimum=1)
    engine, keys = keyed_engine(graph, hot_degree)
    if engine.n == 0:
        engine.release()
        return engine.spark.createDataFrame([], "title string, rank double, rounds int, converged boolean")
    run = run_until_settled(engine, alpha, tolerance_pct, max_rounds, engine.initial(["rank"]))
    engine.release()
    return materialize(keys.named(run.ranks)).select(
        "title", "rank", F.lit(run.rounds).cast("int").alias("rounds"), F.lit(run.converged).alias("converged")
    )


def rank_trace(
    graph: RankGraph,
    rounds: int = DEFAULT_ROUNDS,
    alpha: float = DEFAULT_ALPHA,
    tolerance_pct: float = DEFAULT_TOLERANCE_PCT,
    hot_degree: int | None = None,
) -> DataFrame:
    """(round, n_vertices, rank_sum, min_rank, max_rank, n_moved) for rounds 1..rounds."""
    alpha = check_alpha(alpha)
    rounds = check_rounds(rounds)
    spark = graph.edges.sparkSession
    schema = "round int, n_vertices bigint, rank_sum double, min_rank double, max_rank double, n_moved bigint"
    if rounds == 0:
        return spark.createDataFrame([], schema)
    engine, _ = keyed_engine(graph, hot_degree)
    if engine.n == 0:
        engine.release()
        return spark.createDataFrame([], schema)
    # Each round's figures are observed while the round is checkpointed: the
    # metrics sit in the job's final stage, whose partitions count once.
    observed = []
    previous = [engine.initial(["rank"])]

    def keep(k: int, new: DataFrame) -> DataFrame:
        figures = Observation(f"trace_{k}_{id(engine)}")
        done = materialize(
            beside_old_ranks(new, previous[0])
            .observe(
                figures,
                F.count(F.lit(1)).alias("n_vertices"),
                F.sum("new.rank").alias("rank_sum"),
                F.min("new.rank").alias("min_rank"),
                F.max("new.rank").alias("max_rank"),
                F.count_if(
                    F.col("old.rank").isNotNull() & moved(F.col("old.rank"), F.col("new.rank"), tolerance_pct)
                ).alias("n_moved"),
            )
            .select("new.title", "new.rank")
        )
        observed.append((k, figures.get))
        previous[0] = done
        return done

    engine.run(rounds, [alpha], ["rank"], start=previous[0], keep=keep)
    engine.release()
    rows = [
        (k, int(m["n_vertices"]), float(m["rank_sum"]), float(m["min_rank"]), float(m["max_rank"]), int(m["n_moved"]))
        for k, m in observed
    ]
    return spark.createDataFrame(rows, schema)
