"""Jobs over stored ranking state: resume a run, rank it, or inspect it.

Stored state holds rows (title, outlinks, rank, iteration). Round 0 is the
graph before ranking (pages only, rank null); later rounds also hold ghosts.
Exact copies of a row are counted once. N is the number of distinct titles at
round 0, since later rounds include ghosts; an unset rank means 1/N.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.rankmath import (
    DEFAULT_ALPHA,
    DEFAULT_MAX_ROUNDS,
    DEFAULT_ROUNDS,
    DEFAULT_TOLERANCE_PCT,
    check_alpha,
    check_rounds,
    moved,
)
from linkrank.operators.order import ranking
from linkrank.plans.graphs import stored_graph
from linkrank.plans.pagerank import RankGraph, keyed_engine, materialize, pagerank_fixed, run_until_settled
from linkrank.sources.export import ranking_export_tsv
from linkrank.plans.snapshots import RoundWriter
from linkrank.sources.state import complete_rounds, has_round_folders, read_round, read_state
from linkrank.sources.storage import refuse_existing


def dedup_state(state: DataFrame) -> DataFrame:
    """One row per (iteration, title); rows equal on both are copies of each other."""
    return state.dropDuplicates(["iteration", "title"])


@dataclass
class StoredRun:
    """The last whole round of a stored run: its rows, its number and the run's N."""

    rows: DataFrame
    last_round: int
    n: int

    def last_ranks(self, *columns: str) -> DataFrame:
        """(title, rank, *columns) of the last round, one row per title, an unset rank filled with 1/N."""
        fill = F.lit(1.0 / self.n) if self.n > 0 else F.lit(None).cast("double")
        rank = F.coalesce(F.col("rank"), fill).alias("rank")
        return self.rows.select("title", "rank", *columns).dropDuplicates(["title"]).select("title", rank, *columns)


def load_run(spark: SparkSession, path: str) -> StoredRun:
    """Find a stored run's last round and N.

    With one folder per round, a folder that was not written to its end does
    not count, and only rounds 0 and the last are read. A flat table is
    searched by its iteration column.
    """
    if has_round_folders(spark, path):
        rounds = complete_rounds(spark, path)
        last = rounds[-1] if rounds else -1
        rows = read_round(spark, path, last) if rounds else None
        first = read_round(spark, path, 0) if 0 in rounds else None
    else:
        state = read_state(spark, path)
        last = state.agg(F.max("iteration")).first()[0]
        last = -1 if last is None else int(last)
        rows, first = state.filter(F.col("iteration") == last), state.filter(F.col("iteration") == 0)
    n = first.agg(F.count_distinct("title")).first()[0] if first is not None else 0
    return StoredRun(rows, last, int(n))


def _resume_graph(run: StoredRun) -> tuple[RankGraph, DataFrame, DataFrame]:
    current = materialize(run.last_ranks("outlinks"))
    graph = stored_graph(current.select("title", "outlinks"))
    graph.n = run.n
    return graph, current.select("title", "rank"), current.select("title", "outlinks")


def has_settled(spark: SparkSession, path: str, tolerance_pct: float = DEFAULT_TOLERANCE_PCT) -> bool:
    """Whether no vertex moved in the last complete round under `path`, against the round before it."""
    run = load_run(spark, path)
    if run.last_round < 1:
        return False
    before = StoredRun(read_round(spark, path, run.last_round - 1), run.last_round - 1, run.n)
    old = before.last_ranks().withColumnRenamed("rank", "_old")
    pairs = run.last_ranks().join(old, "title")
    return pairs.filter(moved(F.col("_old"), F.col("rank"), tolerance_pct)).isEmpty()


def rank_resume(
    spark: SparkSession,
    state_path: str,
    output_path: str,
    rounds: int = 1,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Continue a stored run for `rounds` more rounds without the dump.

    Each new round k is written to `<output_path>/iteration=<k>`, after the
    stored ones; output_path may be the stored snapshot folder itself. Returns
    (title, rank, iteration) of round r + rounds.
    """
    rounds = check_rounds(rounds)
    alpha = check_alpha(alpha)
    run = load_run(spark, state_path)
    schema = "title string, rank double, iteration int"
    if run.last_round < 0 or run.n == 0:
        return spark.createDataFrame([], schema)
    graph, start, outlinks = _resume_graph(run)
    last = run.last_round + rounds
    ranks = start
    if rounds:
        engine, keys = keyed_engine(graph)
        keep = RoundWriter(spark, output_path, outlinks, keys)
        engine.run(rounds, [alpha], ["rank"], start=keys.keyed(start, "title"), keep=keep, first_round=run.last_round + 1)
        ranks = keep.ranks(last)
        engine.release()
        keep.release()
    return ranks.select("title", "rank", F.lit(last).cast("int").alias("iteration"))


def rank_resume_converged(
    spark: SparkSession,
    state_path: str,
    output_path: str,
    alpha: float = DEFAULT_ALPHA,
    tolerance_pct: float = DEFAULT_TOLERANCE_PCT,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """Continue a stored run until no vertex moves or round `max_rounds` is done.

    When the stored run already reached max_rounds, no round runs and the
    stored round is returned with converged false. Returns
    (title, rank, iteration, converged).
    """
    alpha = check_alpha(alpha)
    max_rounds = check_rounds(max_rounds, minimum=1)
    run = load_run(spark, state_path)
    schema = "title string, rank double, iteration int, converged boolean"
    if run.last_round < 0 or run.n == 0:
        return spark.createDataFrame([], schema)
    graph, start, outlinks = _resume_graph(run)
    if run.last_round >= max_rounds:
        ranks, last, settled = start, run.last_round, False
    else:
        engine, keys = keyed_engine(graph)
        keep = RoundWriter(spark, output_path, outlinks, keys)
        result = run_until_settled(
            engine, alpha, tolerance_pct, max_rounds, keys.keyed(start, "title"), first_round=run.last_round + 1, keep=keep
        )
        ranks, last, settled = keep.ranks(result.rounds), result.rounds, result.converged
        engine.release()
        keep.release()
    return ranks.select(
        "title", "rank", F.lit(last).cast("int").alias("iteration"), F.lit(settled).alias("converged")
    )


def state_ranking(spark: SparkSession, state_path: str, output_path: str, sep: str = "\t") -> DataFrame:
    """Order the last stored round into the final ranking and write it as text lines."""
    refuse_existing(spark, output_path)
    run = load_run(spark, state_path)
    if run.last_round < 0:
        spark.createDataFrame([], "value string").write.text(output_path)
        return spark.createDataFrame([], "position bigint, title string, rank double")
    ordered = ranking(run.last_ranks())
    ranking_export_tsv(ordered, output_path, sep)
    return ordered


def state_pagerank_fixed(
    spark: SparkSession,
    state_path: str,
    rounds: int = DEFAULT_ROUNDS,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Rank the stored graph of round 0 from scratch; stored ranks are ignored."""
    rounds = check_rounds(rounds)
    alpha = check_alpha(alpha)
    rows = dedup_state(read_state(spark, state_path)).filter(F.col("iteration") == 0)
    return pagerank_fixed(stored_graph(rows.select("title", "outlinks")), rounds, alpha)


def state_movement(state: DataFrame, tolerance_pct: float = DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """(iteration, n_compared, n_moved) for each stored round k >= 1 whose round k-1 is stored."""
    rows = dedup_state(state)
    rounds = rows.select("iteration").distinct()
    wanted = rounds.join(
        rounds.select((F.col("iteration") + 1).alias("iteration")), "iteration"
    ).filter(F.col("iteration") >= 1)
    ranked = rows.filter(F.col("rank").isNotNull()).select("iteration", "title", "rank")
    previous = ranked.select(
        (F.col("iteration") + 1).alias("iteration"), "title", F.col("rank").alias("_old")
    )
    pairs = ranked.join(previous, ["iteration", "title"])
    counts = pairs.groupBy("iteration").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if(moved(F.col("_old"), F.col("rank"), tolerance_pct)).alias("n_moved"),
    )
    return wanted.join(counts, "iteration", "left").select(
        F.col("iteration").cast("int").alias("iteration"),
        F.coalesce("n_compared", F.lit(0)).cast("bigint").alias("n_compared"),
        F.coalesce("n_moved", F.lit(0)).cast("bigint").alias("n_moved"),
    )
