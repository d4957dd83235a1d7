"""Whole jobs: from a dump on storage to an ordered ranking on storage.

Arguments are checked and output paths refused before any data is read, so a
bad call writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.rankmath import (
    DEFAULT_ALPHA,
    DEFAULT_MAX_ROUNDS,
    DEFAULT_ROUNDS,
    DEFAULT_TOLERANCE_PCT,
    check_alpha,
    check_rounds,
)
from linkrank.operators.order import ranking
from linkrank.plans.graphs import dump_graph, read_graph_store, refreshed_graph, stored_graph
from linkrank.plans.pagerank import (
    RankGraph,
    keyed_engine,
    materialize,
    pagerank_fixed,
    run_until_settled,
)
from linkrank.sources.dump import read_dump
from linkrank.sources.export import ranking_export_tsv, ranking_export_tuple
from linkrank.plans.snapshots import RoundWriter
from linkrank.plans.state import has_settled, load_run, rank_resume, rank_resume_converged
from linkrank.sources.state import read_snapshots, round_path, write_round
from linkrank.sources.storage import refuse_existing


def dump_to_ranking(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rounds: int,
    alpha: float = DEFAULT_ALPHA,
    quoted: bool = False,
    format: str | None = None,
) -> DataFrame:
    """Read a dump, rank for `rounds` rounds and write `(title,rank)` lines in rank order.

    Returns the ranking (position, title, rank), the same rows as written.
    """
    rounds = check_rounds(rounds)
    alpha = check_alpha(alpha)
    refuse_existing(spark, output_path)
    graph = dump_graph(read_dump(spark, input_path, format))
    ordered = ranking(pagerank_fixed(graph.rank_graph(), rounds, alpha))
    ranking_export_tuple(ordered, output_path, quoted)
    return ordered


def dump_to_ranking_converged(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    alpha: float,
    state_path: str | None = None,
    sep: str = "\t",
    tolerance_pct: float = DEFAULT_TOLERANCE_PCT,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    format: str | None = None,
) -> DataFrame:
    """Parse, store the graph, rank until settled, write `title<sep>rank` lines.

    The graph goes to `<state_path>/iteration=0` with unset ranks and every
    round's state to `<state_path>/iteration=<k>`; ranking reads only the
    stored graph. state_path defaults to `<output_path>_state`. Returns
    (position, title, rank, rounds, converged).
    """
    alpha = check_alpha(alpha)
    max_rounds = check_rounds(max_rounds, minimum=1)
    if not sep:
        raise ValueError("sep must not be empty")
    state = state_path or f"{output_path.rstrip('/')}_state"
    refuse_existing(spark, output_path)
    refuse_existing(spark, state)

    parsed = dump_graph(read_dump(spark, input_path, format))
    unranked = parsed.adjacency().select(
        "title", "outlinks", F.lit(None).cast("double").alias("rank")
    )
    write_round(unranked, state, 0)

    stored = read_graph_store(spark, round_path(state, 0))
    engine, keys = keyed_engine(stored_graph(stored))
    if engine.n == 0:
        engine.release()
        empty = "position bigint, title string, rank double, rounds int, converged boolean"
        spark.createDataFrame([], "value string").write.text(output_path)
        return spark.createDataFrame([], empty)
    keep = RoundWriter(spark, state, stored, keys)
    run = run_until_settled(
        engine, alpha, tolerance_pct, max_rounds, engine.initial(["rank"]), keep=keep
    )
    engine.release()
    keep.release()
    ordered = ranking(keep.ranks(run.rounds))
    ranking_export_tsv(ordered, output_path, sep)
    return ordered.select(
        "position",
        "title",
        "rank",
        F.lit(run.rounds).cast("int").alias("rounds"),
        F.lit(run.converged).alias("converged"),
    )


def rank_snapshots(
    spark: SparkSession,
    dump: DataFrame,
    base: str,
    rounds: int = DEFAULT_ROUNDS,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Rank a dump and keep every round's state in its own folder under `base`.

    Round 0 is the unranked graph; round k >= 1 holds every vertex with its
    outlinks ([] for ghosts) and rank. Returns all rounds read back as one
    table (title, outlinks, rank, iteration).
    """
    rounds = check_rounds(rounds)
    alpha = check_alpha(alpha)
    refuse_existing(spark, base)
    parsed = dump_graph(dump)
    unranked = parsed.adjacency().select(
        "title", "outlinks", F.lit(None).cast("double").alias("rank")
    )
    write_round(unranked, base, 0)
    stored = read_graph_store(spark, round_path(base, 0))
    engine, keys = keyed_engine(stored_graph(stored))
    if engine.n > 0 and rounds > 0:
        keep = RoundWriter(spark, base, stored, keys)
        engine.run(rounds, [alpha], ["rank"], keep=keep)
        keep.release()
    engine.release()
    return read_snapshots(spark, base)


def ranks_by_rule(
    dump: DataFrame,
    rules: Sequence[str] = ("default", "raw", "mixed"),
    rounds: int = DEFAULT_ROUNDS,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """(title, rank_<rule>...) of one parsed dump under several link rules, in one run.

    The rules' edge tables are tagged and ranked together: every round reads
    all of them once, and each rule keeps its own rank column, null where that
    rule does not rank the title.
    """
    base = dump_graph(dump, rules[0])
    tagged = None
    for i, rule in enumerate(rules):
        edges = (base if i == 0 else base.with_rule(rule)).edges
        part = edges.select("src", "dst", F.lit(i).alias("rule"))
        tagged = part if tagged is None else tagged.unionByName(part)
    pages = materialize(base.pages)
    n = pages.count()
    columns = [f"rank_{rule}" for rule in rules]
    if n == 0:
        schema = ", ".join(["title string"] + [f"{c} double" for c in columns])
        return dump.sparkSession.createDataFrame([], schema)
    engine, keys = keyed_engine(RankGraph(pages, tagged, n, pages_ready=True))
    ranks = materialize(keys.named(engine.run(rounds, [alpha] * len(rules), columns)))
    engine.release()
    return ranks


def variant_rank_comparison(
    dump: DataFrame, rounds: int = DEFAULT_ROUNDS, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """(title, rank_default, rank_raw, rank_mixed): each null where that rule ranks no such title.

    All three link rules are ranked in one run over their tagged edges.
    """
    rounds = check_rounds(rounds)
    alpha = check_alpha(alpha)
    ranks = ranks_by_rule(dump, ("default", "raw", "mixed"), rounds, alpha)
    return ranks.select("title", "rank_default", "rank_raw", "rank_mixed")


def rank_rule_divergence_top(
    dump: DataFrame, k: int = 100, rounds: int = DEFAULT_ROUNDS, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """The k titles whose rank differs most between the three link rules.

    spread is the largest minus the smallest of rank_default, rank_raw and
    rank_mixed, a rule that does not rank the title counting as 0. Rows are
    numbered by spread descending, then title; the top k are kept, chosen by a
    take-ordered that keeps only k rows per partition.
    """
    k = int(k)
    if k < 0:
        raise ValueError(f"k must be >= 0, got {k}")
    compared = variant_rank_comparison(dump, rounds, alpha)
    values = [F.coalesce(F.col(c), F.lit(0.0)) for c in ("rank_default", "rank_raw", "rank_mixed")]
    spread = (F.greatest(*values) - F.least(*values)).alias("spread")
    order = [F.desc("spread"), F.asc("title")]
    best = compared.select("title", "rank_default", "rank_raw", "rank_mixed", spread).orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        "title", "rank_default", "rank_raw", "rank_mixed", "spread",
    )


def ranking_edit_impact(
    dump: DataFrame, edits: DataFrame, rounds: int = DEFAULT_ROUNDS, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """How the edit feed moves titles in the ranking.

    Ranks the dump as stored and the dump with the feed applied, and returns
    (title, rank_before, rank_after, position_before, position_after,
    position_change) per title ranked in either; position_change is
    position_before - position_after, so a positive value means the title
    moved up. The two rankings are merged with one grouped aggregate.
    """
    rounds = check_rounds(rounds)
    alpha = check_alpha(alpha)
    graph = dump_graph(dump)
    before, after = (
        ranking(pagerank_fixed(g.rank_graph(), rounds, alpha)) for g in (graph, refreshed_graph(graph, edits))
    )
    none_d = F.lit(None).cast("double")
    none_l = F.lit(None).cast("bigint")
    tagged = before.select(
        "title", F.col("rank").alias("rank_before"), none_d.alias("rank_after"),
        F.col("position").alias("position_before"), none_l.alias("position_after"),
    ).unionByName(after.select(
        "title", none_d.alias("rank_before"), F.col("rank").alias("rank_after"),
        none_l.alias("position_before"), F.col("position").alias("position_after"),
    ))
    merged = tagged.groupBy("title").agg(
        *[F.max(c).alias(c) for c in ("rank_before", "rank_after", "position_before", "position_after")]
    )
    return merged.withColumn(
        "position_change", (F.col("position_before") - F.col("position_after")).cast("bigint")
    )


def snapshot_resume_round_trip(
    spark: SparkSession, dump: DataFrame, base: str, a: int = 4, b: int = 6, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Rank a dump for `a` rounds, then `b` more from the stored rounds alone.

    All rounds are stored under `base`. Returns (title, rank, iteration) of
    round a + b, equal to one unbroken run however the rounds are split.
    """
    a, b = check_rounds(a), check_rounds(b)
    rank_snapshots(spark, dump, base, a, alpha)
    return rank_resume(spark, base, base, b, alpha)


def finish_converging_run(
    spark: SparkSession, state_path: str, output_path: str, alpha: float, sep: str = "\t"
) -> DataFrame:
    """Continue a broken-off converging run in its own folder and write its ranking.

    A partly stored round is done again, and complete rounds stay as they are.
    A run that had already settled gets no further round. Returns (position,
    title, rank, rounds, converged) as an unbroken run would.
    """
    refuse_existing(spark, output_path)
    if has_settled(spark, state_path):
        run = load_run(spark, state_path)
        done = [F.lit(run.last_round).alias("iteration"), F.lit(True).alias("converged")]
        last = run.last_ranks().select("title", "rank", *done)
    else:
        last = rank_resume_converged(spark, state_path, state_path, alpha)
    end = last.select("iteration", "converged").first()
    ordered = ranking(last.select("title", "rank"))
    ranking_export_tsv(ordered, output_path, sep)
    rounds, converged = (end["iteration"], end["converged"]) if end else (0, False)
    return ordered.select(
        "position", "title", "rank", F.lit(rounds).cast("int").alias("rounds"), F.lit(converged).alias("converged")
    )
