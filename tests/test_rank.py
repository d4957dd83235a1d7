"""Ranking on small graphs whose ranks were worked out in exact fractions."""

import math

import pytest
from wiki_lines import dump_of, page
from pyspark.sql import functions as F

from linkrank.plans.graphs import dump_graph
from linkrank.plans.pagerank import (
    RankEngine,
    RankGraph,
    pagerank_alpha_sweep,
    pagerank_converged,
    pagerank_fixed,
    rank_trace,
    round_shares,
)

# Pages A->B,C; B->C,X; C->A; D->C; E without links. X has no page; N = 5.
MIXED = [
    page("A", "[[B]][[C]]"),
    page("B", "[[C]][[X]]"),
    page("C", "[[A]]"),
    page("D", "[[C]]"),
    page("E", "no links"),
]

# Expected ranks of the mixed graph: (alpha, rounds) -> {title: rank}.
MIXED_RANKS = {
    (0.15, 1): {"A": 0.2, "B": 0.115, "C": 0.37, "D": 0.03, "E": 0.03, "X": 0.115},
    (0.15, 2): {"A": 0.3445, "B": 0.115, "C": 0.189375, "D": 0.03, "E": 0.03, "X": 0.078875},
    (0.15, 3): {"A": 0.19096875, "B": 0.1764125, "C": 0.2507875, "D": 0.03, "E": 0.03, "X": 0.078875},
    (0.15, 10): {
        "A": 0.189110059448, "B": 0.111679144357, "C": 0.185034991436,
        "D": 0.03, "E": 0.03, "X": 0.0778558470791,
    },
    (0.5, 6): {
        "A": 0.2224609375, "B": 0.1556640625, "C": 0.2447265625,
        "D": 0.1, "E": 0.1, "X": 0.1390625,
    },
}


def _graph(spark, lines):
    return dump_graph(dump_of(spark, lines)).rank_graph()


def _ranks(df):
    return {r.title: r.rank for r in df.collect()}


def _close(got, want, tol=1e-11):
    assert set(got) == set(want)
    for title, value in want.items():
        assert math.isclose(got[title], value, abs_tol=tol), (title, got[title], value)


@pytest.mark.parametrize("alpha,rounds", sorted(MIXED_RANKS))
def test_mixed_graph_ranks(spark, alpha, rounds):
    _close(_ranks(pagerank_fixed(_graph(spark, MIXED), rounds, alpha)), MIXED_RANKS[(alpha, rounds)])


def test_zero_rounds_gives_pages_only(spark):
    got = _ranks(pagerank_fixed(_graph(spark, MIXED), 0))
    _close(got, {t: 0.2 for t in "ABCDE"})


def test_hot_sources_give_the_same_ranks(spark):
    graph = _graph(spark, MIXED)
    cold = _ranks(pagerank_fixed(graph, 10, 0.15))
    hot = _ranks(pagerank_fixed(graph, 10, 0.15, hot_degree=1))
    _close(hot, cold, 1e-15)


def test_ranks_do_not_depend_on_partition_count(spark):
    graph = _graph(spark, MIXED)
    before = _ranks(pagerank_fixed(graph, 10))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = _ranks(pagerank_fixed(_graph(spark, list(reversed(MIXED))), 10))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    _close(after, before, 1e-15)


@pytest.mark.parametrize(
    "lines,alpha,rounds,converged,want",
    [
        (MIXED, 0.15, 10, False, MIXED_RANKS[(0.15, 10)]),
        (MIXED, 0.5, 6, True, MIXED_RANKS[(0.5, 6)]),
        ([page("A", "[[B]]"), page("B", "[[C]]"), page("C", "[[A]]")], 0.15, 1, True,
         {t: 1 / 3 for t in "ABC"}),
        ([page("A", "[[B]]"), page("B", "")], 0.15, 3, True, {"A": 0.075, "B": 0.13875}),
        ([page("A", "[[B]]"), page("B", "")], 0.0, 3, True, {"A": 0.0, "B": 0.0}),
        ([page("A", "[[X]]")], 1.0, 1, True, {"A": 1.0, "X": 1.0}),
    ],
)
def test_stopping_rule(spark, lines, alpha, rounds, converged, want):
    rows = pagerank_converged(_graph(spark, lines), alpha).collect()
    assert {r.rounds for r in rows} == {rounds}
    assert {r.converged for r in rows} == {converged}
    _close({r.title: r.rank for r in rows}, want)


def test_invalid_arguments_raise(spark):
    graph = _graph(spark, MIXED)
    with pytest.raises(ValueError):
        pagerank_fixed(graph, -1)
    with pytest.raises(ValueError):
        pagerank_fixed(graph, 1, 1.5)
    with pytest.raises(ValueError):
        pagerank_converged(graph, 0.5, max_rounds=0)
    with pytest.raises(ValueError):
        pagerank_alpha_sweep(graph, [0.2, -0.1])


def test_empty_dump_ranks_nothing(spark):
    graph = _graph(spark, ["<mediawiki>", ""])
    assert pagerank_fixed(graph, 3).count() == 0
    assert pagerank_converged(graph, 0.5).count() == 0


def test_alpha_sweep_equals_separate_runs(spark):
    graph = _graph(spark, MIXED)
    sweep = pagerank_alpha_sweep(graph, [0.15, 0.5, 0.15], 6).collect()
    assert {r.alpha for r in sweep} == {0.15, 0.5}
    for alpha in (0.15, 0.5):
        alone = _ranks(pagerank_fixed(graph, 6, alpha))
        _close({r.title: r.rank for r in sweep if r.alpha == alpha}, alone, 1e-15)


def test_trace_obeys_the_mass_law(spark):
    graph = _graph(spark, MIXED)
    alpha, n = 0.15, 5
    trace = {r.round: r for r in rank_trace(graph, 10, alpha).collect()}
    assert sorted(trace) == list(range(1, 11))
    engine = RankEngine(graph)
    previous = engine.initial(["rank"])
    for k in range(1, 11):
        new = engine.run(1, [alpha], ["rank"], start=previous, first_round=k)
        sources = graph.edges.select("src").distinct()
        sending = previous.join(sources, F.col("title") == F.col("src")).agg(F.sum("rank")).first()[0]
        row = trace[k]
        assert row.n_vertices == 6
        assert math.isclose(row.rank_sum, alpha * 6 / n + (1 - alpha) * sending, abs_tol=1e-12)
        assert row.min_rank >= alpha / n - 1e-15
        previous = new


def test_rounds_split_in_two_equal_one_run(spark):
    graph = _graph(spark, MIXED)
    engine = RankEngine(graph)
    first = engine.run(4, [0.15], ["rank"])
    resumed = engine.run(3, [0.15], ["rank"], start=first, first_round=5)
    _close(_ranks(resumed), _ranks(pagerank_fixed(graph, 7)), 1e-15)


def test_graph_not_from_a_dump(spark):
    pages = spark.createDataFrame([("a",), ("b",)], "title string")
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "a")], "src string, dst string")
    got = _ranks(pagerank_fixed(RankGraph(pages, edges), 1, 0.15))
    _close(got, {"a": 0.075 + 0.85 * 0.5, "b": 0.075 + 0.85 * 0.5})


def test_hot_path_on_a_real_dump(spark, data_root):
    from linkrank.sources.dump import read_dump

    graph = dump_graph(read_dump(spark, f"{data_root}/sf0.001/wiki_dump.parquet")).rank_graph()
    cold = _ranks(pagerank_fixed(graph, 5))
    engine = RankEngine(graph, hot_degree=20)
    assert engine.hot is not None and engine.hot_titles.count() > 1
    engine.release()
    hot = _ranks(pagerank_fixed(graph, 5, hot_degree=20))
    assert set(hot) == set(cold)
    assert all(math.isclose(hot[t], cold[t], rel_tol=1e-12) for t in cold)


def test_fused_rules_equal_separate_runs_also_when_hot(spark):
    from pyspark.sql import functions as F

    lines = MIXED + [page("F", "[[ A ]][[A]][[ B]][[B]][[X]]"), page(" G ", "[[ G ]][[G]][[ C]]")]
    base = dump_graph(dump_of(spark, lines))
    rules = ["default", "raw", "mixed"]
    graphs = [base if i == 0 else base.with_rule(r) for i, r in enumerate(rules)]
    alone = [_ranks(pagerank_fixed(g.rank_graph(), 4)) for g in graphs]
    tagged = None
    for i, g in enumerate(graphs):
        part = g.edges.select("src", "dst", F.lit(i).alias("rule"))
        tagged = part if tagged is None else tagged.unionByName(part)
    for hot in (None, 1):
        engine = RankEngine(RankGraph(base.pages, tagged), hot_degree=hot)
        fused = engine.run(4, [0.15] * 3, ["r0", "r1", "r2"]).collect()
        engine.release()
        for i, want in enumerate(alone):
            got = {r.title: r[f"r{i}"] for r in fused if r[f"r{i}"] is not None}
            _close(got, want, 1e-15)


def test_shares_of_a_round_are_the_same_for_hot_and_cold_sources(spark):
    shares, pages, n = round_shares(_graph(spark, MIXED), 0)
    got = {(r.src, r.dst): r.share for r in shares.collect()}
    _close(got, {("A", "B"): 0.1, ("A", "C"): 0.1, ("B", "C"): 0.1, ("B", "X"): 0.1, ("C", "A"): 0.2, ("D", "C"): 0.2})
    assert n == 5 and {r.title for r in pages.collect()} == set("ABCDE")
    for hot_degree in (1, 100):
        engine = RankEngine(_graph(spark, MIXED), hot_degree)
        assert (engine.hot is not None) == (hot_degree == 1)
        _close({(r.src, r.dst): r.share for r in engine.contributions(engine.initial(["rank"])).collect()}, got)
        engine.release()


def test_a_dump_without_pages_has_no_shares(spark):
    shares, pages, n = round_shares(_graph(spark, ["<siteinfo>"]), 2)
    assert (shares.count(), pages.count(), n) == (0, 0, 0)
