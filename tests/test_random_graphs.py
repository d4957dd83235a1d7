"""The rank engine against a direct Python statement of the model on random graphs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.plans.pagerank import RankGraph, pagerank_converged, pagerank_fixed

TITLES = [f"t{i}" for i in range(8)]


def brute_force(pages, edges, rounds, alpha):
    """Ranks after `rounds` rounds, written out loop by loop."""
    n = len(pages)
    deg = {}
    for src, _ in edges:
        deg[src] = deg.get(src, 0) + 1
    ranks = {p: 1.0 / n for p in pages}
    for _ in range(rounds):
        inflow = {p: 0.0 for p in pages}
        for src, dst in edges:
            if src in ranks:
                inflow[dst] = inflow.get(dst, 0.0) + ranks[src] / deg[src]
        ranks = {v: alpha / n + (1 - alpha) * s for v, s in inflow.items()}
    return ranks


def brute_force_settled(pages, edges, alpha, tol=0.5, cap=10):
    previous = brute_force(pages, edges, 0, alpha)
    for k in range(1, cap + 1):
        current = brute_force(pages, edges, k, alpha)
        moved = 0
        for title, old in previous.items():
            if title in current:
                new = current[title]
                moved += (new != 0) if old == 0 else (100 * abs(old - new) / old > tol)
        if moved == 0:
            return current, k, True
        previous = current
    return previous, cap, False


graphs = st.tuples(
    st.lists(st.sampled_from(TITLES[:6]), min_size=1, max_size=6, unique=True),
    st.lists(st.tuples(st.sampled_from(TITLES[:6]), st.sampled_from(TITLES)), max_size=20),
    st.integers(min_value=0, max_value=6),
    st.sampled_from([0.0, 0.15, 0.5, 1.0]),
)


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(graphs)
def test_fixed_rounds_match_the_model(spark, graph):
    pages, edges, rounds, alpha = graph
    edges = [(s, d) for s, d in edges if s in pages]
    want = brute_force(pages, edges, rounds, alpha)
    g = RankGraph(
        spark.createDataFrame([(p,) for p in pages], "title string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    got = {r.title: r.rank for r in pagerank_fixed(g, rounds, alpha).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[t], want[t], rel_tol=1e-12, abs_tol=1e-15) for t in want)


@settings(max_examples=4, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(graphs)
def test_settling_matches_the_model(spark, graph):
    pages, edges, _, alpha = graph
    edges = [(s, d) for s, d in edges if s in pages]
    want, rounds, settled = brute_force_settled(pages, edges, alpha)
    g = RankGraph(
        spark.createDataFrame([(p,) for p in pages], "title string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    rows = pagerank_converged(g, alpha).collect()
    assert {r.rounds for r in rows} == {rounds} and {r.converged for r in rows} == {settled}
    got = {r.title: r.rank for r in rows}
    assert set(got) == set(want)
    assert all(math.isclose(got[t], want[t], rel_tol=1e-12, abs_tol=1e-15) for t in want)
