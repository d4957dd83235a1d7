"""Communities, related titles and the word index against plain restatements."""

import random
from collections import defaultdict

import pytest
from wiki_lines import dump_of, page

from linkrank.operators.related import related_pages
from linkrank.plans.communities import link_communities
from linkrank.plans.graphs import dump_graph
from linkrank.plans.pagerank import pagerank_fixed


def _plain_modularity(pairs, community):
    inside, ends = defaultdict(int), defaultdict(int)
    for a, b in pairs:
        ends[community[a]] += 1
        ends[community[b]] += 1
        inside[community[a]] += community[a] == community[b]
    return sum(inside[c] / len(pairs) - (n / (2 * len(pairs))) ** 2 for c, n in ends.items())


def test_planted_communities_are_found(spark):
    draw, lines = random.Random(4), [page("Alone", ""), page("x1", "[[x2]]")]
    for group in "abcd":
        for i in range(12):
            near = draw.sample(range(12), 6)
            lines.append(page(f"{group}{i:02}", "".join(f"[[{group}{j:02}]]" for j in near)))
    lines += [page("a00", "[[b00]]"), page("b01", "[[c01]]"), page("c02", "[[d02]]")]
    graph = dump_graph(dump_of(spark, lines + lines[:9]))
    rows = link_communities(graph).collect()
    community = {row["title"]: row["community"] for row in rows}
    assert len(rows) == len(community) == 51
    assert all(community[f"{g}{i:02}"] == f"{g}00" for g in "abcd" for i in range(12))
    assert community["Alone"] == "Alone" and community["x1"] == community["x2"] == "x1"
    assert {row["n_titles"] for row in rows} == {1, 2, 12}
    pairs = {tuple(sorted((e["src"], e["dst"]))) for e in graph.edges.collect()}
    assert all(row["modularity"] == pytest.approx(_plain_modularity(pairs, community)) for row in rows)


def test_communities_without_links(spark):
    rows = link_communities(dump_graph(dump_of(spark, [page("A", "[[A]]"), page("B", "")]))).collect()
    assert sorted(map(tuple, rows)) == [("A", "A", 1, None), ("B", "B", 1, None)]
    assert link_communities(dump_graph(dump_of(spark, []))).collect() == []


def test_related_pages_are_within_their_error(spark):
    draw = random.Random(8)
    edges = {(f"p{i}", f"t{draw.randrange(40)}") for i in range(300) for _ in range(draw.choice([1, 2, 5, 12]))}
    edges |= {("all", f"t{i}") for i in range(1500)} | {(f"q{i}", "t0") for i in range(2500)}
    ahead, back = defaultdict(set), defaultdict(set)
    for src, dst in edges:
        ahead[src].add(dst)
        back[dst].add(src)
    found = defaultdict(dict)
    for row in related_pages(spark.createDataFrame(sorted(edges), "src string, dst string"), k=5).collect():
        assert row["other"] not in found[row["title"]] and row["other"] != row["title"]
        found[row["title"]][row["other"]] = row["score"]
    for title, sources in back.items():
        exact = defaultdict(float)
        for src in sources:
            for other in ahead[src] - {title}:
                exact[other] += 1 / len(ahead[src]) / len(sources)
        listed = found[title]
        assert len(listed) <= 5 and all(exact[o] - 0.001 <= score <= exact[o] + 1e-12 for o, score in listed.items())
        lowest = min(listed.values()) if len(listed) == 5 else 0
        assert all(score <= lowest + 0.001 for other, score in exact.items() if other not in listed)
