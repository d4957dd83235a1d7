"""Small wikis, made up for these tests, whose results were worked out by hand."""

import datetime as dt
from collections import defaultdict

from wiki_lines import dump_of, page

from linkrank import catalog
from linkrank.operators.categories import category_ranking
from linkrank.operators.changes import link_changes
from linkrank.operators.edits import dump_apply_edits
from linkrank.operators.graph import duplicate_titles, graph_summary
from linkrank.operators.repairs import link_repairs
from linkrank.plans.distance import click_distance
from linkrank.plans.graphs import dump_graph

WIKI = [
    page("A", "[[B]][[Category:X]]"),
    page(" A ", "[[C]]"),
    page("B", "[[C]][[B]][[Category:X]][[Category:x]]"),
    page("C", "[[Ghost]]"),
    page("D", "[[A]]"),
    page("E", ""),
    page("E", ""),
    "<siteinfo>",
]


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_members_are_ranked_within_their_category(spark):
    ranks = spark.createDataFrame([("A", 0.1), ("B", 0.3), ("C", 0.9), ("Category:X", 0.5)], "title string, rank double")
    got = _rows(category_ranking(dump_graph(dump_of(spark, WIKI)).edges, ranks))
    assert got == [("Category:X", 1, "B", 0.3), ("Category:X", 2, "A", 0.1), ("Category:x", 1, "B", 0.3)]


def test_click_distances(spark):
    graph = dump_graph(dump_of(spark, WIKI))
    want = {"D": 0, "A": 1, "B": 2, "C": 2, "Category:X": 2, "Category:x": 3, "Ghost": 3, "E": None}
    rows = click_distance(graph, "D").collect()
    assert {row["title"]: row["distance"] for row in rows} == want and len(rows) == len(want)
    assert {row["title"] for row in rows if not row["is_page"]} == {"Category:X", "Category:x", "Ghost"}
    assert {row["distance"] for row in click_distance(graph, "absent").collect()} == {None}


def test_distances_of_a_long_chain(spark):
    chain = [page(str(i), f"[[{i + 1}]]") for i in range(20)]
    got = {row["title"]: row["distance"] for row in click_distance(dump_graph(dump_of(spark, chain)), "0").collect()}
    assert got == {str(i): i for i in range(21)}


def test_distances_equal_a_plain_search(spark, data_root):
    folder = f"{data_root}/sf0.001"
    links = defaultdict(list)
    for row in catalog.link_edges(spark, folder).collect():
        links[row["src"]].append(row["dst"])
    want, level = {"Project:Sandbox": 0}, ["Project:Sandbox"]
    while level:
        reached = {dst for src in level for dst in links[src]} - want.keys()
        want |= dict.fromkeys(reached, want[level[0]] + 1)
        level = list(reached)
    rows = catalog.click_distance(spark, folder).collect()
    assert {row["title"]: row["distance"] for row in rows if row["distance"] is not None} == want


def test_graph_summary_and_repeated_titles(spark):
    dump = dump_of(spark, WIKI)
    graph = dump_graph(dump)
    assert graph_summary(graph.pages, graph.edges).first().asDict() == {
        "n_pages": 5, "n_vertices": 8, "n_ghosts": 3, "n_edges": 8, "n_dangling_pages": 1,
        "n_orphan_pages": 2, "max_out_degree": 3, "max_in_degree": 2,
    }
    assert _rows(duplicate_titles(dump)) == [("A", 2, 2), ("E", 2, 1)]


def test_links_are_matched_with_the_page_they_mean(spark):
    rows = [
        ("B", True, 0), ("b", True, 0), ("\u00c9t\u00e9", True, 0), ("\u00dfx", True, 0), ("#", True, 0), ("Ab", True, 0),
        ("B#History", False, 3), ("\u00a0B", False, 1), ("e\u0301te\u0301 ", False, 2), ("\u00dfx#a#b", False, 1),
        ("#top", False, 9), ("AB", False, 1), ("SSx", False, 1),
    ]
    got = _rows(link_repairs(spark.createDataFrame(rows, "title string, is_page boolean, in_degree long")))
    assert got == sorted([
        ("B#History", "B", 3), ("B#History", "b", 3), ("\u00a0B", "B", 1), ("\u00a0B", "b", 1),
        ("e\u0301te\u0301 ", "\u00c9t\u00e9", 2), ("\u00dfx#a#b", "\u00dfx", 1),
    ])
