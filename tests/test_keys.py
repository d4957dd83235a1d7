"""Rankings move short keys; titles are only read at the start and at the end."""

from pyspark.sql import functions as F
from wiki_lines import dump_of, page

from linkrank.plans import keys, pagerank
from linkrank.plans.graphs import dump_graph
from linkrank.plans.jobs import rank_snapshots, ranks_by_rule
from linkrank.plans.pagerank import pagerank_fixed

LINES = [page("A", "[[B]][[C]]"), page("B", "[[C]][[X]]"), page("C", "[[A]]"), page("D", "[[C]]")]


def _stored_titles(monkeypatch, module):
    """The type of `title` in every table that a module stores from now on."""
    seen, store = [], module.materialize

    def spy(df):
        seen.append(dict(df.dtypes).get("title"))
        return store(df)

    monkeypatch.setattr(module, "materialize", spy)
    return seen


def test_rounds_store_and_move_keys(spark, monkeypatch):
    graph = dump_graph(dump_of(spark, LINES)).rank_graph()
    seen = _stored_titles(monkeypatch, pagerank)
    pagerank_fixed(graph, 3)
    assert seen.count("string") == 1 and seen[-1] == "string" and seen.count("bigint") >= 3


def test_rules_are_ranked_by_key(spark, monkeypatch):
    seen = _stored_titles(monkeypatch, pagerank)
    ranks = ranks_by_rule(dump_of(spark, LINES), rounds=3)
    assert seen.count("bigint") >= 3 and "string" not in seen
    assert {row["title"] for row in ranks.collect()} == set("ABCDX")


def test_snapshots_are_stored_under_titles(spark, scratch):
    rows = rank_snapshots(spark, dump_of(spark, LINES), f"{scratch}/rounds", rounds=2).filter("iteration = 2").collect()
    assert {row["title"]: row["outlinks"] for row in rows} == {"A": ["B", "C"], "B": ["C", "X"], "C": ["A"], "D": ["C"], "X": []}


def test_titles_with_equal_keys_get_others(spark, monkeypatch):
    real = keys.TitleKeys.of

    def of(self, title):
        return F.length(title).cast("long").alias(title) if self.seed == 0 else real(self, title)

    monkeypatch.setattr(keys.TitleKeys, "of", of)
    titles = spark.createDataFrame([("one",), ("two",), ("two",), (None,)], "title string")
    found = keys.title_keys(titles)
    assert found.seed == 1 and found.names.count() == 3
    assert sorted(r["title"] or "" for r in found.named(found.keyed(titles, "title")).collect()) == ["", "one", "two", "two"]
