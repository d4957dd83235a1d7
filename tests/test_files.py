"""Text exports, stored graphs, snapshots and resumed runs."""

import math
import os

import pytest
from wiki_lines import dump_of, page

from linkrank.operators.order import ranking, ranking_top_k
from linkrank.plans import jobs
from linkrank.plans import state as state_jobs
from linkrank.plans.graphs import dump_graph
from linkrank.plans.pagerank import pagerank_fixed
from linkrank.sources.export import (
    parse_delimited,
    parse_tuple,
    ranking_export_tsv,
    ranking_export_tuple,
    read_lines,
)
from linkrank.sources.state import read_snapshots

LINES = [
    page("A", "[[B]][[C]]"),
    page("B", "[[C]][[X]]"),
    page("C", "[[A]]"),
    page("D", "[[C]]"),
    page("E\tF", "[[A]]"),
    page("G,H", "[[A]]"),
]


def _ranks(spark, rounds=10):
    return pagerank_fixed(dump_graph(dump_of(spark, LINES)).rank_graph(), rounds)


def _text_lines(folder):
    names = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    out = []
    for name in names:
        with open(os.path.join(folder, name), encoding="utf-8") as handle:
            out.extend(handle.read().splitlines())
    return out


@pytest.mark.parametrize("sep", ["\t", "\t\t"])
def test_delimited_export_round_trip(spark, scratch, sep):
    ordered = ranking(_ranks(spark))
    folder = os.path.join(scratch, "out")
    ranking_export_tsv(ordered, folder, sep)
    lines = _text_lines(folder)
    want = [(r.title, r.rank) for r in ordered.orderBy("position").collect()]
    assert [(ln.rsplit(sep, 1)[0], float(ln.rsplit(sep, 1)[1])) for ln in lines] == want
    back = parse_delimited(read_lines(spark, folder), sep).orderBy("line_no").collect()
    assert [(r.title, r.rank) for r in back] == want
    assert [r.line_no for r in back] == list(range(1, len(want) + 1))
    with pytest.raises(FileExistsError):
        ranking_export_tsv(ordered, folder, sep)


@pytest.mark.parametrize("quoted", [False, True])
def test_tuple_export_round_trip(spark, scratch, quoted):
    ordered = ranking(_ranks(spark))
    folder = os.path.join(scratch, "out")
    ranking_export_tuple(ordered, folder, quoted)
    first = _text_lines(folder)[0]
    top = ordered.orderBy("position").first()
    opening, sep = ("('", "', ") if quoted else ("(", ",")
    assert first.startswith(opening + top.title + sep) and first.endswith(")")
    assert float(first[len(opening + top.title + sep):-1]) == top.rank
    back = parse_tuple(read_lines(spark, folder), quoted).orderBy("line_no").collect()
    assert [(r.title, r.rank) for r in back] == [(r.title, r.rank) for r in ordered.orderBy("position").collect()]


def test_ranking_positions_and_top_k(spark):
    ranks = _ranks(spark)
    full = ranking(ranks).orderBy("position").collect()
    assert [r.position for r in full] == list(range(1, len(full) + 1))
    keys = [(-r.rank, r.title) for r in full]
    assert keys == sorted(keys)
    top = ranking_top_k(ranks, 3).orderBy("position").collect()
    assert [(r.position, r.title) for r in top] == [(r.position, r.title) for r in full[:3]]
    assert ranking_top_k(ranks, 0).count() == 0


def test_dump_to_ranking_writes_text_and_refuses_existing(spark, scratch):
    source = os.path.join(scratch, "dump")
    dump_of(spark, LINES).coalesce(1).write.text(source)
    out = os.path.join(scratch, "ranking")
    rows = jobs.dump_to_ranking(spark, source, out, rounds=10).orderBy("position").collect()
    assert len(_text_lines(out)) == len(rows)
    with pytest.raises(FileExistsError):
        jobs.dump_to_ranking(spark, source, out, rounds=10)
    with pytest.raises(ValueError):
        jobs.dump_to_ranking(spark, source, os.path.join(scratch, "other"), rounds=-1)
    assert not os.path.exists(os.path.join(scratch, "other"))


def test_converged_job_stores_graph_and_rounds(spark, scratch):
    source = os.path.join(scratch, "dump")
    dump_of(spark, LINES).coalesce(1).write.text(source)
    out = os.path.join(scratch, "ranking")
    state = os.path.join(scratch, "state")
    rows = jobs.dump_to_ranking_converged(spark, source, out, 0.5, state_path=state, sep="\t\t").collect()
    rounds = rows[0].rounds
    snapshots = read_snapshots(spark, state)
    assert sorted(r.iteration for r in snapshots.select("iteration").distinct().collect()) == list(range(rounds + 1))
    assert snapshots.filter("iteration = 0 AND rank IS NOT NULL").count() == 0
    lines = _text_lines(out)
    assert all(ln.count("\t\t") == 1 for ln in lines) and len(lines) == len(rows)


def test_snapshots_resume_equals_unbroken_run(spark, scratch):
    base = os.path.join(scratch, "snapshots")
    jobs.rank_snapshots(spark, dump_of(spark, LINES), base, rounds=4)
    resumed = state_jobs.rank_resume(spark, base, base, rounds=3).collect()
    assert {r.iteration for r in resumed} == {7}
    want = {r.title: r.rank for r in _ranks(spark, 7).collect()}
    got = {r.title: r.rank for r in resumed}
    assert set(got) == set(want)
    assert all(math.isclose(got[t], want[t], rel_tol=1e-12) for t in want)
    history = read_snapshots(spark, base)
    assert sorted(r.iteration for r in history.select("iteration").distinct().collect()) == list(range(8))


def test_resume_fills_unset_ranks_and_counts_n_at_round_zero(spark, scratch):
    # Made-up stored state: round 0 has two pages, round 1 adds a ghost and an unset rank.
    rows = [
        ("a", ["b", "g", "g"], None, 0),
        ("b", [], None, 0),
        ("a", ["b", "g", "g"], 0.3, 1),
        ("a", ["b", "g", "g"], 0.3, 1),
        ("b", [], None, 1),
        ("g", [], 0.2, 1),
    ]
    path = os.path.join(scratch, "state")
    spark.createDataFrame(rows, "title string, outlinks array<string>, rank double, iteration int").write.parquet(path)
    got = {r.title: r for r in state_jobs.rank_resume(spark, path, os.path.join(scratch, "new"), 1).collect()}
    n, alpha = 2, 0.15
    assert math.isclose(got["a"].rank, alpha / n)
    assert math.isclose(got["b"].rank, alpha / n + (1 - alpha) * 0.3 / 3)
    assert math.isclose(got["g"].rank, alpha / n + (1 - alpha) * 2 * 0.3 / 3)
    assert {r.iteration for r in got.values()} == {2}
    moved = {r.iteration: (r.n_compared, r.n_moved) for r in state_jobs.state_movement(spark.read.parquet(path)).collect()}
    assert moved == {1: (0, 0)}


def test_state_quarantine_reasons(spark):
    from linkrank.operators.quarantine import state_quarantine

    # Made-up stored state with one row of each fault.
    rows = [
        ("a", ["b"], None, 0),
        ("b", [], None, 0),
        ("a", ["b"], 0.5, 1),
        ("a", ["b"], 0.5, 1),
        ("b", ["a"], 0.5, 1),
        ("c", ["zz"], 0.1, 1),
        ("d", [], None, 1),
        ("e", [], -1.0, 1),
        ("f", [], float("nan"), 1),
    ]
    df = spark.createDataFrame(rows, "title string, outlinks array<string>, rank double, iteration int")
    got = sorted((r.title, r.iteration, r.reason) for r in state_quarantine(df).collect())
    assert got == [
        ("a", 1, "repeat"),
        ("b", 1, "outlinks_changed"),
        ("c", 1, "missing_target"),
        ("d", 1, "unset_rank"),
        ("e", 1, "bad_rank"),
        ("f", 1, "bad_rank"),
    ]


def test_stored_rounds_are_packed_tightly(spark, scratch):
    from linkrank.sources.state import write_round

    rows = spark.createDataFrame([("A", ["B"], 0.5)], "title string, outlinks array<string>, rank double")
    folder = write_round(rows, scratch, 1)
    assert [name for name in os.listdir(folder) if name.endswith(".zstd.parquet")]
