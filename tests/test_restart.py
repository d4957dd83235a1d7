"""Runs that break off while a round is being written, and continue in their own folder."""

import os

import pytest
from wiki_lines import dump_of, page

from linkrank.operators.edits import dump_apply_edits
from linkrank.plans.jobs import dump_to_ranking_converged, finish_converging_run, rank_snapshots, snapshot_resume_round_trip
from linkrank.plans.pagerank import pagerank_fixed
from linkrank.plans.graphs import dump_graph
from linkrank.plans.state import rank_resume
from linkrank.sources.state import complete_rounds, round_path

LINES = [page("A", "[[B]] [[C]]"), page("B", "[[C]]"), page("C", "[[A]] [[Ghost]]"), page("D", "")]


def _ranks(df):
    return {row["title"]: pytest.approx(row["rank"], rel=1e-12) for row in df.collect()}


def _break_round(spark, base, k, with_rows):
    """What a crash leaves: a folder without its success marker."""
    path = round_path(base, k)
    os.makedirs(f"{path}/_temporary")
    if with_rows:
        rows = spark.createDataFrame([("A", ["B"], 9.0)], "title string, outlinks array<string>, rank double")
        rows.write.mode("append").parquet(path)
        os.remove(f"{path}/_SUCCESS")


@pytest.mark.parametrize("with_rows", [False, True])
def test_resume_replaces_a_broken_round(spark, scratch, with_rows):
    dump, base = dump_of(spark, LINES), f"{scratch}/state"
    rank_snapshots(spark, dump, base, rounds=3)
    _break_round(spark, base, 4, with_rows)
    resumed = rank_resume(spark, base, base, rounds=2)
    assert {row["iteration"] for row in resumed.collect()} == {5}
    assert _ranks(resumed) == _ranks(pagerank_fixed(dump_graph(dump).rank_graph(), 5))
    assert complete_rounds(spark, base) == [0, 1, 2, 3, 4, 5]


@pytest.mark.parametrize("a, b", [(0, 0), (0, 3), (3, 0), (2, 3)])
def test_split_runs_equal_one_run(spark, scratch, a, b):
    dump = dump_of(spark, LINES)
    got = snapshot_resume_round_trip(spark, dump, f"{scratch}/state", a, b)
    assert _ranks(got) == _ranks(pagerank_fixed(dump_graph(dump).rank_graph(), a + b))


def test_a_converging_run_is_finished_in_its_folder(spark, scratch):
    source = f"{scratch}/dump"
    dump_of(spark, LINES).write.text(source)
    whole = dump_to_ranking_converged(spark, source, f"{scratch}/whole", 0.5, state_path=f"{scratch}/one")
    base = f"{scratch}/two"
    rank_snapshots(spark, dump_of(spark, LINES), base, rounds=2, alpha=0.5)
    _break_round(spark, base, 3, True)
    finished = finish_converging_run(spark, base, f"{scratch}/finished", 0.5)
    assert sorted(map(tuple, finished.collect())) == sorted(map(tuple, whole.collect()))


def test_edits_replace_add_and_delete_pages(spark):
    old = [page("A", "old"), page("A", "older"), page("B", "stays"), page("C", "goes"), "<siteinfo>", "<siteinfo>", ""]
    rows = [
        (1, "A", 10, page("A", "first")), (2, "A", 20, page("A", "second")), (2, "A", 20, page("A", "second")),
        (3, "C", 5, None), (4, "D", 1, page("D", "new")),
    ]
    edits = spark.createDataFrame(rows, "edit_id long, title string, at int, value string").selectExpr(
        "edit_id", "title", "timestamp_seconds(at) AS edited_at", "timestamp_seconds(at) AS received_at", "value"
    )
    merged = dump_apply_edits(dump_of(spark, old), edits)
    assert sorted(row["value"] for row in merged.collect()) == sorted(
        [page("A", "second"), page("B", "stays"), page("D", "new"), "<siteinfo>", "<siteinfo>", ""]
    )
